"""Personal data: pattern spans against plain patterns, and disclosing words.

All addresses and numbers here are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from apmlake.llm.personal_data import KINDS, find_personal_data, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain(text):
    return [(kind, *m.span()) for kind in KINDS for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0])]


def test_matches_plain_patterns(spark):
    draw = random.Random(10)
    parts = ["ann", "@", "b.org", ".", "-", "_", " ", "10.0.0.1", "256", "1.2.3", "000", "4111 1111 1111 1111", "4111-1111", "+49 (30) 123-4567", "+1", "0", "7", "ü€𝄞", "\n", "x@y.z", "\x00", "\x01"]
    docs = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 40)))) for i in range(1500)]
    docs += [(3000, None), (3001, ""), (3002, docs[7][1]), (3002, docs[7][1]), (3003, "1 " * 30_000), (3004, "a." * 50_000 + "@"), (3005, "1." * 30_000), (3006, "x@y.z " * 3000)]
    found = find_personal_data(spark.createDataFrame(docs, "doc_id long, text string").withColumn("row_id", F.lit(0)))
    got = sorted((x.doc_id, [(s.kind, s.first, s.last) for s in x.spans if s.kind != "term"]) for x in found.collect())
    assert got == sorted((doc, plain(text)) for doc, text in docs)


def test_disclosing_words_and_redaction(spark):
    draw = random.Random(11)
    filler = lambda: " ".join(draw.choice("red green blue small large round flat".split()) for _ in range(12))
    docs = [(i, f"{filler()} write to zebulon at zeb@example.org today {filler()}") for i in range(30)]
    docs += [(100 + i, f"{filler()} write to someone at nobody{i}@example.org today {filler()}") for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = table.join(find_personal_data(table), "doc_id")
    rows = {x.doc_id: x for x in found.withColumn("clean", redacted(F.col("text"), F.col("spans"))).collect()}
    for doc, text in docs:
        terms = [text[s.first:s.last] for s in rows[doc].spans if s.kind == "term"]
        assert terms == (["zebulon"] if doc < 100 else [])
        assert "example" not in rows[doc].clean and "zebulon" not in rows[doc].clean and " at [email] today " in rows[doc].clean


def test_disclosing_words_far_from_the_value(spark):
    filler = "red green blue small large round flat " * 20
    docs = [(i, f"Letter {i}: write to zebulon at zeb@example.org today {filler} yours, Zebulon") for i in range(30)]
    docs += [(100, f"{filler} ask zebulon"), (101, filler)] + [(200 + i, filler) for i in range(1500)]
    found = {x.doc_id: x.spans for x in find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    terms = {doc: [text[s.first:s.last] for s in found[doc] if s.kind == "term"] for doc, text in docs}
    assert all("zebulon" in terms[i] and "Zebulon" in terms[i] for i in range(30))
    assert terms[100] == ["zebulon"] and not terms[101]


def test_disclosing_words_in_a_repeated_footer(spark):
    filler = "red green blue small large round flat " * 20
    docs = [(i, f"{filler}\nThis page is kept by zebulon, zeb@example.org, since the start of the site.") for i in range(40)]
    docs += [(100 + i, f"{filler} page of the site") for i in range(300)]
    found = {x.doc_id: x.spans for x in find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for doc, text in docs:
        assert ("zebulon" in [text[s.first:s.last] for s in found[doc] if s.kind == "term"]) == (doc < 100)


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
