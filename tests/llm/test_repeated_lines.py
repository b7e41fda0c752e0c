"""Shared lines against a plain count of sites."""

import random
from collections import defaultdict

import pytest

from apmlake.llm.repeated_lines import remove_repeated_lines, without_repeated_lines


@pytest.mark.parametrize("min_sites", [2, 5])
def test_matches_plain_count(spark, min_sites):
    draw = random.Random(8)
    pool = [f"shared line {i} of words" for i in range(30)] + ["two words", "", "  padded shared line \r"]
    docs = [(i, "\n".join(draw.choice(pool) if draw.random() < 0.4 else f"own line {draw.random()}" for _ in range(draw.randint(1, 9))), f"s{draw.randint(0, 1 + i % 9)}")
            for i in range(120)]
    docs += [(500, None, "s1"), (501, "", "s2"), (502, pool[0], None), (503, docs[0][1], "s9")]
    sites, first = defaultdict(set), {}
    for doc, text, site in docs:
        for place, line in enumerate((text or "").split("\n")):
            if len(line.split()) >= 3:
                sites[line.strip()] |= {site} - {None}
                first.setdefault(line.strip(), (doc, place))
    expected = {}
    for doc, text, _ in docs:
        expected[doc] = None if text is None else "\n".join(
            line for place, line in enumerate(text.split("\n"))
            if len(sites[line.strip()]) < min_sites or first[line.strip()] == (doc, place))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("row", remove_repeated_lines.__globals__["F"].lit(1))
    found = remove_repeated_lines(table, min_sites=min_sites).select("row.doc_id", "text").collect()
    assert {x.doc_id: x.text for x in found} == expected and len(found) == len(docs)


def test_long_lines_need_two_sites(spark):
    passage = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short, local = passage("long", 51), passage("short", 50), passage("local", 51)
    docs = [(i, f"{long}\n{short}\nown {i}", f"s{i % 2}") for i in range(40)] + [(100 + i, f"{local}\nown {i}", "s0") for i in range(40)]
    found = {x.doc_id: x.text for x in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string, source string")).select("row.doc_id", "text").collect()}
    assert found == {doc: text if doc in (0, *range(100, 140)) else f"{short}\nown {doc}" for doc, text, _ in docs}


def test_columns_stay(spark):
    line = "a passage that all sites share"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}", "en", f"s{i}", 99) for i in range(6)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted((x.doc_id, x.text, x.n_chars) for x in kept.collect()) == [(0, f"{line}\nown 0", 99)] + [(i, f"own {i}", 5) for i in range(1, 6)]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_rows_with_one_id_or_none_lose_only_their_own_shared_lines(spark):
    shared = "a notice that every site shows"
    rows = [(i, f"own text of {i}\n{shared}", f"s{i}") for i in range(6)]
    rows += [(3, f"{shared}\nsomething only this copy says", "s3"), (None, f"first words\n{shared}", "s8"), (None, f"second words\n{shared}", "s9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = [r["text"] for r in without_repeated_lines(docs).collect()]
    assert len(texts) == 9 and sum(shared in t for t in texts) == 1
    assert "something only this copy says" in texts and all(f"own text of {i}" in "".join(texts) for i in range(6))
