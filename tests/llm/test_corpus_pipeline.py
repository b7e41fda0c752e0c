"""The whole preparation on a small made-up corpus."""

import random

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, scratch):
    draw = random.Random(13)
    text = lambda n: " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    shared, item = text(60), text(20)
    docs = {i: text(150) for i in range(200)}
    for i in range(0, 60):
        docs[i] += " grumbler"
    for i in range(60, 70):
        docs[i] += "\n" + shared
    docs |= {300: docs[100], 301: docs[101].upper(), 302: f"{text(40)} {item} {text(40)}", 303: None}
    rows = [(i, t, "en", f"s{i % 8}", len(t or "")) for i, t in docs.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60)) for i in range(50, 200)] + [(i, 1, 1) for i in range(40)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs_now, kept = table, {}
    for name, stage in STAGES[:-1]:
        docs_now = stage(spark, docs_now, scratch)
        assert docs_now.columns == table.columns
        kept[name] = {x.doc_id: x.text for x in docs_now.collect()}
    assert len(kept["toxicity"].keys() & set(range(60))) <= 2 and kept["toxicity"].keys() >= set(range(62, 200))
    assert [i for i, t in kept["repeated_lines"].items() if shared in (t or "")] == [60]
    assert {100, 101} <= kept["near_duplicates"].keys() and not {300, 301} & kept["near_duplicates"].keys()
    assert kept["near_duplicates"].keys() - kept["decontamination"].keys() == {302}
    assert {x.doc_id for x in run(spark, scratch).collect()} == kept["decontamination"].keys()
