"""Benchmark decontamination against a plain search for every phrase."""

import random
import re

import numpy as np
from pyspark.sql import Row

from apmlake.llm.contamination import FMIndex, drop_contaminated, find_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    """Word positions and item ids found by comparing every place with every phrase."""
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        there = words(phrase)
        if item is None or not there:
            continue
        size = min(window, len(there))
        windows = {tuple(there[i:i + size]) for i in range(len(there) - size + 1)}
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_matches_plain_search(spark):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice(["a", "b", "C.", "ü", "d-e", "zz"]) for _ in range(n))
    items = [(1, text(9)), (2, text(4)), (3, "b a"), (4, None), (5, ""), (None, text(5)), (2, text(6)), (7, "unseen words here now")]
    docs = [(i, text(draw.randint(0, 60))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, docs[3][1]), (103, " ".join([items[0][1]] * 50)), (104, "b"), (105, "a b " * 3000)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    assert len(found) == len(docs)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == plain(row.row.text, items, 5), row.row


def test_item_groups_give_the_same_result(spark, monkeypatch):
    from apmlake.llm import contamination
    docs = spark.createDataFrame([(1, "x one two three y four five z"), (2, "two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two"), (2, "two three"), (3, "four five"), (4, "nine")], "item_id long, text string")
    once = [x[1:] for x in find_passages(docs, items).collect()]
    monkeypatch.setattr(contamination, "ITEM_BLOCK_BYTES", 8)
    assert [x[1:] for x in find_passages(docs, items).collect()] == once
    assert once[0][1] == 5


def test_index_finds_every_occurrence():
    text = np.array([1, 2, 1, 2, 1, 0, 2, 1, 3, 0])
    index = FMIndex(text, 3)
    low, high = index.search(np.array([[1, 2], [2, 1], [3, 3]]), np.array([2, 2, 2]))
    assert sorted(index.locate(np.arange(low[0], high[0]))) == [0, 2]
    assert sorted(index.locate(np.arange(low[1], high[1]))) == [1, 3, 6]
    assert low[2] >= high[2]


def test_filter_keeps_clean_rows_and_clashing_columns(spark):
    phrase = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([Row(doc_id=1, text=phrase, row="r", items=3), Row(doc_id=2, text=phrase + " q" * 300, row="r", items=3),
                                  Row(doc_id=3, text=None, row=None, items=None)], "doc_id long, text string, row string, items int")
    items = spark.createDataFrame([(1, phrase)], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(x.doc_id for x in kept.collect()) == [2, 3]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0
