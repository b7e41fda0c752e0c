"""Language-model scores: word counts against plain counting, and a proper probability."""

import math
import random
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apmlake.llm import scoring
from apmlake.llm.common import text_slices
from apmlake.llm.scoring import context_keys, mixed_scores, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("size", [1, 5000, 1 << 25])
def test_base_scores_and_held_out_gain(spark, monkeypatch, size):
    for name in ("GROUP_BYTES", "BLOCK_BYTES", "SPAN_BYTES"):
        monkeypatch.setattr(scoring, name, max(size, 100) if name == "SPAN_BYTES" else size)
    draw = random.Random(12)
    syllables = "ba be bi lo la mu ne".split()
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    # Each word has few successors, which contexts can learn and word counts can't.
    follows = {w: [word() for _ in range(3)] for w in {word() for _ in range(500)}}
    def text(n):
        words = [draw.choice(list(follows))]
        for _ in range(n):
            words.append(draw.choice(follows.get(words[-1]) or list(follows)))
        return " ".join(words)
    docs = [(i, text(draw.randint(0, 120))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, " \n Ü B\ta "), (303, docs[0][1].upper()), (303, docs[0][1].upper())]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs}
    train = Counter(t for i, text in docs if not held[i] for t in tokens(text))
    n, v = sum(train.values()), len(train)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row_id", F.lit(1)).repartition(5)
    found = score_texts(table, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()
    assert len(found) == len(docs)
    texts = dict(docs)
    for x in found:
        own = tokens(texts[x.doc_id])
        assert (x.held_out, x.n_tokens, x.n_known, x.train_tokens) == (held[x.doc_id], len(own), sum(t in train for t in own), n)
        assert math.isclose(x.base_score, sum(math.log10((train[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
    # On unseen texts the contexts must save at least a third of what single bytes would cost.
    unseen = [x for x in found if x.held_out]
    letters = Counter("".join(" ".join(tokens(text)[:-1]) for _, text in docs))
    entropy = sum(n * math.log10(letters.total() / n) for n in letters.values()) / letters.total()
    assert -sum(x.score for x in unseen) < 0.67 * entropy * sum(x.n_bytes for x in unseen)


def test_scores_are_probabilities():
    """All texts of one byte before the end, given the same start, share at most a probability of one."""
    start = np.frombuffer(b"some start ", np.uint8)
    streams = [start, *(np.append(start, np.uint8(b)) for b in range(256))]
    keys = np.unique(np.concatenate([context_keys(x, np.array([0, len(x)])).ravel() for x in streams]))
    odds = scoring.bit_odds(keys, np.random.default_rng(1).integers(0, 40, len(keys)))
    def score(stream):
        borders = np.array([0, len(stream)])
        return 10 ** mixed_scores(np.searchsorted(keys, context_keys(stream, borders)), np.diff(borders), odds)[0]
    assert math.isclose(sum(score(np.append(start, np.uint8(b))) for b in range(256)), score(start), rel_tol=1e-3)


def test_contexts_stay_apart_as_the_corpus_grows():
    """However many contexts there are, hardly any two share their counts."""
    for n in (10_000, 1_000_000):
        words = [b"%x " % (i * 2654435761 % 2 ** 32) for i in range(n)]
        stream = np.frombuffer(b"".join(words), np.uint8)
        contexts = {word[:i] for word in words for i in range(len(word))}
        found = np.unique(context_keys(stream, np.array([0, len(stream)]))[2] >> np.uint64(8))
        assert len(found) == len(contexts)


def test_spans_and_blocks_do_not_change_scores(spark, monkeypatch):
    draw = random.Random(13)
    docs = [(i, " ".join(draw.choice("red green blue small large".split()) + str(draw.randint(0, 99)) for _ in range(60))) for i in range(90)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    scores = lambda: {x.doc_id: x.score for x in score_texts(table, F.col("doc_id") % 7 == 2).collect()}
    whole = scores()
    monkeypatch.setattr(scoring, "SPAN_BYTES", 5000)
    monkeypatch.setattr(scoring, "GROUP_BYTES", 2000)
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(scoring, "text_slices", partial(text_slices, size=1000))
    cut = scores()
    assert len(whole) == len(docs) and all(math.isclose(whole[x], cut[x], rel_tol=1e-5) for x in whole)


def test_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
    row = score_texts(docs, F.lit(True)).first()
    assert row.n_known == 0 and row.train_tokens == 0 and row.base_score == 0 and row.score < 0


def test_texts_of_like_length_are_read_together(spark, monkeypatch):
    """A group's texts are mixed side by side, so one long text must not hold up many short ones."""
    monkeypatch.setattr(scoring, "GROUP_BYTES", 3000)
    monkeypatch.setattr(scoring, "text_slices", partial(text_slices, size=1000))
    docs = spark.range(200, numPartitions=1).selectExpr(
        "id as row_id", "id as doc_id", "id % 7 = 2 as held_out", "if(id % 50 = 9, null, repeat('ab ', int(id * 37 % 200))) as text")
    groups = scoring.count_corpus(docs, 2).where("texts is not null").select("texts").collect()
    groups = [pa.ipc.open_stream(x.texts).read_next_batch().to_pylist() for x in groups]
    assert sorted(x["doc_id"] for group in groups for x in group) == list(range(200))
    spread = [[len(x["text"] or "") for x in group if x["held_out"] == held] for group in groups for held in (False, True)]
    assert len(groups) > 5 and all(x == sorted(x) for x in spread)
    assert sum(max(x) * len(x) for x in spread if x) < 1.5 * sum(map(sum, spread))


@pytest.mark.parametrize("n", [1, 2, 3, 1000, 100_000])
def test_places_of_keys(n):
    draw = np.random.default_rng(n)
    known = np.unique(draw.integers(0, 2 ** 64 - 1, n, np.uint64, endpoint=True) & np.uint64(2 ** 64 - 2 ** 40) | np.arange(n, dtype=np.uint64))
    places = draw.integers(0, len(known), 3 * n)
    find = scoring.place_finder(known)
    assert (find(known[places]) == places).all() and len(find(known[:0])) == 0
