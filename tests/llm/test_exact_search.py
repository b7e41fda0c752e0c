"""Exact search against scoring every vector."""

import math
import random

import pytest

from apmlake.llm import exact_search
from apmlake.llm.exact_search import nearest, whole_numbers


def plain(vectors, asked, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in asked:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell", [64, 8192])
@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_scoring_everything(spark, monkeypatch, cell, spread):
    monkeypatch.setattr(exact_search, "CELL_VECTORS", cell)
    monkeypatch.setattr(exact_search, "CELL_QUERIES", 8)
    draw = random.Random(7)
    centres = [[draw.gauss(0, 0.3) for _ in range(12)] for _ in range(5)]
    vectors = [(i, [c + draw.gauss(0, spread) for c in centres[i % 5]]) for i in range(600)]
    vectors = [(i, [float(f"{x:.3f}") for x in v]) for i, v in vectors]
    vectors += [(1000 + i, vectors[10][1]) for i in range(40)]
    vectors += [(2000, None), (2010, [0.1, None]), (2020, [float("nan")] * 12), (2030, [float("inf")] * 12), (2040, []), (2050, [0.5])]
    table = whole_numbers(spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("v", exact_search.F.lit(1)))
    found = nearest(table, table.where("vec_id % 10 = 0"), 10)
    assert sorted(map(tuple, found.collect())) == plain(vectors, [i for i, _ in vectors if i % 10 == 0], 10)


def test_few_or_no_vectors(spark):
    table = whole_numbers(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>"))
    assert list(map(tuple, nearest(table, table.where("vec_id = 0")).orderBy("rank").collect())) == [(0, 1, 1, 2 * 1024**2), (0, 2, 2, -1024**2)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
