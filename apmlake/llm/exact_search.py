"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are cut into cells. A cell's index lists, per dimension, the vectors by
quantised component. For a query, segments of these lists are read in order of what
they can add to a score, until the segments left can't bring any more vectors among
the best. The vectors that still may be are scored exactly.
"""

from __future__ import annotations

import sys
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apmlake.llm import common
from apmlake.llm.common import read_table, stored
from apmlake.session import ship_by_value

# Vectors and queries in one cell; they bound the memory of a task.
CELL_VECTORS, CELL_QUERIES = 8192, 1024
# Components in one segment differ by less than this.
LEVEL = 16
# Segments are read in so many steps of equal size, with a look at the bounds after each.
READ_STEPS = 12

FOUND = "query_id long, vec_id long, score long"


class ImpactIndex:
    """Posting segments of one cell: (dimension, level) to the vectors with such a component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.count, self.width = vectors.shape
        low = int(vectors.min(initial=0)) // LEVEL
        levels = vectors // LEVEL - low
        n_levels = int(levels.max(initial=0)) + 1
        keys = (np.arange(self.width) * n_levels + levels).T.ravel()
        order = np.argsort(keys, kind="stable")
        self.postings = order % self.count if self.count else order
        present, self.starts = np.unique(keys[order], return_index=True)
        self.lengths = np.diff(np.append(self.starts, len(keys)))
        self.dimension, self.level = present // n_levels, (present % n_levels + low) * LEVEL

    def best(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all vectors that can be among the ``k`` best, exactly scored.

        ``skip`` is the place of the query's own vector, or -1.
        """
        weight = query[self.dimension]
        edges = np.stack([weight * self.level, weight * (self.level + LEVEL - 1)])
        least, most = edges.min(axis=0), edges.max(axis=0)
        # Scores are counted from the lowest that each dimension allows, so every segment adds.
        floor = np.full(self.width, np.iinfo(np.int64).max)
        np.minimum.at(floor, self.dimension, least)
        gain, reach = least - floor[self.dimension], most - floor[self.dimension]
        order = np.argsort(-reach, kind="stable")
        steps = np.searchsorted(np.cumsum(self.lengths[order]), np.linspace(0, len(self.postings), READ_STEPS + 1)[1:])
        known, unread = np.zeros(self.count), np.full(self.count, self.width)
        blur, at = int(np.abs(query).sum()) * (LEVEL - 1), 0
        possible = np.arange(self.count)
        for end in steps + 1:
            segments, at = order[at:end], end
            lengths = self.lengths[segments]
            places = np.arange(lengths.sum()) + np.repeat(self.starts[segments] - np.cumsum(lengths) + lengths, lengths)
            read = self.postings[places]
            known += np.bincount(read, np.repeat(gain[segments], lengths), self.count)
            unread -= np.bincount(read, minlength=self.count)
            next_reach = reach[order[end]] if end < len(order) else 0
            if self.count > k + 1:
                # One more than k, as the query's own vector may be among them.
                bar = np.partition(known, -(k + 1))[-(k + 1)]
                possible = np.flatnonzero(known + blur + unread * next_reach >= bar)
            if len(possible) <= max(4 * k, self.count // 32) or end >= len(order):
                break
        possible = possible[possible != skip]
        return possible, self.vectors[possible] @ query


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): components times 1024, rounded down; rows with null or non-finite ones are left out."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("v"))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of one matrix; shorter ones end in zeros."""
    rows = lists.combine_chunks()
    lengths = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and v (whole numbers, products within 64 bits). A query's own
    vec_id is no candidate, ties go to the smaller vec_id, and shorter vectors count
    as ending in zeros. Returns query_id, rank (from 1), vec_id, score; fewer than
    ``k`` rows where there are fewer candidates. Every query meets every vector once,
    in cells of bounded size; only the best of each cell are shuffled.
    """
    rows = ceil(vectors.count() / CELL_VECTORS) or 1
    columns = ceil(queries.count() / CELL_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.select("vec_id", "v", own(rows).alias("row"), every(columns).alias("column"))
    right = queries.select("vec_id", "v", own(columns).alias("column"), every(rows).alias("row"))

    def search(key, some: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if some.num_rows and asked.num_rows:
            width = max(x["v"].combine_chunks().value_lengths().to_numpy().max(initial=0) for x in (some, asked))
            ids = some["vec_id"].to_numpy()
            by_id = np.argsort(ids, kind="stable")
            ids = ids[by_id]
            index = ImpactIndex(_matrix(some["v"], width)[by_id])
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["v"], width)):
                place = int(np.searchsorted(ids, query_id))
                skip = place if place < len(ids) and ids[place] == query_id else -1
                places, scores = index.best(query, k, skip)
                best = np.lexsort((ids[places], -scores))[:k]
                for column, values in zip(found, ([query_id] * len(best), ids[places[best]].tolist(), scores[best].tolist())):
                    column.extend(values)
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    ship_by_value(common, sys.modules[__name__])
    cells = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = stored(whole_numbers(read_table(spark, root, "embeddings")), "whole-vectors")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
