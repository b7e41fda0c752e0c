"""Keeping one row per key.

Overlapping pulls repeat rows. ``first_per_key`` keeps, per key, the row that
comes first in a given order. It is a ``row_number() = 1`` window, which Spark
plans with a per-partition group limit ahead of the shuffle, so repeats are
thinned map-side and no key collects more than its own copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def earliest_per_key(df: DataFrame, keys: list[str], ts: str = "fetched_at") -> DataFrame:
    """The row with the earliest ``ts`` per key."""
    return first_per_key(df, keys, [F.col(ts).asc_nulls_last()])


def latest_per_key(df: DataFrame, keys: list[str], ts: str = "fetched_at") -> DataFrame:
    """The row with the latest ``ts`` per key."""
    return first_per_key(df, keys, [F.col(ts).desc_nulls_last()])
