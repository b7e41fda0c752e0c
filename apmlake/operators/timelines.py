"""What was last known at each moment of a timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_DAY


def latest_so_far(rows: DataFrame, key: str, value: str, order: tuple[str, ...] = ("at",)) -> DataFrame:
    """``rows`` with ``value`` filled from the last row of the same ``key`` that has one, itself included.

    ``order`` begins with ``at``, in epoch milliseconds. Each day is filled on its own and
    begins with what the days before it left, so a key with most of the rows is spread
    over as many tasks as it has days.
    """
    by_day = rows.withColumn("day", F.floor(F.col("at") / F.lit(MS_PER_DAY)))
    within = Window.partitionBy(key, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value)))[value]
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.groupBy(key, "day").agg(last.alias("last")).select(key, "day", F.last("last", True).over(earlier).alias("before"))
    filled = by_day.withColumn(value, F.last(value, True).over(within)).join(days, [key, "day"])
    return filled.withColumn(value, F.coalesce(value, "before")).drop("day", "before")
