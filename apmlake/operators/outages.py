"""Stretches in which a tier, node or server reported nothing.

An outage lies between two successive points of a series. Successive points are
found day by day, so a series with a very long history is spread over many tasks;
the last point of a day then meets the first point of the series' next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_DAY, MS_PER_MINUTE, epoch_ms_to_timestamp, lookback_bounds
from apmlake.functions.metric_keys import NOT_FOUND_METRIC
from apmlake.operators.availability import SERIES_KEY


def reported_times(points: DataFrame, as_of: str | int) -> DataFrame:
    """(series, at): every time before ``as_of`` at which a series reported, repeats kept."""
    _, end = lookback_bounds(as_of, 0)
    at = F.col("startTimeInMillis")
    valid = points.filter((at > 0) & (at < F.lit(end)) & (F.col("metricName") != F.lit(NOT_FOUND_METRIC)))
    return valid.select(*SERIES_KEY, at.alias("at"))


def successive_times(times: DataFrame) -> DataFrame:
    """(series, at, following): each time with the series' next row, null after the last."""
    by_day = times.withColumn("day", F.floor(F.col("at") / F.lit(MS_PER_DAY)))
    within = Window.partitionBy(*SERIES_KEY, "day").orderBy("at")
    pairs = by_day.select(*SERIES_KEY, "at", F.lead("at").over(within).alias("following"))
    days = by_day.groupBy(*SERIES_KEY, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    across = Window.partitionBy(*SERIES_KEY).orderBy("day")
    borders = days.select(*SERIES_KEY, F.col("last").alias("at"), F.lead("first").over(across).alias("following"))
    return pairs.filter(F.col("following").isNotNull()).unionByName(borders)


def agent_outages(points: DataFrame, as_of: str | int, gap: int = 2) -> DataFrame:
    """Stretches of more than ``gap`` minutes without a point, those still going on at ``as_of`` included.

    A point with value 0 (agent reported down) is a point. ``silent_until`` is null
    while the stretch goes on; ``silent_minutes`` then runs to ``as_of``. A series
    that never reported has no row.
    """
    _, end = lookback_bounds(as_of, 0)
    length = F.coalesce("following", F.lit(end)) - F.col("at")
    return successive_times(reported_times(points, as_of)).filter(length > F.lit(int(gap) * MS_PER_MINUTE)).select(
        *SERIES_KEY, epoch_ms_to_timestamp(F.col("at")).alias("silent_from"),
        epoch_ms_to_timestamp(F.col("following")).alias("silent_until"),
        F.floor(length / F.lit(MS_PER_MINUTE)).cast("bigint").alias("silent_minutes"))
