"""Alarms for agents that fall silent, from a stream of metric points.

The stream keeps, for each series and stretch of time as long as the allowed silence,
the first and last time it reported. No alarm can lie within such a stretch, so these
times are all that is needed. Each micro-batch appends its own; a stretch may have
several, in any order, and storing one again changes nothing. A late point, a replayed
micro-batch or a restart therefore leads to the same alarms as points in time would.

An agent that sends nothing more sends no micro-batch either. So alarms are found when
they are asked for, at a given moment, from the times stored until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_DAY, MS_PER_MINUTE, epoch_ms_to_timestamp, lookback_bounds
from apmlake.operators.availability import SERIES_KEY

REPORTS = "metric_app string, metric_path string, first bigint, last bigint"


def report_stream(times: DataFrame, table_path: str, checkpoint: str, minutes: int = 5):
    """Start storing when each series reported; returns the streaming query.

    ``times`` is a stream of (series, at). Alarms can be asked for with the same
    ``minutes`` or more.
    """
    times.sparkSession.createDataFrame([], REPORTS).write.mode("append").parquet(table_path)

    def append(batch: DataFrame, batch_id: int) -> None:
        # Stretches end with the day, as alarms are looked for day by day.
        day = F.floor(F.col("at") / F.lit(MS_PER_DAY))
        stretch = F.floor(F.col("at") % F.lit(MS_PER_DAY) / F.lit(int(minutes) * MS_PER_MINUTE))
        (batch.groupBy(*SERIES_KEY, day.alias("day"), stretch.alias("stretch"))
         .agg(F.min("at").alias("first"), F.max("at").alias("last"))
         .drop("day", "stretch").write.mode("append").parquet(table_path))

    return times.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).start()


def silence_alarms(spark: SparkSession, table_path: str, as_of: str | int, minutes: int = 5) -> DataFrame:
    """One row per alarm up to ``as_of``: silent_since, raised_at, and cleared_at once the series reports again.

    A series raises an alarm when more than ``minutes`` pass without a report. Only the
    ends of a series' days are compared across days, so a long series is spread over tasks.
    """
    _, end = lookback_bounds(as_of, 0)
    reports = spark.read.schema(REPORTS).parquet(table_path).withColumn("day", F.floor(F.col("first") / F.lit(MS_PER_DAY)))
    within = Window.partitionBy(*SERIES_KEY, "day").orderBy("first", "last")
    inner = reports.select(*SERIES_KEY, F.max("last").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("since"),
                           F.lead("first").over(within).alias("cleared"))
    days = reports.groupBy(*SERIES_KEY, "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    across = Window.partitionBy(*SERIES_KEY).orderBy("day")
    borders = days.select(*SERIES_KEY, F.col("last").alias("since"), F.lead("first").over(across).alias("cleared"))
    silences = inner.filter("cleared is not null").unionByName(borders)
    raised = F.col("since") + F.lit(int(minutes) * MS_PER_MINUTE)
    return silences.filter(F.coalesce("cleared", F.lit(end)) > raised).select(
        *SERIES_KEY, epoch_ms_to_timestamp(F.col("since")).alias("silent_since"),
        epoch_ms_to_timestamp(raised).alias("raised_at"), epoch_ms_to_timestamp(F.col("cleared")).alias("cleared_at"))
