"""Streaming jobs.

* ``last_seen_stream``: each metric series' last point, maintained as points
  arrive (streaming aggregate in update mode).
* ``violation_state_stream``: each violation's current state (streaming
  aggregate keyed by violation, update mode).
* ``event_dedup_stream``: events without the repeats of overlapping pulls:
  each micro-batch is reduced to the earliest copy per key, and only copies
  earlier than any stored one are appended. ``deduplicated_events`` reads the
  table, one row per event whatever the order of arrival.

Update-mode results are written by ``foreachBatch`` into a change log: each
micro-batch appends its changed keys under its batch id (a replayed batch
appends the same rows again, which resolve to one). The current table is the
newest change per key, an upsert resolved on read, so no micro-batch rewrites
the stored table.
Checkpoints live under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.functions.epochs import epoch_ms_to_timestamp
from apmlake.functions.metric_keys import NOT_FOUND_METRIC
from apmlake.operators.dedup import earliest_per_key, first_per_key

BATCH_ID = "batch_id"
# Repeats of an event mostly arrive within this delay of its first copy.
EVENT_REPEAT_HORIZON = "4 days"


def _log_writer(path: str):
    """Append a micro-batch's changes to the log, partitioned by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("bigint"))
         .write.partitionBy(BATCH_ID).mode("append").parquet(path))
    return write


def run_to_end(query) -> None:
    """Process everything available, then stop (for bounded inputs)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def resolve_changes(spark: SparkSession, log_path: str, keys: list[str]) -> DataFrame:
    """The current table of a change log: the newest change of each key."""
    changes = spark.read.parquet(log_path)
    return first_per_key(changes, keys, [F.col(BATCH_ID).desc()]).drop(BATCH_ID)


def last_seen_stream(points: DataFrame, log_path: str, checkpoint: str):
    """Start the running last-seen aggregate; returns the streaming query.

    A point counts when its time is neither 0 nor null and its series was found;
    among points at the same time the greatest value wins.
    """
    t = F.col("startTimeInMillis")
    valid = points.filter(t.isNotNull() & (t != 0) & (F.col("metricName") != F.lit(NOT_FOUND_METRIC)))
    best = (valid.groupBy("metric_app", "metric_path")
            .agg(F.max(F.struct(t.alias("t"), F.col("current").alias("v"))).alias("best"))
            .select("metric_app", "metric_path",
                    epoch_ms_to_timestamp(F.col("best.t")).alias("last_time"),
                    F.col("best.v").alias("last_value")))
    return (best.writeStream.outputMode("update").foreachBatch(_log_writer(log_path))
            .option("checkpointLocation", checkpoint).start())


def violation_state_stream(violations: DataFrame, log_path: str, checkpoint: str):
    """Start the running violation-state aggregate; returns the streaming query."""
    e = F.col("best.endTimeInMillis")
    latest = (violations.groupBy("app_id", "id")
              .agg(F.max(F.struct("fetched_at", "incidentStatus", "endTimeInMillis")).alias("best"))
              .select("app_id", "id", F.col("best.incidentStatus").alias("incidentStatus"),
                      (F.col("best.incidentStatus") == F.lit("OPEN")).alias("is_open"),
                      F.when(e.isin(0, -1), F.lit(None)).otherwise(epoch_ms_to_timestamp(e)).alias("end_time"),
                      F.col("best.fetched_at").alias("fetched_at")))
    return (latest.writeStream.outputMode("update").foreachBatch(_log_writer(log_path))
            .option("checkpointLocation", checkpoint).start())


EVENT_KEY = ("app_id", "id")
EVENT_COLUMNS = ("app_id", "id", "eventTime", "type", "severity", "fetched_at")
EVENT_SCHEMA = "app_id long, id long, eventTime long, type string, severity string, fetched_at timestamp"


def _append_first_arrivals(table_path: str):
    """Append a micro-batch's events that the table does not hold from an earlier time.

    A replayed micro-batch finds its own rows stored and adds nothing. Only events
    stored within the repeat horizon are looked up; a repeat that comes later than
    that is stored and left out when the table is read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = earliest_per_key(batch, list(EVENT_KEY)).alias("new")
        start = batch.agg((F.min("fetched_at") - F.expr(f"INTERVAL {EVENT_REPEAT_HORIZON}")).alias("t")).first()["t"]
        stored = batch.sparkSession.read.schema(EVENT_SCHEMA).parquet(table_path).select(*EVENT_KEY, "fetched_at")
        if start is not None:
            stored = stored.filter(F.col("fetched_at") >= F.lit(start))
        known = F.col("old.fetched_at") <= F.col("new.fetched_at")
        for key in EVENT_KEY:
            known = known & F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
        firsts.join(stored.alias("old"), known, "left_anti").write.mode("append").parquet(table_path)
    return write


def event_dedup_stream(events: DataFrame, table_path: str, checkpoint: str):
    """Start the de-duplicating stream; it appends first arrivals to a table.

    The stored table itself is the memory of what was seen, so no state grows in the
    executors and no event is dropped as late.
    """
    spark = events.sparkSession
    spark.createDataFrame([], EVENT_SCHEMA).write.mode("append").parquet(table_path)
    return (events.select(*EVENT_COLUMNS).writeStream.foreachBatch(_append_first_arrivals(table_path))
            .option("checkpointLocation", checkpoint).start())


def deduplicated_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored events, one row per key: where an earlier copy arrived in a later
    micro-batch, that copy."""
    return earliest_per_key(spark.read.schema(EVENT_SCHEMA).parquet(table_path), list(EVENT_KEY))
