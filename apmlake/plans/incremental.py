"""Resumable incremental event extract.

Events are read in ``fetched_at`` order in fixed time batches. Each batch keeps
the earliest copy of every event it contains and stores only events whose key
no earlier batch stored (an insert-if-absent upsert: later copies never replace
the first). After a batch is stored, a checkpoint row records it and the time up
to which events were really read. A later run starts at that time, itself included,
so it also finds events that arrived since; the key check drops what was stored
before. Older input may be gone by then. Every attempt writes into its own folder
and only checkpointed attempts are read, so a batch that was cut short by a stop is
simply redone, and no row is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_DAY, epoch_ms_to_timestamp
from apmlake.operators.dedup import earliest_per_key
from apmlake.sources.tables import read_if_there

EVENT_KEY = ["app_id", "id"]


def committed_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """The checkpoint: one row per stored batch (``batch``, ``read_to_us``,
    ``path``)."""
    return read_if_there(lambda: spark.read.schema("batch bigint, read_to_us bigint, path string").json(f"{root}/checkpoint"))


def _stored(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    return spark.read.parquet(*paths) if paths else None


def _repeated_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys of ``batch`` that an earlier batch already stored.

    The stored keys are filtered by the batch's keys (a semi-join whose batch
    side the planner can broadcast when it is small, so the stored table is
    then scanned rather than shuffled). Every key is stored once, so the result
    has at most one row per batch key.
    """
    return stored.select(*EVENT_KEY).join(batch.select(*EVENT_KEY), EVENT_KEY, "left_semi")


def _fetched(us: int) -> Column:
    """A time as a literal that the Parquet scan can compare ``fetched_at`` with."""
    return F.timestamp_micros(F.lit(us))


def run_event_extract(events: DataFrame, root: str, batch_ms: int = MS_PER_DAY,
                      stop_after: int | None = None) -> bool:
    """Run (or resume) the extract into ``root``; returns True when complete.

    ``stop_after`` ends the run after that many batches, as an interrupted run
    would. Only the batch bounds come back to the driver. Each batch is checked
    against every stored batch, however late an event repeats.
    """
    spark = events.sparkSession
    ckpt = committed_batches(spark, root)
    done = sorted(ckpt.collect(), key=lambda r: r["batch"]) if ckpt is not None else []
    paths = [r["path"] for r in done]
    left = events.filter(F.col("fetched_at") >= _fetched(done[-1]["read_to_us"])) if done else events
    lower, last = left.agg(F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at"))).first()
    if lower is None:
        return True
    batch_us, ran = batch_ms * 1000, 0
    while lower <= last:
        upper = (lower // batch_us + 1) * batch_us
        batch = events.filter((F.col("fetched_at") >= _fetched(lower)) & (F.col("fetched_at") < _fetched(upper)))
        firsts = earliest_per_key(batch, EVENT_KEY)
        stored = _stored(spark, paths)
        if stored is not None:
            firsts = firsts.join(_repeated_keys(stored, batch), EVENT_KEY, "left_anti")
        number = done[-1]["batch"] + 1 + ran if done else ran
        path = f"{root}/table/batch={number}/attempt-{uuid.uuid4().hex[:12]}"
        firsts.write.mode("errorifexists").parquet(path)
        spark.createDataFrame([(number, min(upper, last), path)], "batch bigint, read_to_us bigint, path string") \
            .coalesce(1).write.mode("errorifexists").json(f"{root}/checkpoint/batch={number}")
        paths.append(path)
        ran += 1
        lower = upper
        if stop_after is not None and ran >= stop_after and lower <= last:
            return False
    return True


def stored_events(spark: SparkSession, root: str, schema) -> DataFrame:
    """The stored event table: every checkpointed batch."""
    ckpt = committed_batches(spark, root)
    paths = [r["path"] for r in ckpt.select("path").collect()] if ckpt is not None else []
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)


def event_extract_table(stored: DataFrame) -> DataFrame:
    return stored.select("app_id", F.col("id").alias("event_id"),
                         epoch_ms_to_timestamp(F.col("eventTime")).alias("eventTime"),
                         "type", "severity", "fetched_at")
