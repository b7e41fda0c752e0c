"""Pulling all events of a long period from a controller that cuts its responses.

A response with as many events as the controller returns at most may be incomplete. So
the answers decide the next requests: a full slice is asked again in smaller parts, by
time as long as it can be divided and then by event type and severity, and a failed
request is repeated. Every round sends all open slices of all applications at once and
stores the responses before anything is read from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.operators.dedup import first_per_key
from apmlake.operators.events import CATALOG_EVENT_TYPES, DEFAULT_GENERAL_SEVERITIES
from apmlake.operators.slices import DEFAULT_SLICE_WIDTH, EVENTS_PER_RESPONSE, event_time_slices
from apmlake.session import new_run_dir
from apmlake.sources.fetch import store_payloads
from apmlake.sources.payloads import payload_status
from apmlake.sources.requests import event_requests
from apmlake.sources.scans import ingest_events

# A full slice is asked again in so many parts.
PARTS = 8
EVENTS = ("app_id bigint, event_id bigint, eventTime timestamp, type string, severity string, summary string, "
          "affectedEntities string, triggeredEntity string, fetched_at timestamp")
SLICE = ("app_id", "start_ms", "end_ms", "types", "severities")


def smaller_slices(full: DataFrame) -> DataFrame:
    """The parts in which full slices are asked again; no row for a slice that has none."""
    width = F.ceil((F.col("end_ms") - F.col("start_ms")) / F.lit(PARTS))
    starts = F.sequence("start_ms", F.col("end_ms") - 1, width)
    by_time = F.transform(starts, lambda s: F.struct(
        s.alias("start_ms"), F.least(s + width, "end_ms").alias("end_ms"), F.col("types").alias("types"), F.col("severities").alias("severities")))
    one = lambda types, severities: F.struct("start_ms", "end_ms", types.alias("types"), severities.alias("severities"))
    by_type = F.transform("types", lambda t: one(F.array(t), F.col("severities")))
    by_severity = F.transform("severities", lambda s: one(F.col("types"), F.array(s)))
    parts = F.when(F.col("end_ms") - F.col("start_ms") > 1, by_time).when(F.size("types") > 1, by_type) \
        .when(F.size("severities") > 1, by_severity)
    return full.select("app_id", F.inline(parts))


def pull_events(applications: DataFrame, fetch: Callable[[DataFrame], DataFrame], as_of: str | int, minutes: int,
                types=None, severities=DEFAULT_GENERAL_SEVERITIES, width: int = DEFAULT_SLICE_WIDTH,
                cap: int = EVENTS_PER_RESPONSE, attempts: int = 3) -> DataFrame:
    """All events of the applications in ``[as_of - minutes, as_of)``, one row per (app_id, event_id).

    ``fetch`` answers a table of requests, each with its complete ``route``, and returns
    it with the columns that ``fetch_payloads`` adds; pass a function that calls it with
    your transport. ``width`` is that of the first slices in minutes and ``cap`` the most
    events in a response; neither changes the result. Of an event in several responses
    the earliest fetched counts. A request that fails ``attempts`` times in a row, or more
    than ``cap`` events of one type and severity in one millisecond, end the pull with an
    error, as events would be missing.
    """
    spark = applications.sparkSession
    folder = new_run_dir(spark, "event_pull")
    types = sorted(CATALOG_EVENT_TYPES if types is None else types)
    slices = event_time_slices(applications, as_of, minutes, width).select(
        "app_id", "start_ms", "end_ms", F.array(*map(F.lit, types)).cast("array<string>").alias("types"),
        F.array(*map(F.lit, severities)).cast("array<string>").alias("severities"))
    found, failures = [], 0
    while types and not slices.isEmpty():
        base = f"{folder}/round={len(found)}"
        payloads = store_payloads(fetch(event_requests(slices)), f"{base}/responses")
        payload_status(payloads).select("request_id", "status", "record_count").write.parquet(f"{base}/status")
        answered = payloads.join(spark.read.parquet(f"{base}/status"), "request_id")
        failed, full = F.col("status") == "error", F.col("record_count") >= cap
        undivided = (F.col("end_ms") - F.col("start_ms") <= 1) & (F.size("types") <= 1) & (F.size("severities") <= 1)
        n_failed, n_stuck = answered.agg(F.count_if(failed), F.count_if(full & undivided)).first()
        failures = failures + 1 if n_failed else 0
        if n_stuck or failures == attempts:
            raise RuntimeError(f"{n_failed} event requests failed and {n_stuck} full ones can't be divided; see {base}")
        complete = answered.filter(~failed & ~full)
        fetched = complete.select("request_id", "fetched_at")
        ingest_events(complete).join(fetched, "request_id").drop("request_id").write.parquet(f"{base}/events")
        found.append(f"{base}/events")
        slices = smaller_slices(answered.filter(full).select(*SLICE)).unionByName(answered.filter(failed).select(*SLICE))
    events = spark.read.parquet(*found) if found else spark.createDataFrame([], EVENTS)
    return first_per_key(events, ["app_id", "event_id"], [F.col("fetched_at"), F.col("eventTime")]).select(
        "app_id", "event_id", "eventTime", "type", "severity", "summary", "affectedEntities", "triggeredEntity")
