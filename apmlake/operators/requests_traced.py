"""Requests put together from their segments, and how deployments changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_MINUTE
from apmlake.operators.events import merge_event_slices

ERROR = "ERROR"
DEPLOYMENT = "APPLICATION_DEPLOYMENT"
UNLISTED_TIER = "?"


def failed(experience: Column) -> Column:
    """Whether a segment failed; an unknown experience didn't."""
    return experience.eqNullSafe(F.lit(ERROR))


def request_traces(snapshots: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per request: entry, tiers passed in order, duration and first failure.

    Copies of a segment are dropped before anything is collected, so a request's row
    holds its different segments only. Segments go by start time, then id. A request
    whose entry segment is missing keeps its path, with null entry columns.
    """
    segments = snapshots.select(
        "requestGUID", "id", "serverStartTime", "app_id", "businessTransactionId", "firstInChain", "timeTakenInMilliSecs",
        "applicationComponentId", F.when(F.col("firstInChain"), F.col("url")).alias("url"), failed(F.col("userExperience")).alias("failed"),
    ).dropDuplicates(["requestGUID", "id"])
    names = tiers.select(F.col("id").alias("applicationComponentId"), F.col("name").alias("tier"))
    named = segments.join(names, "applicationComponentId", "left").withColumn("tier", F.coalesce("tier", F.lit(UNLISTED_TIER)))
    ordered = F.sort_array(F.collect_list(F.struct("serverStartTime", "id", "tier", "failed", "firstInChain", "app_id",
                                                   "businessTransactionId", "url", "timeTakenInMilliSecs")))
    traces = named.groupBy("requestGUID").agg(ordered.alias("path"))
    entry = F.get(F.filter("path", lambda s: s["firstInChain"]), F.lit(0))
    failures = F.filter("path", lambda s: s["failed"])
    return traces.withColumns({"entry": entry, "failures": failures}).select(
        "requestGUID", "entry.app_id", "entry.businessTransactionId", "entry.url",
        F.col("path")[0]["serverStartTime"].alias("start_ms"), F.col("entry.timeTakenInMilliSecs").alias("total_ms"),
        F.size("path").cast("bigint").alias("segments"), F.col("path.tier").alias("tier_path"),
        F.size("failures").cast("bigint").alias("failed_segments"), F.get("failures", F.lit(0))["tier"].alias("first_failed_tier"))


def deployments(events: DataFrame) -> DataFrame:
    """(app_id, event_id, deployed_ms) of every deployment event at its earliest copy."""
    firsts = merge_event_slices(events.select("app_id", "id", "eventTime", "type", "fetched_at"))
    return firsts.filter(F.col("type") == F.lit(DEPLOYMENT)).select("app_id", F.col("id").alias("event_id"), F.col("eventTime").alias("deployed_ms"))


MEASURES = ("requests", "failed", "timed", "total_ms")


def deployment_impact(events: DataFrame, snapshots: DataFrame, minutes: int = 60) -> DataFrame:
    """Requests, failures and mean time in the ``minutes`` before and after each deployment.

    No deployment is paired with requests. Time is cut into spans as long as the window,
    so a window covers the end of one span and the beginning of the next: its totals
    are those of the first span, less what came before the window began, plus what
    came in the next span before it ended. Each of these is a running total of one span.
    """
    width = int(minutes) * MS_PER_MINUTE
    span = lambda at: F.floor(at / F.lit(width))
    changes = deployments(events)
    own, at = span(F.col("deployed_ms")), F.col("deployed_ms")
    # Where running totals are read: (span, time in it, sign before, sign after). The end of a span has its whole total.
    reads = F.array(*[F.struct(s.alias("span"), t.alias("at"), F.lit(b).alias("before"), F.lit(a).alias("after")) for s, t, b, a in (
        (own - 1, at - width, -1, 0), (own - 1, own * width, 1, 0), (own, at, 1, -1), (own, (own + 1) * width, 0, 1), (own + 1, at + width, 0, 1))])
    marks = changes.select("app_id", "event_id", F.inline(reads))
    requests = snapshots.filter("firstInChain").select(
        "app_id", "id", F.col("serverStartTime").alias("at"), "timeTakenInMilliSecs", failed(F.col("userExperience")).alias("failed"))
    near = requests.withColumn("span", span(F.col("at"))).join(marks.select("app_id", "span").distinct(), ["app_id", "span"], "left_semi")
    time = F.col("timeTakenInMilliSecs")
    per_time = near.dropDuplicates(["id"]).groupBy("app_id", "span", "at").agg(
        F.count("*").alias("requests"), F.count_if("failed").alias("failed"), F.count(time).alias("timed"), F.sum(time).alias("total_ms"))
    both = per_time.unionByName(marks, allowMissingColumns=True)
    # At one time, reads stand before requests: a window's end and a total's moment are excluded.
    running = Window.partitionBy("app_id", "span").orderBy("at", F.col("event_id").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    read = both.select("app_id", "event_id", "before", "after", *[F.coalesce(F.sum(m).over(running), F.lit(0)).alias(m) for m in MEASURES])
    totals = read.filter(F.col("event_id").isNotNull()).groupBy("app_id", "event_id").agg(
        *[F.sum(F.col(m) * F.col(side)).alias(f"{m}_{side}") for m in MEASURES for side in ("before", "after")])
    mean = lambda side: F.when(F.col(f"timed_{side}") > 0, F.col(f"total_ms_{side}") / F.col(f"timed_{side}")).alias(f"mean_ms_{side}")
    return changes.join(totals, ["app_id", "event_id"]).select(
        "app_id", "event_id", "deployed_ms", "requests_before", "requests_after", "failed_before", "failed_after", mean("before"), mean("after"))


def service_map(snapshots: DataFrame, tiers: DataFrame) -> DataFrame:
    """Which tiers the requests entering at each tier go on to reach, with calls, failures and mean time.

    A request enters at its first segment marked as first in its chain; a request without
    one is left out. All its other segments are calls, also those on the entry tier. Calls are
    summed per request before requests are counted, so no pair of tiers is collected.
    """
    segments = snapshots.select(
        "requestGUID", "id", "serverStartTime", "firstInChain", "timeTakenInMilliSecs",
        F.col("applicationComponentId").alias("tier_id"), failed(F.col("userExperience")).alias("failed")).dropDuplicates(["requestGUID", "id"])
    entries = segments.filter("firstInChain").groupBy("requestGUID").agg(F.min(F.struct("serverStartTime", "id", "tier_id")).alias("entry"))
    calls = segments.join(entries, "requestGUID").filter(F.col("id") != F.col("entry.id"))
    time = F.col("timeTakenInMilliSecs")
    per_request = calls.groupBy("requestGUID", F.col("entry.tier_id").alias("entry_tier_id"), F.col("tier_id").alias("reached_tier_id")).agg(
        F.count("*").alias("calls"), F.count_if("failed").alias("failed_calls"), F.count(time).alias("timed"), F.sum(time).alias("total_ms"))
    pairs = per_request.groupBy("entry_tier_id", "reached_tier_id").agg(
        F.count("*").alias("requests"), *[F.sum(c).alias(c) for c in ("calls", "failed_calls", "timed", "total_ms")])
    names = lambda side: tiers.select(F.col("id").alias(f"{side}_tier_id"), F.col("name").alias(f"{side}_tier"))
    return pairs.join(names("entry"), "entry_tier_id", "left").join(names("reached"), "reached_tier_id", "left").select(
        "entry_tier_id", "reached_tier_id", "entry_tier", "reached_tier", "requests", "calls", "failed_calls",
        F.when(F.col("timed") > 0, F.col("total_ms") / F.col("timed")).alias("mean_ms"))
