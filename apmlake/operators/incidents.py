"""Health-rule violations grouped into incidents, with what failed and what changed around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_MINUTE, lookback_bounds
from apmlake.operators.events import merge_event_slices
from apmlake.operators.requests_traced import DEPLOYMENT, failed
from apmlake.operators.timelines import latest_so_far

CHANGES = (DEPLOYMENT, "APPLICATION_CONFIG_CHANGE")
CRITICAL = "CRITICAL"


def incidents(violations: DataFrame, as_of: str | int, gap: int = 15) -> DataFrame:
    """(app_id, began_ms, last_ms, violations, critical) of every incident.

    A violation starting at most ``gap`` minutes after the application's previous one
    belongs to the same incident. Pulls of one violation are taken together: it starts
    at the earliest start and is critical if any pull says so. Violations that start at 0 or
    earlier, or not before ``as_of``, are left out.
    """
    _, end = lookback_bounds(as_of, 0)
    single = violations.groupBy("app_id", "id").agg(
        F.min("startTimeInMillis").alias("at"), F.max(F.col("severity").eqNullSafe(F.lit(CRITICAL))).alias("critical"))
    starts = single.filter((F.col("at") > 0) & (F.col("at") < F.lit(end))).groupBy("app_id", "at").agg(
        F.count("*").alias("violations"), F.count_if("critical").alias("critical"))
    # A start reaches as far as the gap. Where no earlier one reaches a start, an incident begins.
    reach = starts.select("app_id", "at", F.lit(2).alias("kind"), (F.col("at") + F.lit(int(gap) * MS_PER_MINUTE)).alias("until"))
    marks = starts.withColumn("kind", F.lit(1)).unionByName(reach, allowMissingColumns=True)
    reached = latest_so_far(marks, "app_id", "until", ("at", "kind")).filter("kind = 1")
    begins = F.when(F.col("until").isNull() | (F.col("until") < F.col("at")), F.col("at"))
    began = latest_so_far(reached.withColumn("began_ms", begins), "app_id", "began_ms")
    return began.groupBy("app_id", "began_ms").agg(
        F.max("at").alias("last_ms"), F.sum("violations").alias("violations"), F.sum("critical").alias("critical"))


def incident_report(violations: DataFrame, snapshots: DataFrame, events: DataFrame, as_of: str | int,
                    gap: int = 15, lead: int = 60) -> DataFrame:
    """Incidents with the requests that failed meanwhile and the last change before each.

    Requests count from an incident's begin to ``gap`` minutes after its last start; as
    incidents lie further apart than that, each request meets at most one, the latest
    begun. A change counts if it came at most ``lead`` minutes before the begin; of
    changes at one time the one with the greatest id is named.
    """
    found = incidents(violations, as_of, gap)
    requests = snapshots.filter(F.col("firstInChain") & failed(F.col("userExperience"))) \
        .select("app_id", "id", F.col("serverStartTime").alias("at")).dropDuplicates(["app_id", "id"])
    during = F.struct("began_ms", "last_ms").alias("incident")
    timeline = found.select("app_id", F.col("began_ms").alias("at"), F.lit(0).alias("kind"), during) \
        .unionByName(requests.select("app_id", "at", F.lit(1).alias("kind")), allowMissingColumns=True)
    met = latest_so_far(timeline, "app_id", "incident", ("at", "kind")).filter(
        (F.col("kind") == 1) & (F.col("at") <= F.col("incident.last_ms") + F.lit(int(gap) * MS_PER_MINUTE)))
    failures = met.groupBy("app_id", F.col("incident.began_ms").alias("began_ms")).agg(F.count("*").alias("failed_requests"))

    firsts = merge_event_slices(events.select("app_id", "id", "eventTime", "type", "fetched_at"))
    changes = firsts.filter(F.col("type").isin(*CHANGES)).select(
        "app_id", F.col("eventTime").alias("at"), F.lit(0).alias("kind"), "id", F.struct("id", "type", "eventTime").alias("change"))
    begins = found.select("app_id", F.col("began_ms").alias("at"), F.lit(1).alias("kind"))
    before = latest_so_far(changes.unionByName(begins, allowMissingColumns=True), "app_id", "change", ("at", "kind", "id")).filter(
        (F.col("kind") == 1) & (F.col("change.eventTime") >= F.col("at") - F.lit(int(lead) * MS_PER_MINUTE)))
    before = before.select("app_id", F.col("at").alias("began_ms"), F.col("change.id").alias("change_id"),
                           F.col("change.type").alias("change_type"), F.col("change.eventTime").alias("change_ms"))
    key = ["app_id", "began_ms"]
    return found.join(failures, key, "left").join(before, key, "left").select(
        *key, "last_ms", "violations", "critical", F.coalesce("failed_requests", F.lit(0)).alias("failed_requests"),
        "change_id", "change_type", "change_ms")
