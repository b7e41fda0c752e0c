"""Health-rule violations: timestamps, latest state, report and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_MINUTE, epoch_ms_to_timestamp, lookback_bounds
from apmlake.operators.dedup import latest_per_key

VIOLATION_KEY = ["app_id", "id"]
# Epoch columns and the timestamp columns derived from them.
VIOLATION_TIME_COLUMNS = {
    "startTime": "startTimeInMillis",
    "detectedTime": "detectedTimeInMillis",
    "endTime": "endTimeInMillis",
}


def coerce_epoch_columns(violations: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Add timestamp columns beside their epoch-ms sources; values that are not
    integers or lie outside the convertible range become null."""
    mapping = mapping or VIOLATION_TIME_COLUMNS
    return violations.withColumns({
        target: epoch_ms_to_timestamp(F.col(source).try_cast("bigint"))
        for target, source in mapping.items()
    })


def latest_violations(violations: DataFrame) -> DataFrame:
    """Each violation ``(app_id, id)`` in its latest pulled state."""
    return latest_per_key(violations, VIOLATION_KEY)


def violation_report(violations: DataFrame, as_of: str | int = "2026-03-15T00:00:00Z",
                     minutes: int = 60) -> DataFrame:
    """Violations started in the look-back, or still open (end 0) and started
    before ``as_of``, in their latest state. No severity filter."""
    start, end = lookback_bounds(as_of, minutes)
    cols = ["app_id", "id", "name", "severity", "incidentStatus", "startTimeInMillis",
            "detectedTimeInMillis", "endTimeInMillis", "fetched_at"]
    latest = latest_violations(violations.select(*cols))
    s = F.col("startTimeInMillis")
    keep = ((s >= F.lit(start)) & (s < F.lit(end))) | ((F.col("endTimeInMillis") == 0) & (s < F.lit(end)))
    return (coerce_epoch_columns(latest.filter(keep))
            .select("app_id", F.col("id").alias("violation_id"), "name", "severity",
                    "incidentStatus", "startTime", "detectedTime", "endTime"))


def violation_durations(violations: DataFrame) -> DataFrame:
    """Per application and rule: resolved violations, mean and longest minutes."""
    cols = ["app_id", "id", "name", "incidentStatus", "startTimeInMillis", "endTimeInMillis",
            "fetched_at"]
    latest = latest_violations(violations.select(*cols))
    s, e = F.col("startTimeInMillis"), F.col("endTimeInMillis")
    resolved = latest.filter((F.col("incidentStatus") == "RESOLVED") & (s > 0) & (e >= s))
    minutes = (e - s) / F.lit(float(MS_PER_MINUTE))
    return resolved.groupBy("app_id", "name").agg(
        F.count("*").alias("resolved"), F.avg(minutes).alias("mean_minutes"),
        F.max(minutes).alias("max_minutes"))


def violation_state(violations: DataFrame) -> DataFrame:
    """Current state per violation: open flag and end time (0 and -1 mean none)."""
    e = F.col("endTimeInMillis")
    return latest_violations(violations).select(
        "app_id", "id", "incidentStatus",
        (F.col("incidentStatus") == F.lit("OPEN")).alias("is_open"),
        F.when(e.isin(0, -1), F.lit(None)).otherwise(epoch_ms_to_timestamp(e)).alias("end_time"),
        "fetched_at")
