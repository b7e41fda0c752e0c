"""Controller events: look-back filters, de-duplication and readable entities.

``CUSTOM`` events have their own report. General events default to severities WARN and ERROR, custom events
to INFO, WARN and ERROR. Type, severity and time filters are plain predicates,
so they reach the Parquet scan; de-duplication runs after them, on the rows
that survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.functions.entities import entity_list_text, entity_text
from apmlake.functions.epochs import epoch_ms_to_timestamp, epoch_ms_to_utc_date, lookback_bounds
from apmlake.operators.dedup import earliest_per_key

# The event types a controller can be asked for.
CATALOG_EVENT_TYPES = [
    "AGENT_CONFIGURATION", "AGENT_EVENT", "AGENT_STATUS", "APPLICATION_CONFIG_CHANGE", "APPLICATION_DEPLOYMENT",
    "APPLICATION_ERROR", "BACKEND_DISCOVERED", "CUSTOM", "DEADLOCK", "DIAGNOSTIC_SESSION",
    "ERROR_DIAGNOSTIC_SESSION", "MEMORY_LEAK_DIAGNOSTICS", "POLICY_CLOSE_CRITICAL", "POLICY_CLOSE_WARNING",
    "POLICY_OPEN_CRITICAL", "POLICY_OPEN_WARNING", "SERVICE_ENDPOINT_DISCOVERED", "SLOW_DIAGNOSTIC_SESSION",
]
SEVERITIES = ("INFO", "WARN", "ERROR")
DEFAULT_GENERAL_SEVERITIES = ("WARN", "ERROR")
DEFAULT_CUSTOM_SEVERITIES = ("INFO", "WARN", "ERROR")
CUSTOM = "CUSTOM"
EVENT_KEY = ["app_id", "id"]


def in_time_range(df: DataFrame, column: str, as_of: str | int | None = None, minutes: int = 60,
                  start: int | None = None, end: int | None = None) -> DataFrame:
    """Rows whose epoch-ms ``column`` lies in ``[as_of - minutes, as_of)`` or,
    when both are given, in ``[start, end)``."""
    if start is None or end is None:
        start, end = lookback_bounds(as_of, minutes)
    c = F.col(column)
    return df.filter((c >= F.lit(int(start))) & (c < F.lit(int(end))))


def filter_time_range(events: DataFrame, as_of: str | int | None = None, minutes: int = 60,
                      start: int | None = None, end: int | None = None) -> DataFrame:
    return in_time_range(events, "eventTime", as_of, minutes, start, end)


def merge_event_slices(events: DataFrame) -> DataFrame:
    """One row per ``(app_id, id)``: the copy with the earliest ``fetched_at``."""
    return earliest_per_key(events, EVENT_KEY)


def select_events(events: DataFrame, types, severities, as_of: str | int, minutes: int = 60,
                  tier: str | None = None) -> DataFrame:
    """Events of the given types and severities in the look-back, one per
    ``(app_id, id)``. No types gives no rows; null never matches. ``tier``
    optionally keeps events whose affected entities name that tier."""
    types = list(types or [])
    if not types:
        return events.limit(0)
    out = (filter_time_range(events, as_of, minutes)
           .filter(F.col("type").isin(types) & F.col("severity").isin(list(severities))))
    if tier is not None:
        out = out.filter(F.exists(F.col("affectedEntities"),
                                  lambda e: F.coalesce(e["name"], e["entityName"]) == F.lit(tier)))
    return merge_event_slices(out)


def filter_events(events: DataFrame, types, severities=DEFAULT_GENERAL_SEVERITIES,
                  as_of: str | int = "2026-03-15T00:00:00Z", minutes: int = 60,
                  tier: str | None = None) -> DataFrame:
    return (select_events(events, types, severities, as_of, minutes, tier)
            .select("app_id", F.col("id").alias("event_id"),
                    epoch_ms_to_timestamp(F.col("eventTime")).alias("eventTime"), "type", "severity"))


def flatten_event_entities(events: DataFrame) -> DataFrame:
    """Replace the entity columns by their text rendering."""
    return events.withColumns({
        "affectedEntities": entity_list_text(F.col("affectedEntities")),
        "triggeredEntity": entity_text(F.col("triggeredEntity")),
    })


def event_report(events: DataFrame, types, severities, as_of: str | int, minutes: int = 60,
                 tier: str | None = None) -> DataFrame:
    selected = select_events(events, types, severities, as_of, minutes, tier)
    return (flatten_event_entities(selected)
            .select("app_id", F.col("id").alias("event_id"),
                    epoch_ms_to_timestamp(F.col("eventTime")).alias("eventTime"), "type",
                    "severity", "summary", "affectedEntities", "triggeredEntity"))


def general_event_report(events: DataFrame, types=None, severities=DEFAULT_GENERAL_SEVERITIES,
                         as_of: str | int = "2026-03-15T00:00:00Z", minutes: int = 60,
                         tier: str | None = None) -> DataFrame:
    """General events of chosen types (default: the whole catalog)."""
    return event_report(events, CATALOG_EVENT_TYPES if types is None else types, severities,
                        as_of, minutes, tier)


def custom_event_report(events: DataFrame, severities=DEFAULT_CUSTOM_SEVERITIES,
                        as_of: str | int = "2026-03-15T00:00:00Z", minutes: int = 60,
                        tier: str | None = None) -> DataFrame:
    """CUSTOM events; an event can also appear in the general report."""
    return event_report(events, [CUSTOM], severities, as_of, minutes, tier)


def event_volume_by_day(events: DataFrame) -> DataFrame:
    """Distinct events per application, UTC day, type and severity.

    Copies of an event agree on its time, type and severity, so counting
    distinct ids inside each group is exact; Spark aggregates the distinct ids
    map-side first, which keeps a busy application spread over all tasks.
    """
    return (events.withColumn("day", epoch_ms_to_utc_date(F.col("eventTime")))
            .groupBy("app_id", "day", "type", "severity")
            .agg(F.count_distinct("id").alias("events")))
