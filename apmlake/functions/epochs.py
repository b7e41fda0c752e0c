"""Epoch-millisecond conversions.

All results are independent of the session time zone: instants are built with
``timestamp_millis`` and rendered from their UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude (ms) that converts: the span of a signed 64-bit count of
# nanoseconds (about 292 years either side of 1970).
MAX_EPOCH_MS = 9_223_372_036_854
MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000
# 12-hour report format, e.g. 01/01/2024 12:00:00 AM
REPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def epoch_ms_to_timestamp(millis: Column) -> Column:
    """Epoch ms to a timestamp; null or out-of-range values give null.

    0 and -1 are ordinary instants.
    """
    return F.when(millis.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(millis))


def utc_wall_clock(millis: Column) -> Column:
    """Epoch ms as a zone-less UTC wall-clock value.

    Counted from the epoch itself, so no clock change of the session's zone shifts it.
    """
    days, rest = F.floor(millis / F.lit(MS_PER_DAY)), F.pmod(millis, F.lit(MS_PER_DAY))
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        days.cast("int"), F.lit(0), F.lit(0), (rest / 1000).cast("decimal(18,6)"))


def format_epoch_ms(millis: Column, fmt: str = REPORT_TIME_FORMAT) -> Column:
    """Epoch ms as UTC text; milliseconds are dropped, not rounded."""
    return F.date_format(utc_wall_clock(F.when(millis.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), millis)), fmt)


def format_timestamp(ts: Column, fmt: str) -> Column:
    return F.date_format(utc_wall_clock(F.unix_millis(ts)), fmt)


def epoch_ms_to_utc_date(millis: Column) -> Column:
    """The UTC calendar date of an epoch-ms instant."""
    guarded = F.when(millis.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), millis)
    return F.date_from_unix_date(F.floor(guarded / F.lit(MS_PER_DAY)).cast("int"))


def to_epoch_ms(iso_instant: str) -> int:
    """Parse an ISO-8601 instant such as ``2026-03-15T00:00:00Z`` to epoch ms."""
    from datetime import datetime, timezone

    text = iso_instant.strip().replace("Z", "+00:00")
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp() * 1000)


def lookback_bounds(as_of: str | int, minutes: int) -> tuple[int, int]:
    """Half-open bounds ``[as_of - minutes, as_of)`` in epoch ms."""
    end = as_of if isinstance(as_of, int) else to_epoch_ms(as_of)
    return end - int(minutes) * MS_PER_MINUTE, end
