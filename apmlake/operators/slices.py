"""Planning event pulls in time slices.

The events listing returns at most a fixed number of rows per response, so a
look-back is pulled in back-to-back slices. A slice that comes back full is
split into a newer half (never narrower than the floor width) and the older
remainder, until no slice is full or a full slice is already at the floor; such
a slice is flagged ``truncated``.

All slice boundaries are whole minutes back from ``as_of``, and a slice is always
split at the same minute. So each event lies in a few known slices, one per width,
and one aggregate counts every slice that holds events. A part of a slice never has
more events than the whole, so the slices to pull are those whose own count stops the
splitting and whose wider slice was full: no rounds, no range join and no grid of minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_MINUTE, lookback_bounds

DEFAULT_SLICE_WIDTH = 240
EVENTS_PER_RESPONSE = 600
FLOOR_WIDTH = 5


def event_time_slices(applications: DataFrame, as_of: str | int, minutes: int = 1440,
                      width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Per distinct application: slices going back from ``as_of``; each is
    ``width`` minutes except the oldest, which takes the remainder. Slice 0 is
    the newest. Bounds are epoch ms, half-open."""
    _, end = lookback_bounds(as_of, 0)
    minutes, width = int(minutes), int(width)
    apps = applications.select(F.col("id").alias("app_id")).distinct()
    n = -(-minutes // width) if minutes > 0 else 0
    if n == 0:
        return apps.select("app_id", F.lit(0).alias("slice_no"), F.lit(0).cast("bigint").alias("start_ms"),
                           F.lit(0).cast("bigint").alias("end_ms"), F.lit(0).alias("width_min")).limit(0)
    k = F.col("slice_no")
    end_off = k * F.lit(width)
    width_min = F.least(F.lit(width), F.lit(minutes) - end_off)
    return (apps.select("app_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("slice_no"))
            .select("app_id", k.cast("int").alias("slice_no"),
                    (F.lit(end) - (end_off + width_min) * F.lit(MS_PER_MINUTE)).cast("bigint").alias("start_ms"),
                    (F.lit(end) - end_off * F.lit(MS_PER_MINUTE)).cast("bigint").alias("end_ms"),
                    width_min.cast("int").alias("width_min")))


def _split(piece: F.Column, floor: int) -> tuple[F.Column, F.Column]:
    """The newer and the older part of a slice, each ``off`` (minutes back) and ``width_min``."""
    newer = F.greatest(F.lit(floor), F.floor(piece["width_min"] / 2).cast("int"))
    return (F.struct(piece["off"].alias("off"), newer.alias("width_min")),
            F.struct((piece["off"] + newer).alias("off"), (piece["width_min"] - newer).alias("width_min")))


def _slices_around(minute: F.Column, minutes: int, width: int, floor: int) -> F.Column:
    """All slices that may hold a minute (counted back from the end), from the planned one to the narrowest."""
    off = minute - minute % F.lit(width)
    planned = F.struct(off.alias("off"), F.least(F.lit(width), F.lit(minutes) - off).alias("width_min"))

    def narrower(found: F.Column, _: F.Column) -> F.Column:
        last = F.element_at(found, -1)
        newer, older = _split(last, floor)
        part = F.when(minute < older["off"], newer).otherwise(older)
        return F.when(last["width_min"] > F.lit(floor), F.concat(found, F.array(part))).otherwise(found)

    # A part is at most half as wide, rounded up, or as wide as the floor.
    return F.aggregate(F.sequence(F.lit(0), F.lit(width.bit_length())), F.array(planned), narrower)


def slice_counts(events: DataFrame, as_of: str | int, minutes: int, width: int, floor: int) -> DataFrame:
    """Distinct events per application and slice, for every slice that splitting may reach and that holds any.

    Events are first counted by the minutes their copies lie in, so each
    application has few rows when its slices are looked up.
    """
    start, end = lookback_bounds(as_of, minutes)
    t = F.col("eventTime")
    minute = F.floor((F.lit(end) - 1 - t) / F.lit(MS_PER_MINUTE)).cast("int")
    by_minutes = (events.filter((t >= F.lit(start)) & (t < F.lit(end)) & F.col("id").isNotNull())
                  .groupBy("app_id", "id").agg(F.sort_array(F.collect_set(minute)).alias("at"))
                  .groupBy("app_id", "at").agg(F.count("*").alias("n")))
    around = F.flatten(F.transform("at", lambda m: _slices_around(m, minutes, width, floor)))
    return (by_minutes.select("app_id", "n", F.inline(F.array_distinct(around)))
            .groupBy("app_id", "off", "width_min").agg(F.sum("n").alias("events")))


def split_saturated_slices(applications: DataFrame, events: DataFrame, as_of: str | int,
                           minutes: int = 1440, width: int = DEFAULT_SLICE_WIDTH,
                           cap: int = EVENTS_PER_RESPONSE, floor: int = FLOOR_WIDTH) -> DataFrame:
    """Every application's slices, full ones split until none is full above the floor width."""
    minutes, width, floor = int(minutes), int(width), max(int(floor), 1)
    _, end = lookback_bounds(as_of, 0)
    full = F.col("events") >= F.lit(int(cap))
    plan = event_time_slices(applications, as_of, minutes, width)
    planned = plan.select("app_id", ((F.lit(end) - F.col("end_ms")) / F.lit(MS_PER_MINUTE)).cast("int").alias("off"),
                          "width_min", F.lit(0).cast("bigint").alias("events"), F.lit(True).alias("reached"))
    counts = slice_counts(events, as_of, minutes, width, floor).join(
        applications.select(F.col("id").alias("app_id")), "app_id", "left_semi")
    # A counted slice gives its count, and a full one also reaches its two parts.
    row = lambda piece, n, reached: F.struct(piece["off"].alias("off"), piece["width_min"].alias("width_min"),
                                             n.cast("bigint").alias("events"), F.lit(reached).alias("reached"))
    own = F.struct("off", "width_min")
    counted = row(own, F.col("events"), False)
    parts = [row(part, F.lit(0), True) for part in _split(own, floor)]
    splits = full & (F.col("width_min") > F.lit(floor))
    known = counts.select("app_id", F.inline(F.when(splits, F.array(counted, *parts)).otherwise(F.array(counted))))
    slices = (planned.unionByName(known).groupBy("app_id", "off", "width_min")
              .agg(F.sum("events").alias("events"), F.bool_or("reached").alias("reached"))
              .filter(F.col("reached") & ~splits))
    return slices.select(
        "app_id",
        (F.lit(end) - (F.col("off") + F.col("width_min")) * F.lit(MS_PER_MINUTE)).cast("bigint").alias("start_ms"),
        (F.lit(end) - F.col("off") * F.lit(MS_PER_MINUTE)).cast("bigint").alias("end_ms"),
        F.col("width_min").cast("int").alias("width_min"),
        "events",
        (full & (F.col("width_min") <= F.lit(floor))).alias("truncated"),
    )
