"""How many intervals are open at once, from their starts and ends alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_DAY, lookback_bounds


def violation_intervals(violations: DataFrame, as_of: str | int) -> DataFrame:
    """(app_id, id, start_ms, end_ms): when each violation was open, its pulls taken together.

    A later pull with an end outweighs earlier ones without. A violation without any end
    is open until ``as_of`` if no pull says otherwise; else its end is unknown and it is
    left out, as are those without a start or of no length.
    """
    _, now = lookback_bounds(as_of, 0)
    pulls = violations.groupBy("app_id", "id").agg(
        F.min("startTimeInMillis").alias("start_ms"), F.max("endTimeInMillis").alias("end"),
        F.bool_and(F.col("incidentStatus").eqNullSafe(F.lit("OPEN"))).alias("open"))
    end = F.when(F.col("end") > 0, F.least("end", F.lit(now))).when(F.col("open"), F.lit(now))
    return pulls.withColumn("end_ms", end).filter((F.col("start_ms") > 0) & (F.col("end_ms") > F.col("start_ms"))) \
        .select("app_id", "id", "start_ms", "end_ms")


def open_counts(intervals: DataFrame) -> DataFrame:
    """(app_id, at, change, open): how many of an application's intervals are open from each time on.

    Starts and ends are summed per time first. A running total then goes over one day;
    each day begins with what the days before it left open, so an application with most
    of the rows is spread over as many tasks as it has days.
    """
    ends = F.array(F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_ms").alias("at"), F.lit(-1).alias("change")))
    changes = intervals.select("app_id", F.inline(ends)).groupBy("app_id", "at").agg(F.sum("change").alias("change"))
    by_day = changes.withColumn("day", F.floor(F.col("at") / F.lit(MS_PER_DAY)))
    earlier = Window.partitionBy("app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.groupBy("app_id", "day").agg(F.sum("change").alias("total")).select(
        "app_id", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("app_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = by_day.withColumn("within", F.sum("change").over(within))
    return running.join(days, ["app_id", "day"]).select("app_id", "at", "change", (F.col("before") + F.col("within")).alias("open"))


def open_violation_peaks(violations: DataFrame, as_of: str | int) -> DataFrame:
    """Per application: violations, the most open at once, when first, and for how long any was open."""
    intervals = violation_intervals(violations, as_of)
    before = F.col("open") - F.col("change")
    # The time with any open is the times at which the last closed, less those at which the first opened.
    turn = F.when((F.col("open") == 0) & (before > 0), F.col("at")).when((F.col("open") > 0) & (before == 0), -F.col("at")).otherwise(0)
    peaks = open_counts(intervals).groupBy("app_id").agg(
        F.max("open").alias("peak_open"), F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak"), F.sum(turn).alias("violated_ms"))
    return intervals.groupBy("app_id").agg(F.count("*").alias("violations")).join(peaks, "app_id").select(
        "app_id", "violations", "peak_open", (-F.col("peak.earliest")).alias("peak_ms"), "violated_ms")
