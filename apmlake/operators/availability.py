"""When each tier, node and server was last seen.

Availability comes from metric series addressed by ``(metric_app,
metric_path)``. A point counts when its time lies in the look-back
``[as_of - minutes, as_of)``, is neither 0 nor null, and its series was found.
A value of 0 (agent reported down) still counts as seen.

Per-row requests of the original tool become one aggregate over the points and
an equi-join on the series key. The look-back filter is a range on
``startTimeInMillis``, which reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.functions.epochs import MS_PER_MINUTE, epoch_ms_to_timestamp, epoch_ms_to_utc_date, lookback_bounds
from apmlake.functions.metric_keys import (
    NOT_FOUND_METRIC, SERVER_METRIC_APP, node_metric_path, server_metric_path, tier_metric_path,
)

SERIES_KEY = ["metric_app", "metric_path"]


def counting_points(points: DataFrame, as_of: str | int | None, minutes: int) -> DataFrame:
    """Points that count as a sighting within the look-back; at any time if ``as_of`` is None."""
    t = F.col("startTimeInMillis")
    valid = points.filter((t != F.lit(0)) & (F.col("metricName") != F.lit(NOT_FOUND_METRIC)))
    if as_of is None:
        return valid
    start, end = lookback_bounds(as_of, minutes)
    return valid.filter((t >= F.lit(start)) & (t < F.lit(end)))


def last_seen(points: DataFrame, as_of: str | int | None, minutes: int) -> DataFrame:
    """Each series' last counting point: ``last_time`` and its ``last_value``.

    Among points at the same time the greatest value wins, so repeated points
    change nothing. Duplicates of a (series, time) are first collapsed with a
    hash aggregate; after that the time is unique per series, so ``max_by`` is
    exact and the second aggregate is a hash aggregate too.
    """
    pts = counting_points(points, as_of, minutes)
    per_time = (pts.groupBy(*SERIES_KEY, "startTimeInMillis")
                .agg(F.max("current").alias("current")))
    return per_time.groupBy(*SERIES_KEY).agg(
        epoch_ms_to_timestamp(F.max("startTimeInMillis")).alias("last_time"),
        F.max_by("current", "startTimeInMillis").alias("last_value"),
    )


def last_ever(points: DataFrame, as_of: str | int) -> DataFrame:
    """Each series' greatest valid time before ``as_of``, with no lower bound."""
    _, end = lookback_bounds(as_of, 0)
    t = F.col("startTimeInMillis")
    valid = points.filter((t < F.lit(end)) & (t != F.lit(0))
                          & (F.col("metricName") != F.lit(NOT_FOUND_METRIC)))
    return valid.groupBy(*SERIES_KEY).agg(F.max("startTimeInMillis").alias("last_ever_ms"))


def _app_names(applications: DataFrame) -> DataFrame:
    return applications.select(F.col("id").alias("_app_id"), F.col("name").alias("metric_app"))


def tier_series(tiers: DataFrame, applications: DataFrame) -> DataFrame:
    """Tiers with the key of their availability series."""
    apps = _app_names(applications)
    return (tiers.join(apps, tiers["app_id"] == apps["_app_id"], "left").drop("_app_id")
            .withColumn("metric_path", tier_metric_path(F.col("name"), F.col("agentType"))))


def node_series(nodes: DataFrame, applications: DataFrame) -> DataFrame:
    apps = _app_names(applications)
    return (nodes.join(apps, nodes["app_id"] == apps["_app_id"], "left").drop("_app_id")
            .withColumn("metric_path", node_metric_path(F.col("tierName"), F.col("name"),
                                                        F.col("agentType"))))


def server_series(servers: DataFrame) -> DataFrame:
    return servers.withColumns({
        "metric_app": F.lit(SERVER_METRIC_APP),
        "metric_path": server_metric_path(F.col("hierarchy"), F.col("hostId"), F.col("type")),
    })


def tier_availability(tiers: DataFrame, applications: DataFrame, points: DataFrame,
                      as_of: str | int, minutes: int = 60) -> DataFrame:
    """Adds ``last_seen_tier`` (time) and ``last_seen_tier_node_count`` (value)."""
    seen = last_seen(points, as_of, minutes)
    return (tier_series(tiers, applications).join(seen, SERIES_KEY, "left")
            .select(F.col("id").alias("tier_id"), "app_id", F.col("name").alias("tier_name"),
                    F.col("last_time").alias("last_seen_tier"),
                    F.col("last_value").alias("last_seen_tier_node_count")))


def node_availability(nodes: DataFrame, applications: DataFrame, points: DataFrame,
                      as_of: str | int, minutes: int = 60) -> DataFrame:
    """Adds ``last_seen_node``; the reported value is not kept."""
    seen = last_seen(points, as_of, minutes).select(*SERIES_KEY, "last_time")
    return (node_series(nodes, applications).join(seen, SERIES_KEY, "left")
            .select(F.col("id").alias("node_id"), "app_id", F.col("name").alias("node_name"),
                    F.col("last_time").alias("last_seen_node")))


def server_availability(servers: DataFrame, points: DataFrame, as_of: str | int,
                        minutes: int = 60) -> DataFrame:
    """Adds ``last_seen_server`` from the machine agent's series."""
    seen = last_seen(points, as_of, minutes).select(*SERIES_KEY, "last_time")
    return (server_series(servers).join(seen, SERIES_KEY, "left")
            .select("id", "name", "hostId", F.col("last_time").alias("last_seen_server")))


def offline_agents(nodes: DataFrame, applications: DataFrame, points: DataFrame,
                   as_of: str | int, minutes: int = 60) -> DataFrame:
    """Nodes with no valid availability point in the look-back, with when they
    were last heard from at all and the whole minutes of silence since."""
    start, end = lookback_bounds(as_of, minutes)
    ever = last_ever(points, as_of)
    silent = F.col("last_ever_ms").isNull() | (F.col("last_ever_ms") < F.lit(start))
    return (node_series(nodes, applications).join(ever, SERIES_KEY, "left")
            .filter(silent)
            .select(F.col("id").alias("node_id"), "app_id", F.col("name").alias("node_name"),
                    epoch_ms_to_timestamp(F.col("last_ever_ms")).alias("last_ever"),
                    F.floor((F.lit(end) - F.col("last_ever_ms")) / F.lit(MS_PER_MINUTE))
                    .cast("bigint").alias("minutes_silent")))


def nodes_by_day(nodes: DataFrame, applications: DataFrame, points: DataFrame, as_of: str | int) -> DataFrame:
    """Every node once for each UTC ``day`` before ``as_of`` on which its series reported."""
    _, end = lookback_bounds(as_of, 0)
    t = F.col("startTimeInMillis")
    days = counting_points(points, None, 0).filter(t < F.lit(end)).select(*SERIES_KEY, epoch_ms_to_utc_date(t).alias("day")).distinct()
    return node_series(nodes, applications).join(days, SERIES_KEY)


def last_seen_text(df: DataFrame, column: str) -> DataFrame:
    """A last-seen timestamp column rendered as 12-hour report text."""
    from apmlake.functions.epochs import REPORT_TIME_FORMAT, format_timestamp

    return df.withColumn(column, format_timestamp(F.col(f"`{column}`"), REPORT_TIME_FORMAT))


def _with_last_seen(series: DataFrame, points: DataFrame, as_of: str | int | None, minutes: int,
                    columns: dict[str, str]) -> DataFrame:
    """Rows with the key of their availability series, plus what it last reported:
    ``columns`` names the outcome of ``last_seen``. One row for each input row."""
    seen = last_seen(points, as_of, minutes).select(*SERIES_KEY, *[F.col(c).alias(n) for c, n in columns.items()])
    return series.join(seen, SERIES_KEY, "left").drop(*SERIES_KEY)


def tier_inventory(tiers: DataFrame, applications: DataFrame, points: DataFrame,
                   as_of: str | int | None, minutes: int = 60) -> DataFrame:
    """Every tier with ``Last Seen Tier`` (report text) and ``Last Seen Tier -
    Node Count``, the table the report shows for tiers."""
    names = {"last_time": "Last Seen Tier", "last_value": "Last Seen Tier - Node Count"}
    return last_seen_text(_with_last_seen(tier_series(tiers, applications), points, as_of, minutes, names),
                          "Last Seen Tier")


def node_last_seen(nodes: DataFrame, applications: DataFrame, points: DataFrame,
                   as_of: str | int | None, minutes: int = 60) -> DataFrame:
    """Every node with ``Last Seen Node`` (a timestamp)."""
    return _with_last_seen(node_series(nodes, applications), points, as_of, minutes, {"last_time": "Last Seen Node"})


def server_inventory(servers: DataFrame, points: DataFrame, as_of: str | int | None,
                     minutes: int = 60) -> DataFrame:
    """Every server with ``Last Seen Server`` (report text), the table the
    report shows for servers."""
    return last_seen_text(_with_last_seen(server_series(servers), points, as_of, minutes,
                                          {"last_time": "Last Seen Server"}), "Last Seen Server")
