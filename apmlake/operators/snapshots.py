"""Request-snapshot filters, joins and report columns.

Snapshots are the largest table. Every operator here is a narrow projection or
filter except the dimension joins (tiers, nodes, transactions, applications).
A single join is left to adaptive execution, which broadcasts a small measured
dimension and otherwise runs a skew-aware sort-merge join (one business
transaction may hold a large share of all snapshots). The full report measures
its dimensions and either broadcasts them all or joins them to the narrow key
columns and joins back once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apmlake.functions.colors import user_experience_color
from apmlake.functions.epochs import format_epoch_ms, lookback_bounds
from apmlake.session import checkpoint_root

# The snapshot listing returns at most this much look-back.
MAX_SNAPSHOT_MINUTES = 20_159
# Caps on snapshots per application: the library default and the older one.
DEFAULT_SNAPSHOT_CAP = 1_000_000
LEGACY_SNAPSHOT_CAP = 65_000
# Start times are counted by the hour, the minute and the millisecond to find where a cap is reached.
CUT_WIDTHS_MS = (3_600_000, 60_000, 1)
HALF_HOUR_MS = 1_800_000

SNAPSHOT_COLUMNS = (
    "id", "app_id", "requestGUID", "applicationId", "applicationComponentId",
    "applicationComponentNodeId", "businessTransactionId", "serverStartTime", "localStartTime",
    "localID", "userExperience", "timeTakenInMilliSecs", "firstInChain", "url", "summary",
    "exitCalls", "collectorData",
)

# Columns made redundant by the joins of the snapshot report.
CURATED_SNAPSHOT_DROPS = (
    "accountGuid", "app_id_tier", "app_id_node", "app_id_app", "app_name_app", "app_name_node",
    "agentType_node", "applicationId", "appAgentPresent", "bt_id", "description",
    "description_app", "entryPointTypeString", "id", "ipAddresses", "localID",
    "nodeUniqueLocalId", "numberOfNodes", "serverStartTime", "tierId_bt", "tierName_bt",
)


def filter_snapshots(snapshots: DataFrame, as_of: str | int, minutes: int = 60,
                     first_in_chain: bool = True, exit_calls: bool = False,
                     props: bool = False) -> DataFrame:
    """Snapshots started in ``[as_of - minutes, as_of)``; the look-back is clamped
    to the listing's limit. Optionally only first segments of each request;
    exit calls and collector data only on demand."""
    start, end = lookback_bounds(as_of, min(int(minutes), MAX_SNAPSHOT_MINUTES))
    t = F.col("serverStartTime")
    out = snapshots.filter((t >= F.lit(start)) & (t < F.lit(end)))
    if first_in_chain:
        out = out.filter(F.col("firstInChain") == F.lit(True))
    drops = [c for c, keep in (("exitCalls", exit_calls), ("collectorData", props)) if not keep]
    return out.drop(*drops)


def _narrow_cuts(buckets: DataFrame) -> DataFrame:
    """Per application, the bucket of start times in which its cap is reached.

    ``buckets`` have the application, the start of their time, their rows ``_n`` and
    the rows ``_left`` that the application may still have. Applications that
    stay within their cap drop out.
    """
    newer = (Window.partitionBy("_app").orderBy(F.col("_time").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("_left") - F.coalesce(F.sum("_n").over(newer), F.lit(0))
    return (buckets.withColumn("_left", left).filter((F.col("_left") >= 0) & (F.col("_left") < F.col("_n")))
            .select("_app", "_time", "_left"))


def _cap_cuts(snapshots: DataFrame, n: int) -> DataFrame:
    """One row per application with more than ``n`` snapshots: the millisecond in which
    the cap is reached, and how many rows of that millisecond are still within it."""
    rows = snapshots.select(F.col("app_id").alias("_app"), F.col("serverStartTime").alias("_ms"))
    inside = rows.withColumn("_left", F.lit(n).cast("bigint"))
    for width in CUT_WIDTHS_MS:
        start = F.col("_ms") - F.pmod(F.col("_ms"), F.lit(width))
        cuts = _narrow_cuts(inside.groupBy("_app", start.alias("_time"), "_left").agg(F.count("*").alias("_n")))
        found = cuts.withColumnRenamed("_app", "_cut_app")
        inside = rows.join(F.broadcast(found), F.col("_app").eqNullSafe(F.col("_cut_app")) & start.eqNullSafe(F.col("_time")))
    return cuts


def _rank_within(rows: DataFrame, group: list[str], order: list) -> DataFrame:
    """Add ``_rank``, each row's 1-based position in ``order`` within its group,
    without putting a whole group into one task.

    A global sort range-partitions the rows on group and order keys, so even a
    group holding most rows is spread over many sorted partitions. Within a
    partition, rows keep their sorted order, so a row's local position is its
    generated id minus the partition's base id. Per (group, partition), the
    rows of the group in earlier partitions come from a small table of counts
    (at most one row per group and partition), and the rank is that offset
    plus the position inside the partition. Rows equal in every sort key are
    copies, so their relative order does not matter.
    """
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    placed = (rows.orderBy(*[F.col(c) for c in group], *order)
              .withColumns({"_part": part, "_local": local}))
    # Partitions and positions are read twice below; a reliable checkpoint
    # fixes them once, whatever the planner reuses or recomputes.
    checkpoint_root(rows.sparkSession)
    placed = placed.checkpoint(eager=True)
    counts = placed.groupBy(*group, "_part").agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(c).alias(f"_of_{c}") for c in group], F.col("_part").alias("_of_part"),
                             "_first", "_earlier")
    own = F.col("_part") == F.col("_of_part")
    for c in group:
        own = own & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    # The rows are sorted, so there are hardly more offsets than groups and partitions.
    return (placed.join(F.broadcast(offsets), own)
            .withColumn("_rank", F.col("_earlier") + F.col("_local") - F.col("_first") + F.lit(1))
            .drop("_part", "_local", "_first", "_earlier", "_of_part", *[f"_of_{c}" for c in group]))


def cap_snapshots(snapshots: DataFrame, n: int = DEFAULT_SNAPSHOT_CAP) -> DataFrame:
    """At most ``n`` snapshots per application, newest first.

    Ties are broken by request GUID, node id and segment id. A plain window
    over each application would sort a busy application's rows in one task, so
    the cut is found by counting instead: start times are counted by the hour,
    then by the minute and the millisecond of the bucket in which an
    application reaches its cap. The snapshots are then filtered by their
    application's cut where they are read, and never moved. Only the rows of
    the one millisecond at the cut are ranked, by a distributed sort (a crowded
    millisecond still spans many tasks).
    """
    checkpoint_root(snapshots.sparkSession)
    # One short row per application over its cap, read twice below.
    cuts = F.broadcast(_cap_cuts(snapshots, max(int(n), 0)).checkpoint(eager=True))
    own_cut = F.col("app_id").eqNullSafe(F.col("_app"))
    t = F.col("serverStartTime")
    newer = (snapshots.join(cuts, own_cut, "left")
             .filter(F.col("_left").isNull() | F.coalesce(t > F.col("_time"), t.isNotNull())))
    tied = snapshots.join(cuts, own_cut & t.eqNullSafe(F.col("_time"))).filter(F.col("_left") > 0)
    order = [F.col("requestGUID").asc_nulls_last(), F.col("applicationComponentNodeId").asc_nulls_last(),
             F.col("id").asc_nulls_last()]
    ranked = _rank_within(tied, ["app_id"], order).filter(F.col("_rank") <= F.col("_left"))
    return newer.select(*snapshots.columns).unionByName(ranked.select(*snapshots.columns))


def snapshot_link(base_url: str) -> F.Column:
    """Viewer link covering half an hour either side of the start; the end time
    comes first. Any null part gives null."""
    t = F.col("serverStartTime")
    return F.concat(
        F.lit(base_url.rstrip("/") + "/controller/#/location=APP_SNAPSHOT_VIEWER&requestGUID="),
        F.col("requestGUID"),
        F.lit("&application="), F.col("applicationId").cast("string"),
        F.lit("&businessTransaction="), F.col("businessTransactionId").cast("string"),
        F.lit("&rsdTime=Custom_Time_Range.BETWEEN_TIMES."),
        (t + F.lit(HALF_HOUR_MS)).cast("string"), F.lit("."),
        (t - F.lit(HALF_HOUR_MS)).cast("string"),
        F.lit(".60&tab=overview&dashboardMode=force"),
    )


def snapshot_links(snapshots: DataFrame, base_url: str) -> DataFrame:
    return snapshots.withColumn("snapshot_link", snapshot_link(base_url))


def format_epoch_columns(snapshots: DataFrame) -> DataFrame:
    """Adds ``start_time`` and ``local_start_time`` as 12-hour UTC text."""
    return snapshots.withColumns({
        "start_time": format_epoch_ms(F.col("serverStartTime")),
        "local_start_time": format_epoch_ms(F.col("localStartTime")),
    })


def label_user_experience(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("row_color", user_experience_color(F.col("userExperience")))


def _attach(snapshots: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    return snapshots.join(dim, snapshots[key] == dim[dim_key], "left")


def tier_dimension(tiers: DataFrame) -> DataFrame:
    """The tier columns the snapshot report attaches."""
    return tiers.select(F.col("id").alias("tier_id"), F.col("app_id").alias("app_id_tier"),
                        F.col("name").alias("tier_name"), "type", "agentType", "description",
                        "numberOfNodes")


def node_dimension(nodes: DataFrame) -> DataFrame:
    """The node columns the snapshot report attaches."""
    return nodes.select(F.col("id").alias("node_id"), F.col("app_id").alias("app_id_node"),
                        F.col("name").alias("node_name"), F.col("type").alias("type_node"),
                        "tierId", "tierName", "machineName",
                        F.col("agentType").alias("agentType_node"), "appAgentVersion")


def transaction_dimension(bts: DataFrame) -> DataFrame:
    """The business-transaction columns the snapshot report attaches."""
    return bts.select(F.col("id").alias("bt_id"), F.col("app_id").alias("app_id_bt"),
                      F.col("name").alias("bt_name"), "entryPointType", "entryPointTypeString",
                      F.col("tierId").alias("tierId_bt"), F.col("tierName").alias("tierName_bt"))


def application_dimension(applications: DataFrame) -> DataFrame:
    """The application columns the snapshot report attaches."""
    return applications.select(F.col("id").alias("app_id_app"), F.col("name").alias("app_name_app"),
                               F.col("description").alias("description_app"), "accountGuid")


def join_snapshot_tiers(snapshots: DataFrame, tiers: DataFrame) -> DataFrame:
    """Attach the tier by ``applicationComponentId``."""
    return _attach(snapshots, tier_dimension(tiers), "applicationComponentId", "tier_id")


def join_snapshot_nodes(snapshots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach the node by ``applicationComponentNodeId``."""
    return _attach(snapshots, node_dimension(nodes), "applicationComponentNodeId", "node_id")


def join_snapshot_transactions(snapshots: DataFrame, bts: DataFrame) -> DataFrame:
    """Attach the business transaction by ``businessTransactionId``."""
    return _attach(snapshots, transaction_dimension(bts), "businessTransactionId", "bt_id")


def join_snapshot_applications(snapshots: DataFrame, applications: DataFrame) -> DataFrame:
    """Attach the application by ``applicationId``."""
    return _attach(snapshots, application_dimension(applications), "applicationId", "app_id_app")


# The snapshot columns the four dimension joins use, with the segment id.
SNAPSHOT_JOIN_KEYS = ("id", "applicationComponentId", "applicationComponentNodeId",
                      "businessTransactionId", "applicationId")
# Dimensions up to this many bytes (measured) are broadcast to the snapshots.
DIMENSION_BROADCAST_BYTES = 64 * 1024 * 1024


def dimension_bytes(dims: list[DataFrame]) -> list[int]:
    """Measured bytes of each dimension: text by its UTF-8 length, other values
    as eight bytes. One job over all dimensions; four numbers reach the driver."""
    from functools import reduce

    def size(i: int, dim: DataFrame) -> DataFrame:
        parts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
                 if isinstance(f.dataType, T.StringType) else F.lit(8) for f in dim.schema.fields]
        total = reduce(lambda a, b: a + b, parts, F.lit(0)).cast("bigint")
        return dim.agg(F.coalesce(F.sum(total), F.lit(0)).alias("bytes")).select(F.lit(i).alias("i"), "bytes")

    rows = reduce(DataFrame.unionByName, [size(i, d) for i, d in enumerate(dims)]).collect()
    by_index = {r["i"]: int(r["bytes"]) for r in rows}
    return [by_index[i] for i in range(len(dims))]


def curate_snapshots(joined: DataFrame) -> DataFrame:
    """Drop the columns the joins made redundant, where present."""
    present = set(joined.columns)
    return joined.drop(*[c for c in CURATED_SNAPSHOT_DROPS if c in present])


def _join_chain(df: DataFrame, dims: list[DataFrame], broadcast: list[bool]) -> DataFrame:
    """The four dimension joins in report order (the order fixes the columns);
    a dimension flagged in ``broadcast`` is broadcast."""
    tier_d, node_d, bt_d, app_d = (F.broadcast(d) if b else d for d, b in zip(dims, broadcast))
    return (_attach(_attach(_attach(_attach(df, tier_d, "applicationComponentId", "tier_id"),
                                    node_d, "applicationComponentNodeId", "node_id"),
                            bt_d, "businessTransactionId", "bt_id"),
                    app_d, "applicationId", "app_id_app"))


def snapshot_report(snapshots: DataFrame, tiers: DataFrame, nodes: DataFrame, bts: DataFrame,
                    applications: DataFrame, base_url: str, key_route: bool | None = None,
                    broadcast_bytes: int = DIMENSION_BROADCAST_BYTES) -> DataFrame:
    """Links, formatted times, the four dimension joins in fixed order, curated
    columns and row colours.

    The snapshot table is the widest and largest input, and each dimension is
    joined on a different key. Unless ``key_route`` is given, the dimensions'
    sizes are measured first, and each dimension within ``broadcast_bytes`` is
    broadcast, so joining it never moves the snapshot rows. A larger dimension
    is left to the planner (a sort-merge join shuffles the snapshot rows). When
    two or more are larger (``key_route``), the dimensions are joined to the
    narrow key columns of the distinct segments instead, and the result is
    joined back once, so the wide rows are shuffled once rather than once per
    large dimension. A given ``key_route`` skips the measurement and
    broadcasts nothing explicitly.
    """
    base = snapshots.transform(lambda df: snapshot_links(df, base_url)).transform(format_epoch_columns)
    dims = [tier_dimension(tiers), node_dimension(nodes), transaction_dimension(bts),
            application_dimension(applications)]
    small = [False] * len(dims)
    if key_route is None:
        small = [size <= int(broadcast_bytes) for size in dimension_bytes(dims)]
        key_route = small.count(False) >= 2
    chain = _join_chain(base, dims, small)
    if key_route:
        keys = list(SNAPSHOT_JOIN_KEYS)
        enriched = _join_chain(snapshots.select(*keys).distinct(), dims, small)
        renamed = enriched.withColumnsRenamed({k: f"_key_{k}" for k in keys})
        cond = [base[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys]
        joined = base.join(renamed, cond, "left")
        chain = joined.select(*[F.col(f"`{c}`") for c in chain.columns])
    return (chain.withColumn("app_name", F.col("app_name_app"))
            .transform(curate_snapshots).transform(label_user_experience))


def orphan_snapshot_refs(snapshots: DataFrame, tiers: DataFrame, nodes: DataFrame,
                         bts: DataFrame) -> DataFrame:
    """Per application: snapshots whose tier, node or transaction id matches no
    listed entity (null ids count as missing).

    Each reference is checked with a left join to the distinct dimension ids,
    then all three flags are summed in one aggregate.
    """
    def ids(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("id").alias(name)).distinct().withColumn(f"{name}_hit", F.lit(1))

    s = snapshots.select("app_id", "applicationComponentId", "applicationComponentNodeId",
                         "businessTransactionId")
    s = s.join(ids(tiers, "_tier"), s["applicationComponentId"] == F.col("_tier"), "left")
    s = s.join(ids(nodes, "_node"), s["applicationComponentNodeId"] == F.col("_node"), "left")
    s = s.join(ids(bts, "_bt"), s["businessTransactionId"] == F.col("_bt"), "left")

    def missing(flag: str):
        return F.sum(F.when(F.col(flag).isNull(), 1).otherwise(0)).cast("bigint")

    return s.groupBy("app_id").agg(
        F.count("*").alias("total"), missing("_tier_hit").alias("missing_tier"),
        missing("_node_hit").alias("missing_node"), missing("_bt_hit").alias("missing_bt"))


def bt_experience_breakdown(snapshots: DataFrame) -> DataFrame:
    """Distinct segments per business transaction and user experience.

    Repeated rows are copies of one segment, so they are first collapsed per
    ``(transaction, experience, id)``; the map-side partial aggregate keeps the
    hot transaction spread over all tasks.
    """
    segments = (snapshots.groupBy("businessTransactionId", "userExperience", "id")
                .agg(F.max("firstInChain").alias("firstInChain"),
                     F.max("timeTakenInMilliSecs").alias("timeTakenInMilliSecs")))
    return segments.groupBy("businessTransactionId", "userExperience").agg(
        F.count("*").alias("segments"),
        F.sum(F.when(F.col("firstInChain") == F.lit(True), 1).otherwise(0)).cast("bigint")
        .alias("first_segments"),
        F.avg("timeTakenInMilliSecs").alias("avg_time_ms"),
    )
