"""Node inventory widening and snapshot operators on hand-built rows."""

from __future__ import annotations

from apmlake.operators import inventory as inv
from apmlake.operators import snapshots as snap

NODES = ("id bigint, app_id bigint, name string, type string, tierName string, machineName string, "
         "agentType string, appAgentVersion string, ipAddresses string")
SERVERS = ("id bigint, name string, hostId string, type string, properties map<string,string>, "
           "memory map<string,string>, cpus string, volumes string")


def test_node_inventory_spreads_and_labels(spark):
    nodes = spark.createDataFrame([(1, 1, "n1", "App Server", "web", "h1-java-MA", "APP_AGENT", "4.5", "[]"),
                                   (2, 1, "n2", "App Server", "web", "nowhere", "APP_AGENT", None, None)], NODES)
    servers = spark.createDataFrame([
        (10, "h1", "hid1", "PHYSICAL", {"OS|Kernel|Name": "Linux", "Disk|sda|Size": "9", "Volumes": "2",
                                         "Vendor|Agent|Agent version": "23.1"},
         {"Physical": '{"sizeMb": 4096}', "Swap": "512"}, '[{"cores": 2}]', "[]"),
    ], SERVERS)
    out = inv.node_inventory(nodes, servers)
    cols = set(out.columns)
    assert {"Node Name", "Tier Type", "Server Type", "OS Name", "RAM MB", "SWAP MB", "Disk",
            "Machine Agent Version"} <= cols
    assert "cpus" not in cols and "properties" not in cols and "ipAddresses" not in cols
    assert "properties|Volumes" in cols  # clashes with the volumes column once labelled
    row = out.filter("node_id = 1").collect()[0]
    assert (row["OS Name"], row["RAM MB"], row["SWAP MB"]) == ("Linux", "4096", "512")
    assert out.count() == 2


def test_widen_given_keys(spark):
    servers = spark.createDataFrame([(1, "s", "h", "PHYSICAL", {"vCPU": "4", "Disk|a": "1"}, None, None, None),
                                     (2, "t", "h", "PHYSICAL", None, None, None, None)], SERVERS)
    out = inv.widen_properties(servers, ["vCPU", "OS|Kernel|Name", "Disk|a"]).orderBy("id").collect()
    assert [(r["vcpu"], r["os_kernel_name"]) for r in out] == [("4", None), (None, None)]
    assert "disk_a" not in out[0].asDict()


SNAPS = ("id bigint, app_id bigint, requestGUID string, applicationComponentNodeId bigint, "
         "serverStartTime bigint, firstInChain boolean, exitCalls array<string>, collectorData array<string>")


def test_filter_and_cap_snapshots(spark):
    as_of = 1_000_000_000_000
    s = spark.createDataFrame([
        (1, 1, "g", 1, as_of - 1, True, [], []), (2, 1, "g", 2, as_of - 1, False, [], []),
        (3, 1, "f", 1, as_of - 1, None, [], []), (4, 1, "e", 1, as_of, True, [], []),
        (5, 2, "d", 1, as_of - 30 * 86_400_000, True, [], []),
    ], SNAPS)
    first = snap.filter_snapshots(s, as_of, 60)
    assert [r["id"] for r in first.collect()] == [1] and "exitCalls" not in first.columns
    wide = snap.filter_snapshots(s, as_of, 10**9, first_in_chain=False, exit_calls=True, props=True)
    # The look-back is clamped to the listing limit, so the 30-day-old row stays out.
    assert sorted(r["id"] for r in wide.collect()) == [1, 2, 3] and "collectorData" in wide.columns
    capped = snap.cap_snapshots(s, 2).collect()
    assert sorted(r["id"] for r in capped) == [3, 4, 5]


def test_cap_matches_a_plain_ranking(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        app = 1 if i % 3 else rnd.choice([2, 3])       # application 1 holds two thirds
        t = 1_000_000 + rnd.randrange(0, 400) * 997     # many ties on the start time
        rows.append((i, app, rnd.choice(["a", "b", "c", None]), rnd.randrange(3), t, True, [], []))
    rows += [rows[5], rows[6]]                          # repeated rows are interchangeable
    s = spark.createDataFrame(rows, SNAPS)
    order = [F.col("serverStartTime").desc_nulls_last(), F.col("requestGUID").asc_nulls_last(),
             F.col("applicationComponentNodeId").asc_nulls_last(), F.col("id").asc_nulls_last()]
    for n in (1, 50, 700, 1500, 5000):
        plain = (s.withColumn("r", F.row_number().over(Window.partitionBy("app_id").orderBy(*order)))
                 .filter(F.col("r") <= n).drop("r"))
        got = sorted(tuple(r) for r in snap.cap_snapshots(s, n).select("id", "app_id").collect())
        assert got == sorted(tuple(r) for r in plain.select("id", "app_id").collect()), n


def test_cap_ranks_a_crowded_millisecond_across_tasks(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(11)
    # Application 1 has 2000 rows in one millisecond; the cut falls inside it.
    rows = [(i, 1, rnd.choice(["g1", "g2", "g3", None]), rnd.randrange(5), 5_000_000, True, [], [])
            for i in range(2000)]
    rows += [(3000 + i, 1, "g", 1, 6_000_000 + i, True, [], []) for i in range(100)]
    rows += [rows[10], rows[11]]
    s = spark.createDataFrame(rows, SNAPS)
    order = [F.col("serverStartTime").desc_nulls_last(), F.col("requestGUID").asc_nulls_last(),
             F.col("applicationComponentNodeId").asc_nulls_last(), F.col("id").asc_nulls_last()]
    # Keep the sorted millisecond spread over all shuffle partitions, and let no
    # plan share one sort between the counts and the ranked rows.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.exchange.reuse": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        placed = s.orderBy("app_id", "serverStartTime", "requestGUID", "applicationComponentNodeId", "id")
        assert placed.select(F.spark_partition_id().alias("p")).distinct().count() > 1
        for n in (150, 1100, 2099):
            plain = (s.withColumn("r", F.row_number().over(Window.partitionBy("app_id").orderBy(*order)))
                     .filter(F.col("r") <= n).drop("r"))
            got = sorted(tuple(r) for r in snap.cap_snapshots(s, n).select("id", "app_id").collect())
            assert got == sorted(tuple(r) for r in plain.select("id", "app_id").collect()), n
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_cap_never_moves_whole_snapshots(spark, capsys):
    rows = [(i, i % 3, "g", 1, 5_000_000 + i // 6, True, [], []) for i in range(300)]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        capped = snap.cap_snapshots(spark.createDataFrame(rows, SNAPS), 40)
        capped.explain()
        assert capped.count() == 120
    finally:
        spark.conf.set(setting, before)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_cap_takes_snapshots_without_a_time_as_the_oldest(spark):
    rows = [(i, 1, "g", 1, 5_000_000 + i if i < 5 else None, True, [], []) for i in range(10)]
    table = spark.createDataFrame(rows, SNAPS)
    for n in (0, 3, 5, 7, 10):
        want = [4, 3, 2, 1, 0, 5, 6, 7, 8, 9][:n]
        assert sorted(r["id"] for r in snap.cap_snapshots(table, n).collect()) == sorted(want), n


def test_snapshot_report_routes_agree(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = str(data_dir / folder)
        t = {n: spark.read.parquet(f"{root}/{n}.parquet")
             for n in ("snapshots", "tiers", "nodes", "business_transactions", "applications")}
        args = (t["snapshots"], t["tiers"], t["nodes"], t["business_transactions"], t["applications"], "https://c")
        broadcast = snap.snapshot_report(*args, key_route=False)
        keyed = snap.snapshot_report(*args, key_route=True)
        measured = snap.snapshot_report(*args)
        assert broadcast.columns == keyed.columns == measured.columns
        assert broadcast.count() == keyed.count() == t["snapshots"].count()
        assert broadcast.exceptAll(keyed).count() == 0 and keyed.exceptAll(broadcast).count() == 0


REPORT_SNAPS = ("id bigint, app_id bigint, requestGUID string, applicationId bigint, applicationComponentId bigint, "
                "applicationComponentNodeId bigint, businessTransactionId bigint, serverStartTime bigint, "
                "localStartTime bigint, userExperience string")


def test_snapshot_key_route_keeps_copies_and_multiplies_repeated_dimensions(spark):
    s = spark.createDataFrame([(1, 1, "g", 1, 1, 10, 7, 1_000, 2_000, "SLOW"),
                               (1, 1, "g", 1, 1, 10, 7, 1_000, 2_000, "SLOW"),   # a copy of segment 1
                               (2, 1, "h", 1, 2, 11, 7, 3_000, 4_000, None)], REPORT_SNAPS)
    tiers = spark.createDataFrame([(1, 1, "web", "T", "APP_AGENT", None, 2), (1, 1, "web2", "T", "APP_AGENT", None, 2)],
                                  "id bigint, app_id bigint, name string, type string, agentType string, "
                                  "description string, numberOfNodes bigint")
    nodes = spark.createDataFrame([(10, 1, "n", "N", 1, "web", "m", "APP_AGENT", "1")],
                                  "id bigint, app_id bigint, name string, type string, tierId bigint, "
                                  "tierName string, machineName string, agentType string, appAgentVersion string")
    bts = spark.createDataFrame([(7, 1, "/x", "SERVLET", None, 1, "web")],
                                "id bigint, app_id bigint, name string, entryPointType string, "
                                "entryPointTypeString string, tierId bigint, tierName string")
    apps = spark.createDataFrame([(1, "shop", None, "acct")], "id bigint, name string, description string, accountGuid string")
    a = snap.snapshot_report(s, tiers, nodes, bts, apps, "https://c", key_route=False)
    b = snap.snapshot_report(s, tiers, nodes, bts, apps, "https://c", key_route=True)
    # Two copies of segment 1 times two tiers with id 1, plus segment 2 (no tier 2, no node 11).
    assert a.count() == b.count() == 5
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sorted(r["tier_name"] or "" for r in b.collect()) == ["", "web", "web", "web2", "web2"]


def test_snapshot_report_measured_route(spark, data_dir):
    import contextlib
    import io

    root = str(data_dir / "sf0.01")
    t = {n: spark.read.parquet(f"{root}/{n}.parquet")
         for n in ("snapshots", "tiers", "nodes", "business_transactions", "applications")}
    args = (t["snapshots"], t["tiers"], t["nodes"], t["business_transactions"], t["applications"], "https://c")

    def plan(df):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        return buf.getvalue()

    # Small measured dimensions are all broadcast.
    assert plan(snap.snapshot_report(*args)).count("BroadcastExchange") == 4
    # With a tiny limit every dimension is "large": the key route joins the keys back once.
    keyed = plan(snap.snapshot_report(*args, broadcast_bytes=1))
    assert "_key_id" in keyed
    assert snap.snapshot_report(*args, broadcast_bytes=1).exceptAll(snap.snapshot_report(*args)).count() == 0
