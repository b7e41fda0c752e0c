"""Last-seen lookups on hand-built points."""

from __future__ import annotations

from apmlake.operators.availability import last_seen, node_availability, offline_agents, tier_availability

AS_OF = 1_000_000_000_000
POINTS = "metric_app string, metric_path string, metricName string, startTimeInMillis bigint, current bigint"
TIER = "Application Infrastructure Performance|web|Agent|App|Availability"


def points(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def test_last_point_wins_and_zero_counts(spark):
    p = points(spark, [("a", "s", "m", AS_OF - 2000, 3), ("a", "s", "m", AS_OF - 1000, 0),
                       ("a", "s", "m", AS_OF - 1000, 0), ("a", "s", "m", AS_OF, 9), ("a", "s", "m", 0, 9)])
    r = last_seen(p, AS_OF, 60).collect()
    assert [(x["last_value"], x["last_time"].timestamp() * 1000) for x in r] == [(0, AS_OF - 1000)]


def test_ties_take_greatest_value(spark):
    p = points(spark, [("a", "s", "m", AS_OF - 1000, 0), ("a", "s", "m", AS_OF - 1000, 1),
                       ("a", "s", "m", AS_OF - 1000, None)])
    assert last_seen(p, AS_OF, 60).collect()[0]["last_value"] == 1


def test_not_found_series_gives_no_sighting(spark):
    p = points(spark, [("shop", TIER, "METRIC DATA NOT FOUND", None, None)])
    tiers = spark.createDataFrame([(1, 10, "web", "APP_AGENT")], "id bigint, app_id bigint, name string, agentType string")
    apps = spark.createDataFrame([(10, "shop")], "id bigint, name string")
    r = tier_availability(tiers, apps, p, AS_OF, 60).collect()
    assert [(x["tier_id"], x["last_seen_tier"]) for x in r] == [(1, None)]


def test_same_tier_name_in_two_applications(spark):
    p = points(spark, [("shop", TIER, "m", AS_OF - 60_000, 4), ("blog", TIER, "m", AS_OF - 120_000, 2)])
    tiers = spark.createDataFrame([(1, 10, "web", "APP_AGENT"), (2, 20, "web", "APP_AGENT")],
                                  "id bigint, app_id bigint, name string, agentType string")
    apps = spark.createDataFrame([(10, "shop"), (20, "blog")], "id bigint, name string")
    got = {r["tier_id"]: r["last_seen_tier_node_count"] for r in tier_availability(tiers, apps, p, AS_OF, 60).collect()}
    assert got == {1: 4, 2: 2}


def test_offline_agents(spark):
    path = "Application Infrastructure Performance|web|Individual Nodes|n1|Agent|App|Availability"
    p = points(spark, [("shop", path, "m", AS_OF - 3 * 3_600_000 - 30_000, 1)])
    nodes = spark.createDataFrame([(1, 10, "n1", "web", "APP_AGENT"), (2, 10, None, "web", "APP_AGENT")],
                                  "id bigint, app_id bigint, name string, tierName string, agentType string")
    apps = spark.createDataFrame([(10, "shop")], "id bigint, name string")
    got = {r["node_id"]: r["minutes_silent"] for r in offline_agents(nodes, apps, p, AS_OF, 60).collect()}
    assert got == {1: 180, 2: None}
    assert node_availability(nodes, apps, p, AS_OF, 240).filter("last_seen_node is not null").count() == 1


def test_tier_and_server_inventory_show_last_seen_as_text(spark):
    from apmlake.operators.availability import server_inventory, tier_inventory

    p = points(spark, [("shop", TIER, "m", AS_OF - 60_000, 4),
                       ("Server & Infrastructure Monitoring",
                        "Application Infrastructure Performance|Root\\|dc|Individual Nodes|h1|Hardware Resources|"
                        "Machine|Availability", "m", AS_OF - 1, 1)])
    tiers = spark.createDataFrame([(1, 10, "web", "APP_AGENT"), (2, 10, None, "APP_AGENT")],
                                  "id bigint, app_id bigint, name string, agentType string")
    apps = spark.createDataFrame([(10, "shop")], "id bigint, name string")
    got = {r["id"]: (r["Last Seen Tier"], r["Last Seen Tier - Node Count"])
           for r in tier_inventory(tiers, apps, p, AS_OF, 60).collect()}
    assert got == {1: ("09/09/2001 01:45:40 AM", 4), 2: (None, None)}
    servers = spark.createDataFrame([(1, "s1", "h1", "PHYSICAL", ["dc"]), (2, "s2", "h2", "CONTAINER", None)],
                                    "id bigint, name string, hostId string, type string, hierarchy array<string>")
    got = {r["id"]: r["Last Seen Server"] for r in server_inventory(servers, p, AS_OF, 60).collect()}
    assert got == {1: "09/09/2001 01:46:39 AM", 2: None}


def test_inventory_jobs_keep_every_row(spark, data_dir):
    from apmlake.plans import jobs

    root = str(data_dir / "sf0.01")
    for job, table, seen in ((jobs.tier_inventory_report, "tiers", jobs.tier_availability_report),
                             (jobs.server_inventory_report, "servers", jobs.server_availability_report)):
        out = job(spark, root)
        assert out.count() == spark.read.parquet(f"{root}/{table}.parquet").count()
        assert out.columns == sorted(out.columns)
        label = "Last Seen Tier" if table == "tiers" else "Last Seen Server"
        column = "last_seen_tier" if table == "tiers" else "last_seen_server"
        assert out.filter(f"`{label}` != ''").count() == seen(spark, root).filter(f"{column} is not null").count()
