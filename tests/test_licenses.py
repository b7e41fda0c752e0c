"""License counts on small hand-built node and server listings."""

from __future__ import annotations

from apmlake.operators import licenses as lic
from apmlake.operators.joins import join_node_servers, node_server_rows

NODES = "id bigint, name string, app_id bigint, agentType string, appAgentVersion string, machineName string"
SERVERS = "id bigint, name string, hostId string, type string"


def joined(spark, nodes, servers):
    return node_server_rows(spark.createDataFrame(nodes, NODES), spark.createDataFrame(servers, SERVERS))


def units(df, agent, server_type):
    return {(r["agentType"], r["server_type"]): r["units"] for r in df.collect()}[(agent, server_type)]


def test_host_units_count_distinct_hosts(spark):
    servers = [(1, "h1", "hid1", "PHYSICAL"), (2, "h2", "hid2", "PHYSICAL")]
    nodes = [(i, f"n{i}", 1, "DOT_NET_APP_AGENT", "4.5", m) for i, m in ((1, "h1"), (2, "h1"), (3, "h2"))]
    assert units(lic.host_license_units(joined(spark, nodes, servers)), "DOT_NET_APP_AGENT", "PHYSICAL") == 2


def test_java_counts_rows_and_distinct_names(spark):
    servers = [(1, "h1", "hid1", "PHYSICAL")]
    nodes = [(1, "j1", 1, "APP_AGENT", None, "h1"), (2, "j1", 2, "APP_AGENT", None, "h1"),
             (3, "j2", 1, "APP_AGENT", None, "h1")]
    j = joined(spark, nodes, servers)
    counts = {r["agentType"]: (r["container_nodes"], r["physical_nodes"]) for r in lic.agent_node_counts(j).collect()}
    assert counts["APP_AGENT"] == (0, 3)
    assert units(lic.node_license_units(j), "APP_AGENT", "PHYSICAL") == 2


def test_nodejs_rounds_up_per_host(spark):
    servers = [(1, "h1", "hid1", "PHYSICAL"), (2, "h2", "hid2", "PHYSICAL"), (3, "h3", None, "PHYSICAL")]
    nodes = [(i, f"js{i}", 1, "NODEJS_APP_AGENT", None, "h1") for i in range(11)]
    nodes += [(100, "js100", 1, "NODEJS_APP_AGENT", None, "h2"),
              (101, "js101", 1, "NODEJS_APP_AGENT", None, "h3")]  # a null host adds nothing
    got = {r["server_type"]: r["units"] for r in lic.nodejs_license_units(joined(spark, nodes, servers)).collect()}
    assert got == {"PHYSICAL": 3, "CONTAINER": 0}


def test_go_in_containers(spark):
    servers = [(1, "c1", "hc1", "CONTAINER")]
    nodes = [(i, f"go{i}", 1, "GOLANG_SDK", None, "c1") for i in range(16)]
    j = joined(spark, nodes, servers)
    got = {r["server_type"]: r["units"] for r in lic.go_license_units(j).collect()}
    assert got == {"CONTAINER": 6, "PHYSICAL": 0}
    go = [r for r in lic.license_usage(j).collect() if r["agent_type"] == "Go Agent"][0]
    assert (go["microservices_licenses_mixed"], go["standard_licenses"]) == (2, 0)


def test_native_sdk_split(spark):
    servers = [(i, f"h{i}", f"hid{i}", "PHYSICAL") for i in range(6)]
    nodes = [(0, "a", 1, "NATIVE_SDK", "4.5 with HTTP SDK", "h0"), (1, "b", 1, "NATIVE_SDK", "4.5 with HTTP SDK", "h1"),
             (2, "c", 1, "NATIVE_SDK", "4.5", "h2"), (3, "d", 1, "NATIVE_SDK", "4.5", "h3"),
             (4, "e", 1, "NATIVE_SDK", "4.5 WITH HTTP SDK", "h4"), (5, "f", 1, "NATIVE_SDK", None, "h5")]
    got = {r["agent_type"]: r["licenses_required"] for r in lic.native_sdk_licenses(joined(spark, nodes, servers)).collect()}
    assert got == {"SAP ABAP Agent": 2, "C++ Agent": 2}


def test_report_always_has_twelve_rows(spark):
    servers = [(1, "h1", "hid1", "PHYSICAL")]
    nodes = [(1, "j", 1, "APP_AGENT", None, "nowhere"), (2, "u", 1, "SOMETHING_ELSE", None, "h1")]
    report = lic.license_usage(joined(spark, nodes, servers)).orderBy("ord").collect()
    assert [r["agent_type"] for r in report] == [label for _, label, *_ in lic.LICENSE_RULES] + \
        ["SAP ABAP Agent", "C++ Agent"]
    for r in report[:10]:
        assert (r["container_nodes"], r["physical_nodes"], r["physical_licenses_mixed"],
                r["microservices_licenses_mixed"], r["standard_licenses"], r["licenses_required"]) == (0, 0, 0, 0, 0, None)
    assert [r["licenses_required"] for r in report[10:]] == [0, 0]
    assert report[10]["container_nodes"] is None


def test_duplicate_server_names_multiply_rows(spark):
    servers = [(1, "h1", "hid1", "PHYSICAL"), (2, "h1", "hid2", "CONTAINER")]
    nodes = [(1, "n", 1, "APP_AGENT", None, "h1-java-MA"), (2, "m", 1, "APP_AGENT", None, None)]
    rows = join_node_servers(spark.createDataFrame(nodes, NODES), spark.createDataFrame(servers, SERVERS)).collect()
    assert sorted((r["node_id"], r["server_id"]) for r in rows if r["server_id"]) == [(1, 1), (1, 2)]
    assert [r["server_id"] for r in rows if r["node_id"] == 2] == [None]


def test_approximate_hosts_within_five_percent(spark):
    servers = [(i, f"h{i}", f"hid{i}", "PHYSICAL") for i in range(3000)]
    nodes = [(i, f"n{i}", 1, "MACHINE_AGENT", None, f"h{i % 3000}") for i in range(6000)]
    est = lic.approx_license_hosts(joined(spark, nodes, servers)).collect()
    assert len(est) == 1 and abs(est[0]["hosts_estimate"] - 3000) <= 150


def test_node_names_count_whatever_the_host(spark):
    servers = [(1, "h1", "hid1", "PHYSICAL"), (2, "h2", None, "PHYSICAL"), (3, "c1", None, "CONTAINER")]
    nodes = [(1, "j1", 1, "APP_AGENT", None, "h1"), (2, "j2", 1, "APP_AGENT", None, "h2"),
             (3, "g1", 1, "GOLANG_SDK", None, "c1"), (4, None, 1, "APP_AGENT", None, "h1")]
    j = joined(spark, nodes, servers)
    assert units(lic.node_license_units(j), "APP_AGENT", "PHYSICAL") == 2
    assert {r["server_type"]: r["units"] for r in lic.go_license_units(j).collect()} == {"CONTAINER": 1, "PHYSICAL": 0}
    java = [r for r in lic.license_usage(j).collect() if r["agent_type"] == "Java Agent"][0]
    # A node without a name is a joined row but no unit.
    assert (java["physical_nodes"], java["standard_licenses"]) == (3, 2)
