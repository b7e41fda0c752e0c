"""Column expressions on hand-picked values."""

from __future__ import annotations

from pyspark.sql import functions as F

from apmlake.functions.entities import ENTITY_STRUCT_DDL, entity_list_text, entity_text
from apmlake.functions.epochs import epoch_ms_to_timestamp, format_epoch_ms
from apmlake.functions.metric_keys import agent_kind, metric_route
from apmlake.functions.text import clean_machine_name, percent_encode
from apmlake.operators.inventory import disk_json, size_mb
from apmlake.operators.report import column_width_profile, select_applications
from apmlake.operators.snapshots import snapshot_link


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_machine_name(spark):
    got = one_column(spark, ["a-java-MA", "a-java-MA-x", "a-java-MA-java-MA", None, "a-JAVA-MA", "a-java-MA\n"],
                     "string", clean_machine_name)
    assert got == ["a", "a-java-MA-x", "a-java-MA", None, "a-JAVA-MA", "a-java-MA\n"]


def test_agent_kind(spark):
    assert one_column(spark, ["MACHINE_AGENT", "DOT_NET_MACHINE_AGENT", None], "string", agent_kind) == \
        ["Machine", "App", "App"]


def test_percent_encode_keeps_unreserved_and_slash(spark):
    got = one_column(spark, ["a b/c*~+é&|\\", "Server & Infrastructure Monitoring"], "string", percent_encode)
    assert got == ["a%20b/c%2A~%2B%C3%A9%26%7C%5C", "Server%20%26%20Infrastructure%20Monitoring"]


def test_metric_route_null_parts(spark):
    df = spark.createDataFrame([("App 1", "A|B"), (None, "A|B")], "a string, p string")
    got = [r[0] for r in df.select(metric_route(F.col("a"), F.col("p"), 60)).collect()]
    assert got[0] == ("/controller/rest/applications/App%201/metric-data?metric-path=A%7CB"
                      "&time-range-type=BEFORE_NOW&duration-in-mins=60&rollup=false&output=json")
    assert got[1] is None


def test_format_epoch_drops_milliseconds(spark):
    got = one_column(spark, [1704067200000, 1704110400999, None], "bigint", format_epoch_ms)
    assert got == ["01/01/2024 12:00:00 AM", "01/01/2024 12:00:00 PM", None]


def test_epoch_guard(spark):
    got = one_column(spark, [0, -1, 9223372036854775807, 9223372036854, None], "bigint",
                     lambda c: F.date_format(epoch_ms_to_timestamp(c), "yyyy-MM-dd HH:mm:ss.SSS"))
    assert got[:3] == ["1970-01-01 00:00:00.000", "1969-12-31 23:59:59.999", None]
    assert got[3] is not None and got[4] is None


def test_epoch_from_text_is_null_when_not_integer(spark):
    got = one_column(spark, ["", "12x", "5"], "string", lambda c: epoch_ms_to_timestamp(c.try_cast("bigint")).isNull())
    assert got == [True, True, False]


def test_entity_text(spark):
    values = [
        {"entityType": "T", "name": "a", "entityId": 3},
        {"type": "N", "entityName": "b"},
        {"entityId": 0},
        {"id": 0},
        None,
        {"entityType": "", "type": "X", "name": "", "entityName": "y", "entityId": 0, "id": 9},
    ]
    assert one_column(spark, values, ENTITY_STRUCT_DDL, entity_text) == ["T:a (3)", "N:b", "?:?", "?:? (0)", "", "X:y (9)"]


def test_entity_list_text(spark):
    values = [[{"entityType": "T", "name": "a", "entityId": 1}, None, {"type": "U", "entityName": "b"}], [], None]
    assert one_column(spark, values, f"array<{ENTITY_STRUCT_DDL}>", entity_list_text) == ["T:a (1), U:b", "", ""]


def test_snapshot_link(spark):
    df = spark.createDataFrame([("g1", 7, 9, 1704067200000), ("g2", None, 9, 1)],
                               "requestGUID string, applicationId bigint, businessTransactionId bigint, serverStartTime bigint")
    links = [r[0] for r in df.select(snapshot_link("https://x.example/")).collect()]
    assert "BETWEEN_TIMES.1704069000000.1704065400000.60&" in links[0]
    assert links[0].startswith("https://x.example/controller/#/location=APP_SNAPSHOT_VIEWER&requestGUID=g1&application=7")
    assert links[1] is None


def test_memory_size(spark):
    got = one_column(spark, ['{"sizeMb":4}', "512", '{"o":1}', None], "string", size_mb)
    assert got == ["4", "512", '{"o":1}', None]


def test_disk_json_sorted_and_null_without_disks(spark):
    import json

    values = [{"Disk|b|Size": "2", "Disk|a|Size": "1", "OS|Kernel|Name": "Linux"}, {"vCPU": "4"}, None]
    got = one_column(spark, values, "map<string,string>", disk_json)
    assert json.loads(got[0]) == {"Disk|a|Size": "1", "Disk|b|Size": "2"}
    assert got[0].index("Disk|a") < got[0].index("Disk|b")
    assert got[1:] == [None, None]


def test_select_applications(spark):
    apps = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id bigint, name string")
    assert select_applications(apps, []).count() == 3
    assert select_applications(apps, ["ALL", 1]).count() == 3
    assert [r.id for r in select_applications(apps, [1]).collect()] == [1]
    assert sorted(r.id for r in select_applications(apps, names=["b"]).collect()) == [2, 3]


def test_column_width(spark):
    df = spark.createDataFrame([("1", "x" * 80)], "id string, long_values string")
    got = {r["column"]: (r["longest"], r["width"]) for r in column_width_profile(df).collect()}
    assert got == {"id": (1, 4), "long_values": (80, 52)}


def test_report_name():
    from apmlake.operators.report import report_name

    assert report_name("acme", "2026-03-15T00:00:00Z") == "acme_analysis_03-15-2026"
    assert report_name("acme", "2026-03-15", "MIDDLE EAST") == "acme-MIDDLE_EAST-analysis_03-15-2026"
