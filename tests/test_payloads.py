"""Parsing stored responses. All bodies here are made up for the tests."""

from __future__ import annotations

import pytest

from apmlake.sources import scans
from apmlake.sources.payloads import failed_payloads, payload_status

PAYLOADS = ("request_id bigint, entity string, app_id bigint, route string, metric_app string, "
            "metric_path string, http_status int, error_kind string, body string")


def payloads(spark, rows):
    full = [(i, e, a, "/r", ma, mp, s, k, b) for i, (e, a, s, k, b, ma, mp) in enumerate(
        [(r + (None, None))[:7] if len(r) == 5 else r for r in rows])]
    return spark.createDataFrame(full, PAYLOADS)


def statuses(spark, rows):
    out = payload_status(payloads(spark, rows)).orderBy("request_id").collect()
    return [(r["status"], r["record_count"]) for r in out]



@pytest.mark.parametrize("body, expected", [
    ('[{"id":1}]', ("valid", 1)),
    ('﻿  [{"id":1},{"id":2}]\n', ("valid", 2)),
    ('{"id":1}', ("valid", 1)),
    ("[]", ("empty", 0)), ("{}", ("empty", 0)), ("null", ("empty", 0)), ("0", ("empty", 0)),
    ("false", ("empty", 0)), ('""', ("empty", 0)),
    ("[{", ("error", 0)), ("", ("error", 0)), ("   ", ("error", 0)), (None, ("error", 0)),
    ('[{"id":1}] trailing', ("error", 0)),
])
def test_json_payload_status(spark, body, expected):
    assert statuses(spark, [("tiers", 1, 200, None, body)]) == [expected]


@pytest.mark.parametrize("body, expected", [
    ("<events><event><id>1</id></event><event><id>2</id></event></events>", ("valid", 2)),
    ("<events/>", ("empty", 0)),
    ("  ", ("empty", 0)),
    ('<?xml version="1.0"?><policy-violations/>', ("empty", 0)),
    ("<events><event><id>1</id>", ("error", 0)),
    ("<r><x><event><id>1</id></event></x></r>", ("valid", 1)),
])
def test_xml_payload_status(spark, body, expected):
    assert statuses(spark, [("events", 1, 200, None, body)]) == [expected]


def test_failed_fetch_is_error_and_listed(spark):
    rows = [("tiers", 1, 404, "http", "<html/>"), ("tiers", 1, None, "connection", None),
            ("tiers", 1, None, "timeout", None), ("tiers", 1, 502, "http", ""), ("tiers", 1, None, None, None),
            ("tiers", 1, 200, None, "[]"), ("tiers", 1, 401, "http", None), ("tiers", 1, 403, "http", None),
            ("tiers", 1, 500, "http", None), ("tiers", 1, 400, "http", None)]
    assert [s for s, _ in statuses(spark, rows[:5])] == ["error"] * 5
    reasons = [r["reason"] for r in failed_payloads(payloads(spark, rows)).orderBy("request_id").collect()]
    assert reasons == ["not_found", "connection_error", "request_error", "http_error", "unexpected_error",
                       "unauthorized", "forbidden", "server_error", "bad_request"]


def test_ingest_nodes_types_fields_and_skips_bad_payloads(spark):
    rows = [("nodes", 7, 200, None, '﻿[{"id": 1, "name": "n1", "tierId": "x", "extra": 5}, {"id": 2}]\n'),
            ("nodes", 8, 200, None, '[{"id": 3'),
            ("nodes", 9, 500, "http", '[{"id": 4}]'),
            ("nodes", 9, 200, None, "[]")]
    got = scans.ingest_nodes(payloads(spark, rows)).orderBy("node_id").collect()
    assert [(r["app_id"], r["node_id"], r["node_name"], r["tierId"]) for r in got] == [(7, 1, "n1", None), (7, 2, None, None)]
    assert "extra" not in scans.ingest_nodes(payloads(spark, rows)).columns


def test_ingest_servers_keeps_nested_values_as_json(spark):
    body = ('[{"name": "s", "hostId": "h", "hierarchy": ["a", "b"], "properties": {"vCPU": "4", "n": {"x": 1}},'
            ' "memory": {"Physical": {"sizeMb": 8}}, "cpus": [{"cores": 2}]}]')
    r = scans.ingest_servers(payloads(spark, [("servers", None, 200, None, body)])).collect()[0]
    assert r["hierarchy"] == ["a", "b"]
    assert r["properties"] == {"vCPU": "4", "n": '{"x":1}'}
    assert r["memory"] == {"Physical": '{"sizeMb":8}'}
    assert r["cpus"] == '[{"cores":2}]'


def test_ingest_metric_points_uses_last_series_only(spark):
    found = '{"metricName": "M", "metricValues": [{"startTimeInMillis": 10, "current": 1}, {"startTimeInMillis": 20, "current": "x"}]}'
    missing = '{"metricName": "METRIC DATA NOT FOUND", "metricValues": []}'
    rows = [("metric_data", 1, 200, None, f"[{missing}, {found}]", "app", "p1"),
            ("metric_data", 1, 200, None, f"[{found}, {missing}]", "app", "p2")]
    got = scans.ingest_metric_points(payloads(spark, rows)).orderBy("startTimeInMillis").collect()
    assert [(r["metric_path"], r["startTimeInMillis"], r["current"]) for r in got] == [("p1", 10, 1), ("p1", 20, None)]


def test_ingest_events_renders_nested_entities(spark):
    body = ("<events><event><id>5</id><eventTime>1704067200000</eventTime><type>CUSTOM</type>"
            "<severity>INFO</severity><summary>a &amp; b</summary><affectedEntities>"
            "<entity-definition><entityType>NODE</entityType><name>n1</name><entityId>7</entityId></entity-definition>"
            "<entity-definition><type>TIER</type><entityName>t</entityName><entityId>0</entityId><id>0</id></entity-definition>"
            "</affectedEntities><triggeredEntity><type>APPLICATION</type><entityName>shop</entityName></triggeredEntity>"
            "</event><event><id>6</id><eventTime>oops</eventTime></event></events>")
    got = scans.ingest_events(payloads(spark, [("events", 3, 200, None, body)])).orderBy("event_id").collect()
    assert got[0]["summary"] == "a & b"
    assert got[0]["affectedEntities"] == "NODE:n1 (7), TIER:t (0)"
    assert got[0]["triggeredEntity"] == "APPLICATION:shop"
    assert got[1]["eventTime"] is None and got[1]["affectedEntities"] == "" and got[1]["triggeredEntity"] == ""


def test_ingest_snapshots_types_children(spark):
    body = ("<request-segment-datas><request-segment-data><id>1</id><requestGUID>g</requestGUID>"
            "<firstInChain>TRUE</firstInChain><serverStartTime>12</serverStartTime><timeTakenInMilliSecs>x</timeTakenInMilliSecs>"
            "</request-segment-data><request-segment-data><id>2</id><firstInChain>false</firstInChain>"
            "</request-segment-data></request-segment-datas>")
    got = scans.ingest_snapshots(payloads(spark, [("snapshots", 4, 200, None, body)])).orderBy("id").collect()
    assert [(r["id"], r["requestGUID"], r["firstInChain"], r["serverStartTime"], r["timeTakenInMilliSecs"])
            for r in got] == [(1, "g", True, 12, None), (2, None, False, None, None)]


def test_ingest_violations_timestamps(spark):
    body = ("<policy-violations><policy-violation><id>1</id><startTimeInMillis>0</startTimeInMillis>"
            "<endTimeInMillis>99999999999999999</endTimeInMillis><detectedTimeInMillis></detectedTimeInMillis>"
            "</policy-violation></policy-violations>")
    r = scans.ingest_violations(payloads(spark, [("violations", 4, 200, None, body)])).collect()[0]
    assert r["startTime"] is not None and r["endTime"] is None and r["detectedTime"] is None


def test_file_listings(spark, scratch):
    from apmlake.sources.files import read_json_listing, read_xml_listing

    # Made-up listing files for the test.
    xml_path, json_path = f"{scratch}/events.xml", f"{scratch}/nodes.json"
    with open(xml_path, "w") as f:
        f.write("<events><event><id>1</id><summary>a &amp; b </summary></event>"
                "<event><id>2</id></event></events>")
    with open(json_path, "w") as f:
        f.write('{"id": 1, "name": "n1"}\n{"id": 2\n{"id": 3, "name": "n3"}\n')
    events = read_xml_listing(spark, xml_path, "events", "id bigint, summary string").orderBy("id").collect()
    assert [(r["id"], r["summary"]) for r in events] == [(1, "a & b "), (2, None)]
    nodes = read_json_listing(spark, json_path, "id bigint, name string").collect()
    assert sorted((r["id"], r["name"]) for r in nodes if r["_corrupt_record"] is None) == [(1, "n1"), (3, "n3")]
    assert sum(1 for r in nodes if r["_corrupt_record"] is not None) == 1
