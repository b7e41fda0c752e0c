"""Payload status and typed parsing against a plain-Python reading of every
stored response (json and xml.etree), on a clean and an odd extract."""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

import pytest

from apmlake.sources import scans
from apmlake.sources.payloads import payload_status
from apmlake.sources.tables import read_table

XML_TAGS = {"business_transactions": "business-transaction", "snapshots": "request-segment-data",
            "violations": "policy-violation", "events": "event"}
SPACE = "[ \t\n\x0b\x0c\r]"


def clean(body):
    return re.sub(f"^[{SPACE[1:-1]}﻿]+|{SPACE}+$", "", body)


def parse(entity, status, kind, body):
    """(status, parsed document or None, record count)."""
    if status != 200 or kind is not None or body is None:
        return "error", None, 0
    text = clean(body)
    if entity in XML_TAGS:
        if text == "":
            return "empty", None, 0
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            return "error", None, 0
        n = sum(1 for _ in root.iter(XML_TAGS[entity]))
        return ("valid", root, n) if n else ("empty", None, 0)
    try:
        value = json.loads(text)
    except ValueError:
        return "error", None, 0
    empty = value is None or value is False or value in ([], {}, "") or \
        (isinstance(value, (int, float)) and not isinstance(value, bool) and value == 0)
    if empty:
        return "empty", None, 0
    return "valid", value, len(value) if isinstance(value, list) else 1


def payload_rows(spark, root):
    cols = ["request_id", "entity", "app_id", "metric_app", "metric_path", "http_status", "error_kind", "body"]
    return read_table(spark, root, "payloads").select(*cols).collect()


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def extract(request, spark, data_dir):
    root = str(data_dir / request.param)
    return root, payload_rows(spark, root)


def test_status(spark, extract):
    root, rows = extract
    want = sorted((r["request_id"], *parse(r["entity"], r["http_status"], r["error_kind"], r["body"])[::2])
                  for r in rows)
    got = sorted(tuple(r) for r in payload_status(read_table(spark, root, "payloads"))
                 .select("request_id", "status", "record_count").collect())
    assert got == want


def records(rows, entity):
    for r in rows:
        if r["entity"] != entity:
            continue
        status, doc, _ = parse(entity, r["http_status"], r["error_kind"], r["body"])
        if status == "valid":
            yield r, doc


def as_long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def as_text(v):
    return v if isinstance(v, str) else (None if v is None or isinstance(v, (dict, list)) else
                                         ("true" if v is True else "false" if v is False else str(v)))


def as_bool(v):
    return v if isinstance(v, bool) else None


TYPERS = {"bigint": as_long, "string": as_text, "boolean": as_bool}


def json_table(rows, entity, fields, keep):
    out = []
    for r, doc in records(rows, entity):
        for rec in (doc if isinstance(doc, list) else [doc]):
            rec = rec if isinstance(rec, dict) else {}
            out.append(tuple(r[k] for k in keep) + tuple(TYPERS[t](rec.get(src)) for _, src, t in fields))
    return out


JSON_SCANS = {
    "applications": (scans.ingest_applications, [("app_id", "id", "bigint"), ("app_name", "name", "string"),
                                                  ("description", "description", "string")], ("request_id",)),
    "tiers": (scans.ingest_tiers, [("tier_id", "id", "bigint"), ("tier_name", "name", "string"),
                                   ("type", "type", "string"), ("agentType", "agentType", "string"),
                                   ("numberOfNodes", "numberOfNodes", "bigint")], ("request_id", "app_id")),
    "nodes": (scans.ingest_nodes, [("node_id", "id", "bigint"), ("node_name", "name", "string"),
                                   ("type", "type", "string"), ("tierId", "tierId", "bigint"),
                                   ("tierName", "tierName", "string"), ("machineName", "machineName", "string"),
                                   ("agentType", "agentType", "string"),
                                   ("appAgentVersion", "appAgentVersion", "string")], ("request_id", "app_id")),
    "backends": (scans.ingest_backends, [("backend_id", "id", "bigint"), ("backend_name", "name", "string"),
                                         ("exitPointType", "exitPointType", "string")], ("request_id", "app_id")),
    "health_rules": (scans.ingest_health_rules, [("id", "id", "bigint"), ("name", "name", "string"),
                                                 ("enabled", "enabled", "boolean"),
                                                 ("affectedEntityType", "affectedEntityType", "string")],
                     ("request_id", "app_id")),
}


def spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("entity", sorted(JSON_SCANS))
def test_json_listings(spark, extract, entity):
    root, rows = extract
    scan, fields, keep = JSON_SCANS[entity]
    got = spark_rows(scan(read_table(spark, root, "payloads")))
    assert got == sorted(json_table(rows, entity, fields, keep), key=repr)


def compact(v):
    return None if v is None else json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def text_map(v):
    if not isinstance(v, dict):
        return None
    return {k: (x if isinstance(x, str) else compact(x)) for k, x in v.items()}


def test_servers(spark, extract):
    root, rows = extract
    want = []
    for r, doc in records(rows, "servers"):
        for rec in (doc if isinstance(doc, list) else [doc]):
            rec = rec if isinstance(rec, dict) else {}
            h = rec.get("hierarchy")
            want.append((r["request_id"], as_text(rec.get("name")), as_text(rec.get("hostId")),
                         as_text(rec.get("type")), tuple(h) if isinstance(h, list) else None,
                         text_map(rec.get("properties")), text_map(rec.get("memory")), compact(rec.get("cpus"))))
    got = [(a, b, c, d, tuple(e) if e is not None else None, f, g, h)
           for a, b, c, d, e, f, g, h in (tuple(r) for r in scans.ingest_servers(read_table(spark, root, "payloads")).collect())]
    key = repr
    assert sorted(got, key=key) == sorted(want, key=key)


def test_metric_points(spark, extract):
    root, rows = extract
    want = []
    for r, doc in records(rows, "metric_data"):
        series = doc[-1] if isinstance(doc, list) else doc
        if not isinstance(series, dict) or series.get("metricName") == "METRIC DATA NOT FOUND":
            continue
        values = series.get("metricValues")
        for p in values if isinstance(values, list) else []:
            p = p if isinstance(p, dict) else {}
            want.append((r["request_id"], r["metric_app"], r["metric_path"],
                         as_long(p.get("startTimeInMillis")), as_long(p.get("current"))))
    got = spark_rows(scans.ingest_metric_points(read_table(spark, root, "payloads")))
    assert got == sorted(want, key=repr)


def leaf(el, name):
    child = el.find(name)
    return None if child is None or not child.text else child.text


def xml_long(el, name):
    text = leaf(el, name)
    try:
        return int(text.strip()) if text is not None else None
    except ValueError:
        return None


def stamp(ms):
    if ms is None or abs(ms) > 9_223_372_036_854:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def xml_elements(rows, entity):
    for r, root in records(rows, entity):
        for el in root.iter(XML_TAGS[entity]):
            yield r, el


def test_business_transactions(spark, extract):
    root, rows = extract
    want = []
    for r, el in xml_elements(rows, "business_transactions"):
        bg = (leaf(el, "background") or "").strip().lower()
        want.append((r["request_id"], r["app_id"], xml_long(el, "id"), leaf(el, "name"), leaf(el, "entryPointType"),
                     xml_long(el, "tierId"), leaf(el, "tierName"), {"true": True, "false": False}.get(bg)))
    got = spark_rows(scans.ingest_business_transactions(read_table(spark, root, "payloads")))
    assert got == sorted(want, key=repr)


def test_snapshots(spark, extract):
    root, rows = extract
    want = []
    for r, el in xml_elements(rows, "snapshots"):
        first = (leaf(el, "firstInChain") or "").strip().lower()
        want.append((r["request_id"], r["app_id"], xml_long(el, "id"), leaf(el, "requestGUID"),
                     *[xml_long(el, c) for c in ("applicationId", "applicationComponentId",
                                                 "applicationComponentNodeId", "businessTransactionId",
                                                 "serverStartTime", "localStartTime")],
                     leaf(el, "userExperience"), {"true": True, "false": False}.get(first),
                     xml_long(el, "timeTakenInMilliSecs")))
    got = spark_rows(scans.ingest_snapshots(read_table(spark, root, "payloads")))
    assert got == sorted(want, key=repr)


def test_violations(spark, extract):
    root, rows = extract
    want = []
    for r, el in xml_elements(rows, "violations"):
        ms = [xml_long(el, c) for c in ("startTimeInMillis", "detectedTimeInMillis", "endTimeInMillis")]
        want.append((r["request_id"], r["app_id"], xml_long(el, "id"), leaf(el, "name"), leaf(el, "severity"),
                     leaf(el, "incidentStatus"), *ms, *[stamp(m) for m in ms]))
    got = spark_rows(scans.ingest_violations(read_table(spark, root, "payloads")))
    assert got == sorted(want, key=repr)


def render(e):
    def text(*names):
        for n in names:
            v = leaf(e, n)
            if v:
                return v
        return "?"
    entity_id = xml_long(e, "entityId")
    ident = xml_long(e, "id") if entity_id in (None, 0) else entity_id
    return f"{text('entityType', 'type')}:{text('name', 'entityName')}" + ("" if ident is None else f" ({ident})")


def test_events(spark, extract):
    root, rows = extract
    want = []
    for r, el in xml_elements(rows, "events"):
        affected = el.find("affectedEntities")
        defs = affected.findall("entity-definition") if affected is not None else []
        trig = el.find("triggeredEntity")
        if trig is None:
            trig_text = ""
        elif trig.findall("entity-definition"):
            trig_text = ", ".join(render(d) for d in trig.findall("entity-definition"))
        else:
            has_leaf = any(leaf(trig, n) is not None for n in ("entityType", "type", "name", "entityName", "entityId", "id"))
            trig_text = render(trig) if has_leaf else ""
        want.append((r["request_id"], r["app_id"], xml_long(el, "id"), stamp(xml_long(el, "eventTime")),
                     leaf(el, "type"), leaf(el, "severity"), leaf(el, "summary"),
                     ", ".join(render(d) for d in defs), trig_text))
    got = spark_rows(scans.ingest_events(read_table(spark, root, "payloads")))
    assert got == sorted(want, key=repr)
