"""The report built from responses. All responses here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from apmlake.plans import jobs

SCHEMA = ("request_id bigint, entity string, app_id bigint, route string, metric_app string, metric_path string, "
          "http_status int, error_kind string, body string, fetched_at timestamp")


def responses(tier_name):
    day = dt.datetime(2026, 3, 1)
    node = {"id": 7, "name": "n1", "tierId": 5, "tierName": tier_name, "machineName": "m1-java-MA", "agentType": "APP_AGENT"}
    path = f"Application Infrastructure Performance|{tier_name}|Agent|App|Availability"
    point = [{"metricName": path, "metricValues": [{"startTimeInMillis": 1772323200000, "current": 3}]}]
    segment = ("<r><request-segment-data><id>1</id><requestGUID>g</requestGUID><applicationId>1</applicationId>"
               "<applicationComponentId>5</applicationComponentId></request-segment-data></r>")
    event = ("<events><event><id>1</id><type>CUSTOM</type><severity>WARN</severity></event>"
             "<event><id>2</id><type>CUSTOM</type><severity>INFO</severity></event></events>")
    bodies = [
        ("applications", None, json.dumps([{"id": 1, "name": "shop"}])),
        ("tiers", 1, json.dumps([{"id": 5, "name": "old", "agentType": "APP_AGENT"}])),
        ("tiers", 1, json.dumps([{"id": 5, "name": tier_name, "agentType": "APP_AGENT"}, {"name": "a"}, {"name": "b"}])),
        ("tiers", 2, json.dumps([{"id": 5, "name": "other application"}])),
        ("nodes", 1, json.dumps([node])),
        ("servers", None, json.dumps([{"name": "m1", "hostId": "h1", "type": "PHYSICAL"}] * 2)),
        ("snapshots", 1, segment), ("events", 1, event), ("metric_data", 1, json.dumps(point)),
    ]
    return [(i, entity, app, "/r", "shop" if entity == "metric_data" else None,
             path if entity == "metric_data" else None, 200, None, body, day + dt.timedelta(hours=i))
            for i, (entity, app, body) in enumerate(bodies)]


def test_report_follows_the_responses(spark, scratch):
    for name in ("web", "api"):
        root = f"{scratch}/{name}"
        spark.createDataFrame(responses(name), SCHEMA).write.parquet(f"{root}/payloads.parquet")
        manifest = {r["report_table"]: r for r in jobs.full_extract_report(spark, root).collect()}
        assert {table: r["records"] for table, r in manifest.items()} == {
            "Info": 11, "License Usage": 12, "Applications": 1, "BTs": 0, "Tiers": 4, "Nodes": 2, "Backends": 0,
            "Health Rules": 0, "Snapshots": 1, "Servers": 2, "Health Rule Violations": 0, "General Events": 1,
            "Custom Events": 2}
        tiers = spark.read.parquet(manifest["Tiers"]["path"]).filter("id = 5 AND app_id = 1").collect()
        assert [(t["name"], t["app_name"], t["Last Seen Tier"], t["Last Seen Tier - Node Count"]) for t in tiers] == \
            [(name, "shop", "03/01/2026 12:00:00 AM", 3)]
        snapshot = spark.read.parquet(manifest["Snapshots"]["path"]).first()
        assert snapshot["app_name"] == "shop"
        node = spark.read.parquet(manifest["Nodes"]["path"]).first()
        assert node["Application Name"] == "shop"
