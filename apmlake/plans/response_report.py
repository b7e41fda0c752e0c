"""The report's tables, built from stored responses alone.

Responses are parsed and written once as listing tables with the field names a
controller uses (``id``, ``name``), so that every operator works on them as on any other
listing. The requests already had their time ranges, so no look-back is applied here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.operators import availability as av
from apmlake.operators import events as ev
from apmlake.operators import inventory as inv
from apmlake.operators import licenses as lic
from apmlake.operators import report as rep
from apmlake.operators import snapshots as snap
from apmlake.operators.dedup import first_per_key
from apmlake.operators.joins import node_server_rows, with_application_name
from apmlake.sources import scans
from apmlake.sources.report_writer import write_table

# Each listing: how it is parsed, its parsed columns that go by another name in a
# listing, and text columns that operators read but parsed responses don't have.
LISTINGS = {
    "applications": (scans.ingest_applications, {"app_id": "id", "app_name": "name"}, ("accountGuid",)),
    "tiers": (scans.ingest_tiers, {"tier_id": "id", "tier_name": "name"}, ("description",)),
    "nodes": (scans.ingest_nodes, {"node_id": "id", "node_name": "name"}, ()),
    "business_transactions": (scans.ingest_business_transactions, {"bt_id": "id", "bt_name": "name"},
                              ("entryPointTypeString",)),
    "backends": (scans.ingest_backends, {"backend_id": "id", "backend_name": "name"}, ()),
    "health_rules": (scans.ingest_health_rules, {}, ()),
    "snapshots": (scans.ingest_snapshots, {}, ()),
    "violations": (scans.ingest_violations, {"violation_id": "id"}, ()),
    "events": (scans.ingest_events, {"event_id": "id"}, ()),
}


def newest_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """One record per key, from the response fetched last; records without an id all stay."""
    newest = [F.col("fetched_at").desc_nulls_last(), F.col("request_id").desc_nulls_last()]
    known = first_per_key(records.filter(F.col("id").isNotNull()), keys, newest)
    return known.unionByName(records.filter(F.col("id").isNull()))


def store_listings(payloads: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Parse every listing of the stored responses and write it under ``folder``."""
    fetched = payloads.groupBy("request_id").agg(F.max("fetched_at").alias("fetched_at"))
    stored = {}
    for name, (parse, renames, absent) in LISTINGS.items():
        records = parse(payloads).withColumnsRenamed(renames).join(fetched, "request_id", "left")
        keys = ["id"] if name == "applications" else ["app_id", "id"]
        listing = newest_records(records, keys).withColumns({c: F.lit(None).cast("string") for c in absent})
        stored[name] = write_table(listing, f"{folder}/{name}")
    # Machines are listed without ids; their rows are numbered before they are written.
    servers = scans.ingest_servers(payloads).withColumn("id", F.monotonically_increasing_id())
    stored["servers"] = write_table(servers, f"{folder}/servers")
    points = scans.ingest_metric_points(payloads).withColumn("metricName", F.lit(""))
    stored["metric_points"] = write_table(points, f"{folder}/metric_points")
    return stored


def response_tables(listings: dict[str, DataFrame], base_url: str) -> dict[str, DataFrame]:
    """The report's tables but for ``Info``, from the listings of ``store_listings``."""
    def plain(name: str) -> DataFrame:
        return listings[name].drop("request_id", "fetched_at")

    def by_id(name: str) -> DataFrame:
        # Snapshots name entities by id alone, so one entity of each id is joined to them.
        return newest_records(listings[name].filter(F.col("id").isNotNull()), ["id"])

    apps, nodes, servers, points = plain("applications"), plain("nodes"), plain("servers"), plain("metric_points")
    tiers = av.tier_inventory(plain("tiers"), apps, points, None)
    seen = with_application_name(av.node_last_seen(nodes, apps, points, None), apps, "Application Name")
    events = plain("events")

    def events_of(types, severities) -> DataFrame:
        return events.filter(F.col("type").isin(list(types)) & F.col("severity").isin(list(severities)))

    tables = {
        "applications": apps,
        "business_transactions": plain("business_transactions"),
        "tiers": with_application_name(tiers, apps),
        "nodes": av.last_seen_text(inv.node_inventory(seen, servers), "Last Seen Node"),
        "backends": with_application_name(plain("backends"), apps),
        "health_rules": with_application_name(plain("health_rules"), apps),
        "snapshots": snap.snapshot_report(plain("snapshots"), by_id("tiers"), by_id("nodes"),
                                          by_id("business_transactions"), apps, base_url),
        "servers": av.server_inventory(servers, points, None).drop("id"),
        "health_rule_violations": plain("violations"),
        "general_events": events_of(ev.CATALOG_EVENT_TYPES, ev.DEFAULT_GENERAL_SEVERITIES),
        "custom_events": events_of([ev.CUSTOM], ev.DEFAULT_CUSTOM_SEVERITIES),
    }
    return {"license_usage": lic.license_usage(node_server_rows(nodes, servers))} | {
        name: rep.report_projection(table) for name, table in tables.items()}
