"""Jobs over a folder of stored extract tables.

Each job takes a session and the folder ``root`` holding ``{table}.parquet``
datasets, runs one report or transform with its default parameters, and
returns the result as a DataFrame. Jobs that produce a report table write it to
a fresh folder under the shared work folder and return the written table.

Default look-back: ``as_of`` 2026-03-15T00:00:00Z (the end of the stored
period), 60 minutes unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.operators import availability as av
from apmlake.operators import events as ev
from apmlake.operators import incidents
from apmlake.operators import inventory as inv
from apmlake.operators import licenses as lic
from apmlake.operators import overview
from apmlake.operators import outages
from apmlake.operators import report as rep
from apmlake.operators import requests_traced as traced
from apmlake.operators import slices as sl
from apmlake.operators import snapshots as snap
from apmlake.operators import sweeps
from apmlake.operators import violations as vio
from apmlake.operators.joins import join_node_servers, node_server_rows, tag_application, with_application_name
from apmlake.operators.merge import merge_extract
from apmlake.plans import response_times
from apmlake.plans.response_report import response_tables, store_listings
from apmlake.session import new_run_dir
from apmlake.sources import payloads as pl
from apmlake.sources import scans
from apmlake.sources.report_writer import write_report, write_report_table
from apmlake.sources.requests import entity_requests, full_requests, metric_requests
from apmlake.sources.tables import read_table

AS_OF = "2026-03-15T00:00:00Z"
LOOKBACK_MINUTES = 60
BASE_URL = "https://ctrl.example.internal"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the extract."""
    return read_table(spark, root, name)


def _joined(spark: SparkSession, root: str) -> DataFrame:
    """Nodes joined to servers by cleaned machine name (narrow columns)."""
    return node_server_rows(_t(spark, root, "nodes"), _t(spark, root, "servers"))


# ------------------------------------------------------------------ licenses

def clean_machine_names(spark: SparkSession, root: str) -> DataFrame:
    """Each node's machine name without one trailing ``-java-MA``, the form servers are named by."""
    from apmlake.functions.text import clean_machine_name

    return _t(spark, root, "nodes").select(
        "id", "machineName", clean_machine_name(F.col("machineName")).alias("machineName_cleaned"))


def join_node_servers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every node with the server(s) of its cleaned machine name; unmatched nodes once with nulls."""
    return join_node_servers(_t(spark, root, "nodes"), _t(spark, root, "servers"))


def agent_node_counts(spark: SparkSession, root: str) -> DataFrame:
    """Joined node rows per licensed agent type on containers and on physical servers."""
    return lic.agent_node_counts(_joined(spark, root))


def host_license_units(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hosts for the six per-host agent types, per server type (twelve rows)."""
    return lic.host_license_units(_joined(spark, root))


def node_license_units(spark: SparkSession, root: str) -> DataFrame:
    """Distinct node names for Java and PHP agents, per server type (four rows)."""
    return lic.node_license_units(_joined(spark, root))


def nodejs_license_units(spark: SparkSession, root: str) -> DataFrame:
    """Node.js units: per host, distinct node names / 10 rounded up, summed, per server type."""
    return lic.nodejs_license_units(_joined(spark, root))


def go_license_units(spark: SparkSession, root: str) -> DataFrame:
    """Go units: distinct node names / 3 rounded up, per server type."""
    return lic.go_license_units(_joined(spark, root))


def native_sdk_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Native SDK licenses: SAP ABAP by distinct hosts, C++ by distinct hosts / 3 rounded up."""
    return lic.native_sdk_licenses(_joined(spark, root))


def license_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """The twelve-row license report, written as the License Usage table."""
    return write_report_table(lic.license_usage(_joined(spark, root)), "license_usage")


def approx_license_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hosts per agent type and server type, for very large node sets."""
    return lic.approx_license_hosts(_joined(spark, root))


# ----------------------------------------------------------------- inventory

def group_disk_properties(spark: SparkSession, root: str) -> DataFrame:
    """Each server's ``Disk|...`` properties as one JSON object (null when none)."""
    return inv.group_disk_properties(_t(spark, root, "servers")).select("id", "Disk")


def widen_properties(spark: SparkSession, root: str) -> DataFrame:
    """The hardware property keys of each server spread into one text column each."""
    keys = inv.HARDWARE_PROPERTY_KEYS
    from apmlake.functions.text import snake_label

    return inv.widen_properties(_t(spark, root, "servers"), keys).select(
        "id", *[snake_label(k) for k in keys])


def memory_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each server's RAM and swap size, taking ``sizeMb`` from JSON values."""
    return inv.memory_sizes(_t(spark, root, "servers")).select("id", "ram_mb", "swap_mb")


def curate_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes joined to servers, properties spread, report labels applied and internal columns dropped."""
    from apmlake.operators.joins import attach_servers

    joined = attach_servers(_t(spark, root, "nodes"), _t(spark, root, "servers"))
    return inv.curate_nodes(inv.widen_all(joined, columns=("properties", "memory")))


def node_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """The node inventory: nodes, their servers, hardware properties, memory sizes, report labels."""
    nodes = with_application_name(_t(spark, root, "nodes"), _t(spark, root, "applications"), "Application Name")
    return inv.node_inventory(nodes, _t(spark, root, "servers"))


# -------------------------------------------------------------- availability

def last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each metric series' last point in the look-back (time and value)."""
    return av.last_seen(_t(spark, root, "metric_points"), AS_OF, LOOKBACK_MINUTES)


def tier_availability_report(spark: SparkSession, root: str) -> DataFrame:
    """When each tier was last seen, and the node count it reported then."""
    return av.tier_availability(_t(spark, root, "tiers"), _t(spark, root, "applications"),
                                _t(spark, root, "metric_points"), AS_OF, LOOKBACK_MINUTES)


def node_availability_report(spark: SparkSession, root: str) -> DataFrame:
    """When each node's app or machine agent was last seen."""
    return av.node_availability(_t(spark, root, "nodes"), _t(spark, root, "applications"),
                                _t(spark, root, "metric_points"), AS_OF, LOOKBACK_MINUTES)


def server_availability_report(spark: SparkSession, root: str) -> DataFrame:
    """When each server was last seen by its machine agent."""
    return av.server_availability(_t(spark, root, "servers"), _t(spark, root, "metric_points"),
                                  AS_OF, LOOKBACK_MINUTES)


def offline_agents(spark: SparkSession, root: str) -> DataFrame:
    """Nodes with no availability point in the look-back, with when they were last heard from."""
    return av.offline_agents(_t(spark, root, "nodes"), _t(spark, root, "applications"),
                             _t(spark, root, "metric_points"), AS_OF, LOOKBACK_MINUTES)


def agent_outages(spark: SparkSession, root: str, gap: int = 2) -> DataFrame:
    """Every stretch in which a tier, node or server reported nothing for more than ``gap`` minutes."""
    return outages.agent_outages(_t(spark, root, "metric_points"), AS_OF, gap)


def agent_metric_keys(spark: SparkSession, root: str, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """The availability series key and metric-data route of every tier and node."""
    from apmlake.functions.metric_keys import metric_route

    apps = _t(spark, root, "applications")
    tiers = av.tier_series(_t(spark, root, "tiers"), apps).select(
        F.lit("tier").alias("level"), F.col("id").alias("entity_id"), "app_id", "metric_app", "metric_path")
    nodes = av.node_series(_t(spark, root, "nodes"), apps).select(
        F.lit("node").alias("level"), F.col("id").alias("entity_id"), "app_id", "metric_app", "metric_path")
    return tiers.unionByName(nodes).withColumn(
        "route", metric_route(F.col("metric_app"), F.col("metric_path"), minutes))


def server_metric_keys(spark: SparkSession, root: str, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """The availability series key and metric-data route of every server."""
    from apmlake.functions.metric_keys import metric_route

    return av.server_series(_t(spark, root, "servers")).select(
        "id", "name", "hostId", "metric_app", "metric_path",
        metric_route(F.col("metric_app"), F.col("metric_path"), minutes).alias("route"))


def tier_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """The report's tier table: every tier with when it was last seen (as report
    text) and the node count it reported then; columns in report order."""
    return rep.report_projection(av.tier_inventory(_t(spark, root, "tiers"), _t(spark, root, "applications"),
                                                   _t(spark, root, "metric_points"), AS_OF, LOOKBACK_MINUTES))


def server_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """The report's server table: every server with when its machine agent was
    last seen (as report text); columns in report order."""
    return rep.report_projection(av.server_inventory(_t(spark, root, "servers"), _t(spark, root, "metric_points"),
                                                     AS_OF, LOOKBACK_MINUTES))


# ------------------------------------------------------------ events, violations

def coerce_epoch_columns(spark: SparkSession, root: str) -> DataFrame:
    """Violation epoch-millisecond columns as timestamps (bad values null)."""
    return vio.coerce_epoch_columns(_t(spark, root, "violations")).select(
        "id", "startTime", "detectedTime", "endTime")


def flatten_event_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each event's affected and triggering entities rendered as text."""
    return ev.flatten_event_entities(_t(spark, root, "app_events")).select(
        "id", "affectedEntities", "triggeredEntity")


def filter_events(spark: SparkSession, root: str) -> DataFrame:
    """General events of the whole catalog, default severities and look-back."""
    return ev.filter_events(_t(spark, root, "app_events"), ev.CATALOG_EVENT_TYPES,
                            ev.DEFAULT_GENERAL_SEVERITIES, AS_OF, LOOKBACK_MINUTES)


def filter_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Events inside the look-back, repeats kept."""
    return ev.filter_time_range(_t(spark, root, "app_events"), AS_OF, LOOKBACK_MINUTES).select(
        "id", "app_id", "eventTime", "type", "severity", "fetched_at")


def merge_event_slices(spark: SparkSession, root: str) -> DataFrame:
    """Events pulled in overlapping slices, one row per event: the earliest copy."""
    events = _t(spark, root, "app_events").select("app_id", "id", "eventTime", "type", "severity",
                                                   "fetched_at")
    return ev.merge_event_slices(events)


def general_event_report(spark: SparkSession, root: str) -> DataFrame:
    """The General Events table: catalog events of the look-back with readable entities; written."""
    report = ev.general_event_report(_t(spark, root, "app_events"), as_of=AS_OF,
                                     minutes=LOOKBACK_MINUTES)
    return write_report_table(report, "general_events")


def custom_event_report(spark: SparkSession, root: str) -> DataFrame:
    """The Custom Events table: CUSTOM events of the look-back with readable entities; written."""
    report = ev.custom_event_report(_t(spark, root, "app_events"), as_of=AS_OF,
                                    minutes=LOOKBACK_MINUTES)
    return write_report_table(report, "custom_events")


def event_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per application, UTC day, type and severity."""
    return ev.event_volume_by_day(_t(spark, root, "app_events"))


def violation_report(spark: SparkSession, root: str) -> DataFrame:
    """The Health Rule Violations table: violations of the look-back or still open, latest state; written."""
    report = vio.violation_report(_t(spark, root, "violations"), AS_OF, LOOKBACK_MINUTES)
    return write_report_table(report, "health_rule_violations")


def violation_durations(spark: SparkSession, root: str) -> DataFrame:
    """Resolved violations per application and rule, with mean and longest duration in minutes."""
    return vio.violation_durations(_t(spark, root, "violations"))


def open_violation_peaks(spark: SparkSession, root: str) -> DataFrame:
    """When each application had the most violations open at once, and how long it had any."""
    return sweeps.open_violation_peaks(_t(spark, root, "violations"), AS_OF)


def event_slice_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each application's one-day event look-back split into 240-minute request slices."""
    return sl.event_time_slices(_t(spark, root, "applications"), AS_OF, 1440, sl.DEFAULT_SLICE_WIDTH)


def saturated_slice_split(spark: SparkSession, root: str) -> DataFrame:
    """Event slices split until no slice holds a full response (600 events) above the 5-minute floor."""
    return sl.split_saturated_slices(_t(spark, root, "applications"), _t(spark, root, "app_events"),
                                     AS_OF, 1440, sl.DEFAULT_SLICE_WIDTH, sl.EVENTS_PER_RESPONSE,
                                     sl.FLOOR_WIDTH)


# ----------------------------------------------------------------- snapshots

def filter_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Default look-back and first segments, with exit calls and collector data."""
    return snap.filter_snapshots(_t(spark, root, "snapshots"), AS_OF, LOOKBACK_MINUTES,
                                 first_in_chain=True, exit_calls=True, props=True)


def cap_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """At most 1,000,000 snapshots per application, newest first."""
    return snap.cap_snapshots(_t(spark, root, "snapshots"), snap.DEFAULT_SNAPSHOT_CAP)


def snapshot_links(spark: SparkSession, root: str) -> DataFrame:
    """A viewer link per snapshot, half an hour either side of its start."""
    return snap.snapshot_links(_t(spark, root, "snapshots"), BASE_URL).select(
        "id", "requestGUID", "snapshot_link")


def format_epoch_columns(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot start times as 12-hour UTC text."""
    return snap.format_epoch_columns(_t(spark, root, "snapshots")).select(
        "id", "start_time", "local_start_time")


def label_user_experience(spark: SparkSession, root: str) -> DataFrame:
    """A row colour per snapshot by its user experience."""
    return snap.label_user_experience(_t(spark, root, "snapshots")).select(
        "id", "userExperience", "row_color")


def join_snapshot_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with their tier attached."""
    return snap.join_snapshot_tiers(_t(spark, root, "snapshots"), _t(spark, root, "tiers"))


def join_snapshot_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with their node attached."""
    return snap.join_snapshot_nodes(_t(spark, root, "snapshots"), _t(spark, root, "nodes"))


def join_snapshot_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with their business transaction attached."""
    return snap.join_snapshot_transactions(_t(spark, root, "snapshots"),
                                           _t(spark, root, "business_transactions"))


def join_snapshot_applications(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with their application attached."""
    return snap.join_snapshot_applications(_t(spark, root, "snapshots"),
                                           _t(spark, root, "applications"))


def _snapshot_dims(spark: SparkSession, root: str):
    """Snapshots and the four listings they reference."""
    return (_t(spark, root, "snapshots"), _t(spark, root, "tiers"), _t(spark, root, "nodes"),
            _t(spark, root, "business_transactions"), _t(spark, root, "applications"))


def curate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots joined to all four listings, with the redundant columns dropped."""
    s, t, n, b, a = _snapshot_dims(spark, root)
    joined = snap.join_snapshot_applications(snap.join_snapshot_transactions(
        snap.join_snapshot_nodes(snap.join_snapshot_tiers(s, t), n), b), a)
    return snap.curate_snapshots(joined)


def snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """The Snapshots table: links, readable times, the four joins, curated columns, row colours."""
    s, t, n, b, a = _snapshot_dims(spark, root)
    return snap.snapshot_report(s, t, n, b, a, BASE_URL)


def orphan_snapshot_refs(spark: SparkSession, root: str) -> DataFrame:
    """Per application, snapshots whose tier, node or transaction is missing from the listings."""
    return snap.orphan_snapshot_refs(_t(spark, root, "snapshots"), _t(spark, root, "tiers"),
                                     _t(spark, root, "nodes"), _t(spark, root, "business_transactions"))


def bt_experience_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Distinct segments, first segments and mean time per transaction and user experience."""
    return snap.bt_experience_breakdown(_t(spark, root, "snapshots"))


def request_traces(spark: SparkSession, root: str) -> DataFrame:
    """Each request put together from its segments: entry, tiers passed, duration, first failure."""
    return traced.request_traces(_t(spark, root, "snapshots"), _t(spark, root, "tiers"))


def response_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and worst response times per transaction and day, from a store that takes further extracts."""
    store = new_run_dir(spark, "response_times")
    response_times.add_extract(_t(spark, root, "snapshots"), store)
    return response_times.response_time_percentiles(spark, store)


def deployment_impact(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Requests, failures and mean response time before and after each deployment."""
    return traced.deployment_impact(_t(spark, root, "app_events"), _t(spark, root, "snapshots"), minutes)


def service_map(spark: SparkSession, root: str) -> DataFrame:
    """Which tiers requests go on to reach from the tier they enter at."""
    return traced.service_map(_t(spark, root, "snapshots"), _t(spark, root, "tiers"))


def incident_report(spark: SparkSession, root: str, as_of: str = AS_OF, gap: int = 15, lead: int = 60) -> DataFrame:
    """Violations grouped into incidents, with failed requests and the last change before each."""
    return incidents.incident_report(_t(spark, root, "violations"), _t(spark, root, "snapshots"), _t(spark, root, "app_events"), as_of, gap, lead)


def license_demand_by_day(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The license report of each day, counting only the nodes that reported on it."""
    reporting = av.nodes_by_day(_t(spark, root, "nodes"), _t(spark, root, "applications"), _t(spark, root, "metric_points"), as_of)
    return lic.license_demand(node_server_rows(reporting, _t(spark, root, "servers"), "day"), "day")


# ------------------------------------------------------------ selection, report

def select_applications(spark: SparkSession, root: str, ids=None, names=None) -> DataFrame:
    """Applications by id list or by name; no selection keeps all."""
    return rep.select_applications(_t(spark, root, "applications"), ids, names)


def tag_application_job(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Tiers of the selected applications, labelled with the application name."""
    tagged = tag_application(_t(spark, root, "tiers"), _t(spark, root, "applications"), ids)
    return tagged.select("id", "app_id", "app_name", "name", "agentType")


def union_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Tiers and nodes appended by column name, with the table each row came from."""
    merged = rep.union_extracts({"tiers": _t(spark, root, "tiers"), "nodes": _t(spark, root, "nodes")})
    return merged.select("source", "id", "app_id", "name", "type", "agentType", "description",
                         "numberOfNodes", "tierId", "tierName", "machineName", "appAgentVersion",
                         "appAgentPresent", "machineAgentVersion", "ipAddresses", "nodeUniqueLocalId")


def report_projection(spark: SparkSession, root: str) -> DataFrame:
    """Applications prepared for the report: columns in code-point order, null text empty."""
    return rep.report_projection(_t(spark, root, "applications"))


def column_width_profile(spark: SparkSession, root: str) -> DataFrame:
    """Report column widths of the node listing."""
    return rep.column_width_profile(_t(spark, root, "nodes"))


SUMMARY_TABLES = ("applications", "tiers", "nodes", "servers", "business_transactions", "backends",
                  "health_rules", "snapshots", "violations", "app_events")


def extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records and columns per non-empty listing of the extract."""
    return rep.extraction_summary({n: _t(spark, root, n) for n in SUMMARY_TABLES})


def application_overview(spark: SparkSession, root: str) -> DataFrame:
    """One line per application: its size, servers, failing requests, open violations and events."""
    return overview.application_overview(*[_t(spark, root, name) for name in (
        "applications", "tiers", "nodes", "servers", "business_transactions", "backends", "health_rules",
        "snapshots", "violations", "app_events")])


def report_info_manifest(spark: SparkSession, root: str, app_ids=None,
                         run_time: str = "2026-03-15 00:00:00") -> DataFrame:
    """The Info table of a report run over the selected applications, written
    beside the report's Applications table."""
    folder = new_run_dir(spark, "reports")
    apps = rep.select_applications(_t(spark, root, "applications"), app_ids)
    write_report({"applications": rep.report_projection(apps)}, folder)
    info = rep.info_manifest(spark, run_time, BASE_URL, "account", "api-client", app_ids)
    return write_report_table(info, "information", folder)


def merge_entity_extract(spark: SparkSession, root: str) -> DataFrame:
    """Merge the node listing into an empty stored table, then merge it again."""
    extract = _t(spark, root, "nodes").select("app_id", "id", "name", "tierId", "machineName",
                                              "agentType")
    store = new_run_dir(spark, "stored_nodes")
    merge_extract(spark, store, extract, ["app_id", "id"])
    return merge_extract(spark, store, extract, ["app_id", "id"]).drop("version")


# ------------------------------------------------------------------ payloads

def payload_status(spark: SparkSession, root: str) -> DataFrame:
    """Every stored response classified as valid, empty or error, with its record count."""
    return pl.payload_status(_t(spark, root, "payloads"))


def failed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Failed fetches with a reason label."""
    return pl.failed_payloads(_t(spark, root, "payloads"))


def _ingest(spark: SparkSession, root: str, scan, table: str) -> DataFrame:
    """Parse one listing from the stored responses and write it as a table."""
    return write_report_table(scan(_t(spark, root, "payloads")), table)


def ingest_applications(spark: SparkSession, root: str) -> DataFrame:
    """The applications listing parsed from stored responses; written."""
    return _ingest(spark, root, scans.ingest_applications, "applications")


def ingest_tiers(spark: SparkSession, root: str) -> DataFrame:
    """The tiers listing parsed from stored responses; written."""
    return _ingest(spark, root, scans.ingest_tiers, "tiers")


def ingest_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The nodes listing parsed from stored responses; written."""
    return _ingest(spark, root, scans.ingest_nodes, "nodes")


def ingest_backends(spark: SparkSession, root: str) -> DataFrame:
    """The backends listing parsed from stored responses; written."""
    return _ingest(spark, root, scans.ingest_backends, "backends")


def ingest_health_rules(spark: SparkSession, root: str) -> DataFrame:
    """The health-rules listing parsed from stored responses; written."""
    return _ingest(spark, root, scans.ingest_health_rules, "health_rules")


def ingest_business_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The business-transactions listing parsed from stored XML responses; written."""
    return _ingest(spark, root, scans.ingest_business_transactions, "business_transactions")


def ingest_servers(spark: SparkSession, root: str) -> DataFrame:
    """The servers listing parsed from stored responses, nested fields kept; written."""
    return _ingest(spark, root, scans.ingest_servers, "servers")


def ingest_metric_points(spark: SparkSession, root: str) -> DataFrame:
    """Metric points of the last series of each stored metric-data response; written."""
    return _ingest(spark, root, scans.ingest_metric_points, "metric_points")


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Request segments parsed from stored snapshot XML responses; written."""
    return _ingest(spark, root, scans.ingest_snapshots, "snapshots")


def ingest_violations(spark: SparkSession, root: str) -> DataFrame:
    """Health-rule violations parsed from stored XML responses, with timestamps; written."""
    return _ingest(spark, root, scans.ingest_violations, "violations")


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Events parsed from stored XML responses, with entity text; written."""
    return _ingest(spark, root, scans.ingest_events, "events")


def entity_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """The request rows of a default extract: five listings per application plus servers."""
    return entity_requests(_t(spark, root, "applications"), AS_OF, LOOKBACK_MINUTES)


def controller_request_urls(spark: SparkSession, root: str, base_url: str = BASE_URL,
                            minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """The complete URLs that a full extract sends to the controller."""
    requests = full_requests(_t(spark, root, "applications"), minutes)
    return requests.select("entity", "app_id", F.concat(F.lit(base_url.rstrip("/")), "route").alias("url"))


def metric_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """One metric-data request per tier, node and server availability series."""
    return metric_requests(_t(spark, root, "applications"), _t(spark, root, "tiers"),
                           _t(spark, root, "nodes"), _t(spark, root, "servers"), AS_OF)


# ----------------------------------------------------------------- streaming

def streaming_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Run the last-seen stream over the stored points and return the result table."""
    from apmlake.streaming import jobs as sj
    from apmlake.streaming.sources import stream_table

    base = new_run_dir(spark, "streaming_last_seen")
    sj.run_to_end(sj.last_seen_stream(stream_table(spark, root, "metric_points"),
                                      f"{base}/changes", f"{base}/checkpoint"))
    return sj.resolve_changes(spark, f"{base}/changes", ["metric_app", "metric_path"])


def streaming_violation_state(spark: SparkSession, root: str) -> DataFrame:
    """Run the violation-state stream over the stored violations and return the state table."""
    from apmlake.streaming import jobs as sj
    from apmlake.streaming.sources import stream_table

    base = new_run_dir(spark, "streaming_violation_state")
    sj.run_to_end(sj.violation_state_stream(stream_table(spark, root, "violations"),
                                            f"{base}/changes", f"{base}/checkpoint"))
    return sj.resolve_changes(spark, f"{base}/changes", ["app_id", "id"])


def streaming_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Run the de-duplicating event stream over the stored events and return the stored table."""
    from apmlake.streaming import jobs as sj
    from apmlake.streaming.sources import stream_table

    base = new_run_dir(spark, "streaming_event_dedup")
    sj.run_to_end(sj.event_dedup_stream(stream_table(spark, root, "app_events"),
                                        f"{base}/events", f"{base}/checkpoint"))
    return sj.deduplicated_events(spark, f"{base}/events")


def streaming_silence_alarms(spark: SparkSession, root: str, as_of: str = AS_OF, minutes: int = 5) -> DataFrame:
    """Stream the stored points and return the alarms of all series that fell silent."""
    from apmlake.streaming import jobs as sj
    from apmlake.streaming import silence
    from apmlake.streaming.sources import stream_table

    base = new_run_dir(spark, "streaming_silence_alarms")
    times = outages.reported_times(stream_table(spark, root, "metric_points"), as_of)
    sj.run_to_end(silence.report_stream(times, f"{base}/reports", f"{base}/checkpoint", minutes))
    return silence.silence_alarms(spark, f"{base}/reports", as_of, minutes)


def resume_event_extract(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental extract, stop it part-way, resume it from its
    checkpoint and return the stored table."""
    from apmlake.plans.incremental import event_extract_table, run_event_extract, stored_events

    events = _t(spark, root, "app_events").select("app_id", "id", "eventTime", "type", "severity",
                                                  "fetched_at")
    store = new_run_dir(spark, "event_extract")
    if not run_event_extract(events, store, stop_after=3):
        run_event_extract(events, store)
    return event_extract_table(stored_events(spark, store, events.schema))


# ---------------------------------------------------------------- full report

def build_report(spark: SparkSession, root: str, as_of: str = AS_OF,
                 apm_minutes: int = LOOKBACK_MINUTES, machine_minutes: int = LOOKBACK_MINUTES,
                 snapshot_minutes: int = LOOKBACK_MINUTES, event_minutes: int = LOOKBACK_MINUTES,
                 app_ids=None, base_url: str = BASE_URL) -> dict[str, DataFrame]:
    """All thirteen report tables, lazily, from the stored listings."""
    # ALL among the ids selects every application, in every table.
    app_ids = [] if any(str(r) == rep.ALL for r in app_ids or []) else app_ids
    apps = rep.select_applications(_t(spark, root, "applications"), app_ids)
    ids = list(app_ids or [])
    points = _t(spark, root, "metric_points")

    def scoped(name: str) -> DataFrame:
        df = _t(spark, root, name)
        return df.filter(F.col("app_id").isin([int(i) for i in ids])) if ids else df

    tiers, nodes, servers = scoped("tiers"), scoped("nodes"), _t(spark, root, "servers")
    tiers_out = av.tier_inventory(tiers, apps, points, as_of, apm_minutes)
    nodes_seen = av.node_last_seen(nodes, apps, points, as_of, apm_minutes)
    servers_out = av.server_inventory(servers, points, as_of, machine_minutes)
    inventory = av.last_seen_text(inv.node_inventory(
        with_application_name(nodes_seen, apps, "Application Name"), servers), "Last Seen Node")
    snaps = snap.filter_snapshots(scoped("snapshots"), as_of, snapshot_minutes, True, True, True)
    return {
        "information": rep.info_manifest(spark, as_of.replace("T", " ").removesuffix("Z"), base_url, ACCOUNT, "api-client", app_ids,
                                         apm_minutes, machine_minutes, snapshots=True,
                                         snapshot_minutes=snapshot_minutes),
        "license_usage": lic.license_usage(node_server_rows(nodes, servers)),
        "applications": rep.report_projection(apps),
        "business_transactions": rep.report_projection(scoped("business_transactions")),
        "tiers": rep.report_projection(with_application_name(tiers_out, apps)),
        "nodes": rep.report_projection(inventory),
        "backends": rep.report_projection(with_application_name(scoped("backends"), apps)),
        "health_rules": rep.report_projection(with_application_name(scoped("health_rules"), apps)),
        "snapshots": rep.report_projection(rep.first_of_lists(snap.snapshot_report(
            snaps, tiers, nodes, scoped("business_transactions"), apps, base_url))),
        "servers": rep.report_projection(servers_out),
        "health_rule_violations": rep.report_projection(
            vio.violation_report(scoped("violations"), as_of, event_minutes)),
        "general_events": rep.report_projection(
            ev.general_event_report(scoped("app_events"), as_of=as_of, minutes=event_minutes)),
        "custom_events": rep.report_projection(
            ev.custom_event_report(scoped("app_events"), as_of=as_of, minutes=event_minutes)),
    }


ACCOUNT = "account"


def report_from_listings(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole report folder from the stored listing tables; returns its manifest."""
    folder = f"{new_run_dir(spark, 'reports')}/{rep.report_name(ACCOUNT, AS_OF)}"
    return write_report(build_report(spark, root), folder, keep_empty=True)


def _written_response_report(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "reports")
    payloads = _t(spark, root, "payloads")
    write_report({"payload_status": pl.payload_status(payloads),
                  "failed_fetches": pl.failed_payloads(payloads)}, f"{run}/diagnostics")
    info = rep.info_manifest(spark, AS_OF.replace("T", " ").removesuffix("Z"), BASE_URL, ACCOUNT, "api-client",
                             snapshots=True)
    listings = store_listings(payloads, f"{run}/listings")
    return write_report({"information": info} | response_tables(listings, BASE_URL),
                        f"{run}/{rep.report_name(ACCOUNT, AS_OF)}", keep_empty=True)


def full_extract_report(spark: SparkSession, root: str) -> DataFrame:
    """Parse the stored responses, write the whole report (thirteen tables, ``Info``
    first) from them and return its manifest. The parsed listings, the status of every
    response and the failed fetches are written beside it."""
    return _written_response_report(spark, root)


def report_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each of the thirteen tables of the report on the stored responses has."""
    manifest = _written_response_report(spark, root)
    order = F.array_position(F.array(*[F.lit(label) for label, _ in rep.REPORT_TABLES]), F.col("report_table"))
    return manifest.select(order.cast("int").alias("ord"), F.col("report_table").alias("table_name"), "records")
