"""Request rows of an extract.

An extract is a table of requests: one per selected application and listing,
plus one for the account-wide server listing, and one per availability series.
Building them is a projection of the entity tables, so the fetch step (see
``fetch``) can spread them over executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.functions.epochs import lookback_bounds
from apmlake.functions.text import percent_encode
from apmlake.functions.metric_keys import APPLICATIONS_ROUTE, metric_route
from apmlake.operators.availability import node_series, server_series, tier_series
from apmlake.operators.events import (
    CATALOG_EVENT_TYPES, CUSTOM, DEFAULT_CUSTOM_SEVERITIES, DEFAULT_GENERAL_SEVERITIES,
)

HEALTH_RULES_ROUTE = "/controller/alerting/rest/v1/applications"
SERVERS_ROUTE = "/controller/sim/v2/user/machines"

# Per-application listings: entity, route below the application, and whether the
# request is bounded by the look-back. The last three are requested on demand.
ENTITY_ROUTES = (
    ("business_transactions", "business-transactions", False),
    ("tiers", "tiers", False),
    ("nodes", "nodes", False),
    ("backends", "backends", False),
    ("health_rules", "health-rules", False),
    ("snapshots", "request-snapshots", True),
    ("violations", "problems/healthrule-violations", True),
    ("events", "events", True),
)
OPTIONAL_ENTITIES = ("snapshots", "violations", "events")

REQUEST_COLUMNS = ("entity", "app_id", "route", "start_ms", "end_ms")


def entity_requests(applications: DataFrame, as_of: str | int = "2026-03-15T00:00:00Z",
                    minutes: int = 60, snapshots: bool = False, violations: bool = False,
                    events: bool = False) -> DataFrame:
    """One request per distinct application and enabled listing, plus the servers row."""
    wanted = {"snapshots": snapshots, "violations": violations, "events": events}
    start, end = lookback_bounds(as_of, minutes)
    routes = [(e, r, bounded) for e, r, bounded in ENTITY_ROUTES
              if e not in OPTIONAL_ENTITIES or wanted[e]]
    specs = F.array(*[F.struct(F.lit(e).alias("entity"), F.lit(r).alias("path"),
                               F.lit(bounded).alias("bounded")) for e, r, bounded in routes])
    apps = applications.select(F.col("id").alias("app_id")).distinct()
    per_app = apps.select("app_id", F.inline(specs))
    base = F.when(F.col("entity") == F.lit("health_rules"), F.lit(HEALTH_RULES_ROUTE)) \
        .otherwise(F.lit(APPLICATIONS_ROUTE))
    rows = per_app.select(
        "entity", "app_id",
        F.concat(base, F.lit("/"), F.col("app_id").cast("string"), F.lit("/"), F.col("path")).alias("route"),
        F.when(F.col("bounded"), F.lit(start)).cast("bigint").alias("start_ms"),
        F.when(F.col("bounded"), F.lit(end)).cast("bigint").alias("end_ms"))
    servers = applications.sparkSession.createDataFrame(
        [("servers", None, SERVERS_ROUTE, None, None)],
        "entity string, app_id bigint, route string, start_ms bigint, end_ms bigint")
    return rows.unionByName(servers)


def metric_requests(applications: DataFrame, tiers: DataFrame, nodes: DataFrame,
                    servers: DataFrame, as_of: str | int = "2026-03-15T00:00:00Z",
                    apm_minutes: int = 60, machine_minutes: int = 60) -> DataFrame:
    """One metric-data request per tier, node and server availability series."""
    def rows(df: DataFrame, entity: str, minutes: int, app_col) -> DataFrame:
        start, end = lookback_bounds(as_of, minutes)
        return df.select(
            F.lit("metric_data").alias("entity"), app_col.alias("app_id"),
            metric_route(F.col("metric_app"), F.col("metric_path"), minutes).alias("route"),
            "metric_app", "metric_path", F.lit(start).alias("start_ms"), F.lit(end).alias("end_ms"),
            F.lit(entity).alias("level"))
    out = rows(tier_series(tiers, applications), "tier", apm_minutes, F.col("app_id")) \
        .unionByName(rows(node_series(nodes, applications), "node", apm_minutes, F.col("app_id"))) \
        .unionByName(rows(server_series(servers), "server", machine_minutes, F.lit(None).cast("bigint")))
    return out.filter(F.col("route").isNotNull())


def event_requests(slices: DataFrame, types=None, severities=None, tier: str | None = None) -> DataFrame:
    """One bounded events request per slice (``app_id``, ``start_ms``, ``end_ms``), as XML.

    The event types and severities are those given, or each slice's own ``types`` and
    ``severities``. The request keeps all columns of its slice.
    """
    given = {"types": types, "severities": severities}
    slices = slices.withColumns({name: F.array(*map(F.lit, values)).cast("array<string>")
                                 for name, values in given.items() if values is not None})
    route = F.concat(
        F.lit(APPLICATIONS_ROUTE + "/"), F.col("app_id").cast("string"),
        F.lit("/events?time-range-type=BETWEEN_TIMES&start-time="), F.col("start_ms").cast("string"),
        F.lit("&end-time="), F.col("end_ms").cast("string"), F.lit("&event-types="), F.array_join("types", ","),
        F.lit("&severities="), F.array_join("severities", ","))
    if tier is not None:
        route = F.concat(route, F.lit("&tier="), percent_encode(F.lit(tier)))
    return slices.select(F.lit("events").alias("entity"), F.concat(route, F.lit("&output=XML")).alias("route"), *slices.columns)


def full_requests(applications: DataFrame, minutes: int = 60) -> DataFrame:
    """The complete requests of a full extract (``entity``, ``app_id``, ``route``): each
    route carries its format, time range, snapshot options, event types and severities,
    so a transport sends it as it is."""
    recent = f"time-range-type=BEFORE_NOW&duration-in-mins={int(minutes)}"

    def events(types, severities) -> str:
        return (f"/events?time-range-type=BEFORE_NOW&event-types={','.join(sorted(types))}"
                f"&severities={','.join(severities)}&duration-in-mins={int(minutes)}&output=XML")

    paths = {
        "tiers": "/tiers?output=json",
        "nodes": "/nodes?output=json",
        "backends": "/backends?output=json",
        "business_transactions": "/business-transactions",
        "health_rules": "/health-rules",
        "snapshots": f"/request-snapshots?{recent}&first-in-chain=true&need-exit-calls=false"
                     "&need-props=false&maximum-results=1000000",
        "violations": f"/problems/healthrule-violations?{recent}&output=XML",
        "general_events": events(CATALOG_EVENT_TYPES, DEFAULT_GENERAL_SEVERITIES),
        "custom_events": events([CUSTOM], DEFAULT_CUSTOM_SEVERITIES),
    }
    listings = F.array(*[F.struct(
        F.lit(entity).alias("entity"),
        F.lit(HEALTH_RULES_ROUTE if entity == "health_rules" else APPLICATIONS_ROUTE).alias("base"),
        F.lit(path).alias("path")) for entity, path in paths.items()])
    apps = applications.select(F.col("id").alias("app_id")).distinct()
    per_app = apps.select("app_id", F.inline(listings)).select(
        "entity", "app_id", F.concat("base", F.lit("/"), F.col("app_id").cast("string"), "path").alias("route"))
    account = applications.sparkSession.createDataFrame(
        [("applications", None, f"{APPLICATIONS_ROUTE}?output=json"), ("servers", None, SERVERS_ROUTE)],
        "entity string, app_id bigint, route string")
    return per_app.unionByName(account)
