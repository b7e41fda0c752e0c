"""License estimates per agent type.

Nodes are joined to the servers they run on (by cleaned machine name). Units
are then counted per agent type and server type:

* Java and PHP agents: distinct node names;
* Node.js: per host, distinct node names divided by 10 and rounded up, summed;
* Go: distinct node names divided by 3, rounded up;
* the six per-host agents: distinct hosts;
* native SDK nodes: SAP ABAP (version mentions the HTTP SDK) by distinct hosts,
  C++ by distinct hosts divided by 3, over any server type.

All rules are evaluated in one pass: rows are reduced to distinct
``(agent, server type, bucket, key)`` tuples with a row count, and then summed.
Each step is a hash aggregate with a map-side partial, so a hot host or agent
type never lands whole in one task. A server without a ``hostId`` adds no host,
but the names of the nodes on it count like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apmlake.operators.joins import node_server_rows

CONTAINER = "CONTAINER"
PHYSICAL = "PHYSICAL"
SERVER_TYPES = (CONTAINER, PHYSICAL)
NATIVE_SDK = "NATIVE_SDK"
HTTP_SDK_MARKER = "with HTTP SDK"
ANY_SERVER = "ANY"

# License rules in report order: agent type, report label, what is counted
# ("node" names, "host" ids, or node names "per_host"), and the divisor that is
# rounded up.
LICENSE_RULES = (
    ("APP_AGENT", "Java Agent", "node", 1),
    ("DOT_NET_APP_AGENT", ".NET Agent", "host", 1),
    ("NODEJS_APP_AGENT", "NodeJS Agent", "per_host", 10),
    ("PYTHON_APP_AGENT", "Python Agent", "host", 1),
    ("PHP_APP_AGENT", "PHP Agent", "node", 1),
    ("GOLANG_SDK", "Go Agent", "node", 3),
    ("WMB_AGENT", "IIB Agent", "host", 1),
    ("MACHINE_AGENT", "Machine Agent", "host", 1),
    ("DOT_NET_MACHINE_AGENT", ".NET Machine Agent", "host", 1),
    ("NATIVE_WEB_SERVER", "Apache Agent", "host", 1),
)
# Native SDK nodes split into two products, counted by host over any server type.
NATIVE_SDK_RULES = (
    ("SAP ABAP Agent", 1),
    ("C++ Agent", 3),
)
MICROSERVICES_DIVISOR = 5

_RULE_BY_TYPE = {agent: (label, unit, div) for agent, label, unit, div in LICENSE_RULES}


def _case(column, mapping: dict, default=None):
    expr = None
    for key, value in mapping.items():
        cond = column == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def license_units(joined: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Long-form units per rule: ``agentType, server_type, nodes, units``, for each value of the columns ``by``.

    ``joined`` holds node-to-server rows with ``agentType``, ``appAgentVersion``,
    ``node_name``, ``hostId`` and ``type_servers``. For the ten typed rules
    ``server_type`` is CONTAINER or PHYSICAL; native SDK rows use their product
    label as ``agentType`` and ``ANY`` as the server type. ``nodes`` counts joined
    rows (not distinct).
    """
    agent = F.col("agentType")
    is_native = agent == F.lit(NATIVE_SDK)
    is_http_sdk = F.coalesce(F.col("appAgentVersion").contains(HTTP_SDK_MARKER), F.lit(False))
    rule = F.when(is_native, F.when(is_http_sdk, F.lit(NATIVE_SDK_RULES[0][0]))
                  .otherwise(F.lit(NATIVE_SDK_RULES[1][0]))).otherwise(agent)
    server_type = F.when(is_native, F.lit(ANY_SERVER)).otherwise(F.col("type_servers"))
    unit = _case(agent, {a: u for a, (_, u, _) in _RULE_BY_TYPE.items()}, default="host")
    bucket = F.when(unit == F.lit("per_host"), F.col("hostId")).otherwise(F.lit(""))
    key = F.when(unit == F.lit("host"), F.col("hostId")).otherwise(F.col("node_name"))
    divisor_map = {a: d for a, (_, _, d) in _RULE_BY_TYPE.items()}
    divisor_map.update(dict(NATIVE_SDK_RULES))

    typed = agent.isin(list(_RULE_BY_TYPE)) & F.col("type_servers").isin(list(SERVER_TYPES))
    rows = (joined.filter(typed | is_native)
            .select(*by, rule.alias("agentType"), server_type.alias("server_type"),
                    bucket.alias("bucket"), key.alias("key")))
    tuples = rows.groupBy(*by, "agentType", "server_type", "bucket", "key").agg(F.count("*").alias("rows"))
    per_bucket = (tuples.groupBy(*by, "agentType", "server_type", "bucket")
                  .agg(F.sum("rows").alias("rows"), F.count("key").alias("keys")))
    divisor = _case(F.col("agentType"), divisor_map, default=1)
    bucket_units = F.when(F.col("bucket").isNull(), F.lit(0)) \
        .otherwise(F.ceil(F.col("keys") / divisor))
    return (per_bucket.groupBy(*by, "agentType", "server_type")
            .agg(F.sum("rows").alias("nodes"), F.sum(bucket_units).cast("bigint").alias("units")))


def _grid(spark: SparkSession, agents, server_types) -> DataFrame:
    rows = [(a, s) for a in agents for s in server_types]
    schema = T.StructType([T.StructField("agentType", T.StringType()),
                           T.StructField("server_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def _on_grid(units: DataFrame, agents, server_types, value: str) -> DataFrame:
    """Fill a fixed agent x server-type grid, zero where nothing was counted.

    ``units`` holds one row per license rule and server type (at most a few
    dozen rows whatever the input size), so it is the side that is broadcast;
    the grid is preserved by the outer join.
    """
    grid = _grid(units.sparkSession, agents, server_types)
    return (grid.join(F.broadcast(units), ["agentType", "server_type"], "left")
            .select("agentType", "server_type", F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)))


def agent_node_counts(joined: DataFrame) -> DataFrame:
    """Joined rows per typed agent on containers and on physical servers."""
    agents = [a for a, *_ in LICENSE_RULES]
    counts = _on_grid(license_units(joined), agents, SERVER_TYPES, "nodes")
    return (counts.groupBy("agentType")
            .agg(F.sum(F.when(F.col("server_type") == CONTAINER, F.col("nodes")).otherwise(0)).alias("container_nodes"),
                 F.sum(F.when(F.col("server_type") == PHYSICAL, F.col("nodes")).otherwise(0)).alias("physical_nodes"))
            .select("agentType", F.col("container_nodes").cast("bigint"), F.col("physical_nodes").cast("bigint")))


def units_for(joined: DataFrame, unit_kind: str) -> DataFrame:
    """Units of the agents counted by ``unit_kind`` ('host', 'node', 'per_host'),
    one row per agent type and server type."""
    agents = [a for a, _, u, _ in LICENSE_RULES if u == unit_kind]
    return _on_grid(license_units(joined), agents, SERVER_TYPES, "units")


def host_license_units(joined: DataFrame) -> DataFrame:
    return units_for(joined, "host")


def node_license_units(joined: DataFrame) -> DataFrame:
    """Java and PHP: distinct node names (excluding Go, which divides by three)."""
    agents = [a for a, _, u, d in LICENSE_RULES if u == "node" and d == 1]
    return _on_grid(license_units(joined), agents, SERVER_TYPES, "units")


def nodejs_license_units(joined: DataFrame) -> DataFrame:
    return units_for(joined, "per_host").select("server_type", "units")


def go_license_units(joined: DataFrame) -> DataFrame:
    return _on_grid(license_units(joined), ["GOLANG_SDK"], SERVER_TYPES, "units") \
        .select("server_type", "units")


def native_sdk_licenses(joined: DataFrame) -> DataFrame:
    labels = [label for label, _ in NATIVE_SDK_RULES]
    return (_on_grid(license_units(joined), labels, [ANY_SERVER], "units")
            .select(F.col("agentType").alias("agent_type"), F.col("units").alias("licenses_required")))


def license_usage(joined: DataFrame) -> DataFrame:
    """The twelve-row license report, in rule order.

    Typed agents fill node counts and licenses; microservices licenses are
    container units divided by five, rounded up; standard licenses equal the
    physical units. The two native SDK rows fill only ``licenses_required``.
    The units are computed in one pass and pivoted by one aggregate to at most
    twelve rows (one per rule), which are broadcast to the twelve report rows.
    """
    order = joined.sparkSession.createDataFrame(_report_rules(), REPORT_RULE)
    return order.join(F.broadcast(_units_by_rule(joined)), "agentType", "left").select("ord", *_usage_columns())


def license_demand(joined: DataFrame, by: str) -> DataFrame:
    """The license report for each value of the column ``by``, such as the day on which nodes reported.

    Every value has all twelve rows.
    """
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in _report_rules()]).cast(f"array<struct<{REPORT_RULE.replace(' ', ':').replace(',:', ',')}>>")
    order = joined.select(by).distinct().select(by, F.inline(rules))
    return order.join(_units_by_rule(joined, (by,)), [by, "agentType"], "left").select(by, *_usage_columns())


REPORT_RULE = "ord int, agentType string, agent_type string, typed boolean"


def _report_rules() -> list[tuple]:
    """The report's rows: their place, the agent type they count, their label, and whether nodes are counted."""
    rules = [(i + 1, agent, label, True) for i, (agent, label, _, _) in enumerate(LICENSE_RULES)]
    return rules + [(len(LICENSE_RULES) + i + 1, label, label, False) for i, (label, _) in enumerate(NATIVE_SDK_RULES)]


def _units_by_rule(joined: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Nodes and units of each rule, containers and physical servers side by side."""
    def pick(server_type: str, value: str):
        return F.sum(F.when(F.col("server_type") == F.lit(server_type), F.col(value)))

    return license_units(joined, by).groupBy(*by, "agentType").agg(
        pick(CONTAINER, "nodes").alias("c_nodes"), pick(PHYSICAL, "nodes").alias("p_nodes"),
        pick(CONTAINER, "units").alias("c_units"), pick(PHYSICAL, "units").alias("p_units"),
        pick(ANY_SERVER, "units").alias("any_units"))


def _usage_columns() -> list:
    typed = F.col("typed")

    def typed_value(expr):
        return F.when(typed, F.coalesce(expr, F.lit(0))).cast("bigint")

    return [
        F.col("agent_type"),
        typed_value(F.col("c_nodes")).alias("container_nodes"),
        typed_value(F.col("p_nodes")).alias("physical_nodes"),
        typed_value(F.col("p_units")).alias("physical_licenses_mixed"),
        typed_value(F.ceil(F.col("c_units") / F.lit(MICROSERVICES_DIVISOR))).alias("microservices_licenses_mixed"),
        typed_value(F.col("p_units")).alias("standard_licenses"),
        F.when(~typed, F.coalesce(F.col("any_units"), F.lit(0))).cast("bigint").alias("licenses_required"),
    ]


def approx_license_hosts(joined: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts per agent type and server type (HyperLogLog++).

    For node sets too large for exact distinct counts: the sketch is merged
    map-side, so memory per group is fixed. A relative standard deviation of 1%
    keeps estimates well within 5% of the exact count.
    """
    rows = joined.filter(F.col("agentType").isNotNull() & F.col("hostId").isNotNull()
                         & F.col("type_servers").isin(list(SERVER_TYPES)))
    return (rows.groupBy("agentType", F.col("type_servers").alias("server_type"))
            .agg(F.approx_count_distinct("hostId", rsd=relative_sd).cast("double").alias("hosts_estimate")))
