"""Typed tables from stored REST responses.

Each ``ingest_*`` function reads the usable payloads of one listing and returns
one row per record with the listing's typed columns. Records repeated across
payloads stay repeated; error and empty payloads are skipped. ``request_id``
(and, for per-application listings, ``app_id``) come from the payload row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apmlake.functions.entities import entity_list_text, entity_text
from apmlake.functions.epochs import epoch_ms_to_timestamp
from apmlake.functions.metric_keys import NOT_FOUND_METRIC
from apmlake.operators.violations import VIOLATION_TIME_COLUMNS
from apmlake.sources.payloads import (
    json_records, text_to_boolean, typed_json_records, variant_field, xml_records, xml_text,
)


def ingest_applications(payloads: DataFrame) -> DataFrame:
    return typed_json_records(payloads, "applications", [
        ("app_id", "id", "bigint"), ("app_name", "name", "string"),
        ("description", "description", "string"),
    ], keep=("request_id",))


def ingest_tiers(payloads: DataFrame) -> DataFrame:
    return typed_json_records(payloads, "tiers", [
        ("tier_id", "id", "bigint"), ("tier_name", "name", "string"), ("type", "type", "string"),
        ("agentType", "agentType", "string"), ("numberOfNodes", "numberOfNodes", "bigint"),
    ])


def ingest_nodes(payloads: DataFrame, tier_id: int | None = None) -> DataFrame:
    """Nodes; with ``tier_id``, only the nodes of that tier (as the per-tier
    listing would return them)."""
    nodes = typed_json_records(payloads, "nodes", [
        ("node_id", "id", "bigint"), ("node_name", "name", "string"), ("type", "type", "string"),
        ("tierId", "tierId", "bigint"), ("tierName", "tierName", "string"),
        ("machineName", "machineName", "string"), ("agentType", "agentType", "string"),
        ("appAgentVersion", "appAgentVersion", "string"),
    ])
    return nodes if tier_id is None else nodes.filter(F.col("tierId") == F.lit(int(tier_id)))


def ingest_backends(payloads: DataFrame) -> DataFrame:
    return typed_json_records(payloads, "backends", [
        ("backend_id", "id", "bigint"), ("backend_name", "name", "string"),
        ("exitPointType", "exitPointType", "string"),
    ])


def ingest_health_rules(payloads: DataFrame) -> DataFrame:
    return typed_json_records(payloads, "health_rules", [
        ("id", "id", "bigint"), ("name", "name", "string"), ("enabled", "enabled", "boolean"),
        ("affectedEntityType", "affectedEntityType", "string"),
    ])


def ingest_servers(payloads: DataFrame) -> DataFrame:
    """Servers keep their nested fields: ``hierarchy`` as a list, ``properties``
    and ``memory`` as text maps (nested values as compact JSON), ``cpus`` as
    JSON text."""
    return typed_json_records(payloads, "servers", [
        ("name", "name", "string"), ("hostId", "hostId", "string"), ("type", "type", "string"),
        ("hierarchy", "hierarchy", "array<string>"),
        ("properties", "properties", "map<string,string>"),
        ("memory", "memory", "map<string,string>"), ("cpus", "cpus", "json"),
    ], keep=("request_id",))


def ingest_metric_points(payloads: DataFrame) -> DataFrame:
    """Points of the last series of each metric-data response.

    A response whose last series is the not-found marker gives no points, even
    when an earlier series has some. Series keys come from the request row.
    """
    keep = ("request_id", "metric_app", "metric_path")
    last = json_records(payloads, "metric_data", keep, last_only=True).withColumnRenamed("rec", "series")
    found = last.filter(F.coalesce(variant_field(F.col("series"), "metricName", "string")
                                   != F.lit(NOT_FOUND_METRIC), F.lit(True)))
    points = found.select(*keep, F.explode(F.try_variant_get(
        F.col("series"), "$.metricValues", "array<variant>")).alias("p"))
    return points.select(*keep,
                         variant_field(F.col("p"), "startTimeInMillis", "bigint").alias("startTimeInMillis"),
                         variant_field(F.col("p"), "current", "bigint").alias("current"))


def _leaf_schema(names) -> str:
    return ", ".join(f"`{n}` string" for n in names)


def _long(c: str) -> Column:
    return F.col(f"rec.`{c}`").try_cast("bigint")


def ingest_business_transactions(payloads: DataFrame) -> DataFrame:
    fields = ("id", "name", "entryPointType", "tierId", "tierName", "background")
    recs = xml_records(payloads, "business_transactions", _leaf_schema(fields))
    return recs.select("request_id", "app_id", _long("id").alias("bt_id"),
                       xml_text(F.col("rec.name")).alias("bt_name"), xml_text(F.col("rec.entryPointType")).alias("entryPointType"),
                       _long("tierId").alias("tierId"), xml_text(F.col("rec.tierName")).alias("tierName"),
                       text_to_boolean(F.col("rec.background")).alias("background"))


SNAPSHOT_LONG_FIELDS = ("id", "applicationId", "applicationComponentId", "applicationComponentNodeId",
                        "businessTransactionId", "serverStartTime", "localStartTime",
                        "timeTakenInMilliSecs")


def ingest_snapshots(payloads: DataFrame) -> DataFrame:
    """Request segments; ``requestGUID`` is not unique (downstream segments share it)."""
    fields = SNAPSHOT_LONG_FIELDS + ("requestGUID", "userExperience", "firstInChain")
    recs = xml_records(payloads, "snapshots", _leaf_schema(fields))
    return recs.select(
        "request_id", "app_id", _long("id").alias("id"), xml_text(F.col("rec.requestGUID")).alias("requestGUID"),
        *[_long(c).alias(c) for c in SNAPSHOT_LONG_FIELDS[1:7]],
        xml_text(F.col("rec.userExperience")).alias("userExperience"),
        text_to_boolean(F.col("rec.firstInChain")).alias("firstInChain"),
        _long("timeTakenInMilliSecs").alias("timeTakenInMilliSecs"))


def ingest_violations(payloads: DataFrame) -> DataFrame:
    """Violations with timestamps beside their epoch-ms columns; no severity filter."""
    millis = list(VIOLATION_TIME_COLUMNS.values())
    fields = ("id", "name", "severity", "incidentStatus", *millis)
    recs = xml_records(payloads, "violations", _leaf_schema(fields))
    out = recs.select("request_id", "app_id", _long("id").alias("violation_id"),
                      xml_text(F.col("rec.name")).alias("name"), xml_text(F.col("rec.severity")).alias("severity"),
                      xml_text(F.col("rec.incidentStatus")).alias("incidentStatus"),
                      *[_long(c).alias(c) for c in millis])
    return out.withColumns({t: epoch_ms_to_timestamp(F.col(s)) for t, s in VIOLATION_TIME_COLUMNS.items()})


_ENTITY_LEAVES = ("entityType", "type", "name", "entityName", "entityId", "id")
_ENTITY_XML = "struct<" + ", ".join(f"`{n}`: string" for n in _ENTITY_LEAVES) + ">"


def _typed_entity(e: Column) -> Column:
    return F.struct(*[(e[n].try_cast("bigint") if n in ("entityId", "id") else e[n]).alias(n)
                      for n in _ENTITY_LEAVES])


def _present(e: Column) -> Column:
    return F.greatest(*[e[n].isNotNull() for n in _ENTITY_LEAVES])


def ingest_events(payloads: DataFrame) -> DataFrame:
    """Events with their affected entities (every ``entity-definition`` under
    ``affectedEntities``, in document order) and triggering entity as text."""
    schema = (f"`id` string, `eventTime` string, `type` string, `severity` string, `summary` string, "
              f"`affectedEntities` struct<`entity-definition`: array<{_ENTITY_XML}>>, "
              f"`triggeredEntity` struct<" + ", ".join(f"`{n}`: string" for n in _ENTITY_LEAVES)
              + f", `entity-definition`: array<{_ENTITY_XML}>>")
    recs = xml_records(payloads, "events", schema)
    affected = F.transform(F.col("rec.affectedEntities.`entity-definition`"), _typed_entity)
    trig = F.col("rec.triggeredEntity")
    trig_direct = F.when(_present(trig), entity_text(_typed_entity(trig))).otherwise(F.lit(""))
    trig_nested = F.transform(trig["entity-definition"], _typed_entity)
    triggered = F.when(F.size(trig_nested) > 0, entity_list_text(trig_nested)).otherwise(trig_direct)
    return recs.select(
        "request_id", "app_id", _long("id").alias("event_id"),
        epoch_ms_to_timestamp(_long("eventTime")).alias("eventTime"),
        xml_text(F.col("rec.type")).alias("type"), xml_text(F.col("rec.severity")).alias("severity"),
        xml_text(F.col("rec.summary")).alias("summary"),
        entity_list_text(affected).alias("affectedEntities"),
        F.coalesce(triggered, F.lit("")).alias("triggeredEntity"))
