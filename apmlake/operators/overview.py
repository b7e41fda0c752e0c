"""One line per application: how large it is and how it is doing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apmlake.operators.joins import node_server_rows


def application_overview(applications: DataFrame, tiers: DataFrame, nodes: DataFrame, servers: DataFrame,
                         bts: DataFrame, backends: DataFrame, health_rules: DataFrame, snapshots: DataFrame,
                         violations: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct tiers, nodes, servers, transactions, backends, enabled rules, requests,
    failed requests, open violations and events of every application.

    All entities go into one narrow list that is reduced to one row per entity before it
    is counted, so repeated rows change nothing and a busy application is spread over all
    tasks. A violation is open if no row of it says otherwise.
    """
    def entities(kind: str, df: DataFrame, flag: Column = F.lit(False), key: str = "id") -> DataFrame:
        return df.select("app_id", F.lit(kind).alias("kind"), F.col(key).alias("id"),
                         F.coalesce(flag, F.lit(False)).alias("flag"))

    everything = reduce(DataFrame.unionByName, [
        entities("tier", tiers), entities("node", nodes),
        entities("server", node_server_rows(nodes, servers), key="server_id"),
        entities("transaction", bts), entities("backend", backends),
        entities("rule", health_rules.filter("enabled")),
        entities("request", snapshots.filter("firstInChain"), F.col("userExperience") == "ERROR"),
        entities("violation", violations, ~F.col("incidentStatus").eqNullSafe("OPEN")),
        entities("event", events)])
    distinct = everything.filter(F.col("id").isNotNull()).groupBy("app_id", "kind", "id").agg(F.max("flag").alias("flag"))
    kind, flag = F.col("kind"), F.col("flag")
    counts = {
        "tiers": kind == "tier", "nodes": kind == "node", "servers": kind == "server",
        "business_transactions": kind == "transaction", "backends": kind == "backend",
        "enabled_rules": kind == "rule", "requests": kind == "request",
        "failed_requests": (kind == "request") & flag, "open_violations": (kind == "violation") & ~flag,
        "events": kind == "event"}
    per_app = distinct.groupBy("app_id").agg(*[F.count_if(which).alias(name) for name, which in counts.items()])
    apps = applications.select(F.col("id").alias("app_id"), F.col("name").alias("app_name"))
    return apps.join(per_app, "app_id", "left").fillna(0, list(counts))
