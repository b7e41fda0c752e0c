"""Availability metric keys and request routes.

A metric series is addressed by ``(metric_app, metric_path)``. Agents report
under their application's name; servers under the infrastructure application.
Paths are compared decoded; they are encoded only for request routes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apmlake.functions.text import percent_encode

METRIC_ROOT = "Application Infrastructure Performance"
SERVER_METRIC_APP = "Server & Infrastructure Monitoring"
NOT_FOUND_METRIC = "METRIC DATA NOT FOUND"
MACHINE_AGENT = "MACHINE_AGENT"
PHYSICAL = "PHYSICAL"
APPLICATIONS_ROUTE = "/controller/rest/applications"


def agent_kind(agent_type: Column) -> Column:
    """``Machine`` for machine agents, ``App`` for everything else (null too)."""
    return F.when(agent_type.eqNullSafe(F.lit(MACHINE_AGENT)), F.lit("Machine")).otherwise(F.lit("App"))


def tier_metric_path(tier_name: Column, agent_type: Column) -> Column:
    return F.concat(F.lit(METRIC_ROOT + "|"), tier_name, F.lit("|Agent|"),
                    agent_kind(agent_type), F.lit("|Availability"))


def node_metric_path(tier_name: Column, node_name: Column, agent_type: Column) -> Column:
    return F.concat(F.lit(METRIC_ROOT + "|"), tier_name, F.lit("|Individual Nodes|"), node_name,
                    F.lit("|Agent|"), agent_kind(agent_type), F.lit("|Availability"))


def server_metric_path(hierarchy: Column, host_id: Column, server_type: Column) -> Column:
    """Physical servers report machine availability; all others CPU busy."""
    leaf = F.when(server_type.eqNullSafe(F.lit(PHYSICAL)), F.lit("Machine|Availability")) \
        .otherwise(F.lit("CPU|%Busy"))
    return F.concat(F.lit(METRIC_ROOT + "|Root\\|"), F.array_join(hierarchy, "\\|"),
                    F.lit("|Individual Nodes|"), host_id, F.lit("|Hardware Resources|"), leaf)


def metric_route(metric_app: Column, metric_path: Column, minutes: int) -> Column:
    """The metric-data request for one series, asking for raw (unrolled) points."""
    return F.concat(
        F.lit(APPLICATIONS_ROUTE + "/"), percent_encode(metric_app),
        F.lit("/metric-data?metric-path="), percent_encode(metric_path),
        F.lit(f"&time-range-type=BEFORE_NOW&duration-in-mins={int(minutes)}&rollup=false&output=json"),
    )
