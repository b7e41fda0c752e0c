"""Reading the stored extract tables.

Each table is one Parquet dataset ``{root}/{name}.parquet``. Reading is lazy, so
column pruning and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The controller listings this package works on.
EXTRACT_TABLES = (
    "applications", "tiers", "nodes", "servers", "business_transactions",
    "backends", "health_rules", "snapshots", "metric_points", "violations",
    "app_events", "payloads",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where nothing is stored yet; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
