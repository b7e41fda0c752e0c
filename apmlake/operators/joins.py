"""Left equi-joins with report-style name suffixes.

The report keeps both key columns of every join. When a right-hand column has
the same name as a left-hand one, the right-hand column gets a suffix (Spark
joins have no suffixes, so clashing names are renamed before the join). Every
left row survives; duplicate right keys multiply rows; null keys never match.

Join strategy is left to the planner: with adaptive execution on, a small
right side is broadcast from its measured size, otherwise both sides are
shuffled on the key and skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.functions.text import clean_machine_name

MACHINE_NAME_CLEANED = "machineName-cleaned"


def suffix_clashes(left: DataFrame, right: DataFrame, suffix: str) -> DataFrame:
    """Rename right-hand columns whose names clash with left-hand ones.

    Spark resolves names case-insensitively by default, so clashes are found
    the same way.
    """
    taken = {c.lower() for c in left.columns}
    renames = {c: f"{c}{suffix}" for c in right.columns if c.lower() in taken}
    return right.withColumnsRenamed(renames) if renames else right


def left_join_suffixed(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       suffix: str) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` keeping both keys."""
    right = suffix_clashes(left, right, suffix)
    renamed_key = f"{right_key}{suffix}" if right_key.lower() in {c.lower() for c in left.columns} \
        else right_key
    return left.join(right, F.col(f"`{left_key}`") == right[f"`{renamed_key}`"], "left")


def rename_entity(df: DataFrame, prefix: str) -> DataFrame:
    """Listing columns ``id``/``name`` become ``{prefix}_id``/``{prefix}_name``."""
    return df.withColumnsRenamed({"id": f"{prefix}_id", "name": f"{prefix}_name"})


def with_clean_machine_name(nodes: DataFrame) -> DataFrame:
    """Add ``machineName-cleaned``: the machine name without one trailing ``-java-MA``."""
    return nodes.withColumn(MACHINE_NAME_CLEANED, clean_machine_name(F.col("machineName")))


def attach_servers(nodes: DataFrame, servers: DataFrame) -> DataFrame:
    """Join each node (listing columns renamed) to the servers whose ``name``
    equals its cleaned machine name, exactly. Clashing server columns get
    ``_servers``."""
    left = with_clean_machine_name(rename_entity(nodes, "node"))
    return left_join_suffixed(left, servers, MACHINE_NAME_CLEANED, "name", "_servers")


def node_server_rows(nodes: DataFrame, servers: DataFrame, *more: str) -> DataFrame:
    """The narrow node-to-server join that license counts need, with ``more`` columns of the nodes.

    Only the columns used downstream are read, so the scans prune the rest.
    """
    left = nodes.select(
        *more,
        F.col("id").alias("node_id"), F.col("name").alias("node_name"), "app_id", "agentType",
        "appAgentVersion", clean_machine_name(F.col("machineName")).alias("machineName_cleaned"),
    )
    right = servers.select(F.col("id").alias("server_id"), "name", "hostId",
                           F.col("type").alias("type_servers"))
    return left.join(right, left["machineName_cleaned"] == right["name"], "left")


def join_node_servers(nodes: DataFrame, servers: DataFrame) -> DataFrame:
    """Every node with its matching server(s); unmatched nodes once with nulls."""
    return node_server_rows(nodes, servers).select(
        "node_id", "node_name", "app_id", "agentType", "appAgentVersion", "machineName_cleaned",
        "server_id", "name", "hostId", "type_servers",
    )


def tag_application(df: DataFrame, applications: DataFrame, ids: list | None = None) -> DataFrame:
    """Limit an entity table to selected applications and label rows with
    ``app_name``. A row of an unlisted application is dropped; an application
    id listed twice gives two rows."""
    apps = applications.select(F.col("id").alias("_app_id"), F.col("name").alias("app_name"))
    if ids:
        apps = apps.filter(F.col("_app_id").isin([int(i) for i in ids]))
        df = df.filter(F.col("app_id").isin([int(i) for i in ids]))
    return df.join(apps, df["app_id"] == apps["_app_id"], "inner").drop("_app_id")


def with_application_name(df: DataFrame, applications: DataFrame, column: str = "app_name") -> DataFrame:
    """Every row of an entity table with the name of its application, null if that is not listed."""
    apps = applications.select(F.col("id").alias("_app_id"), F.col("name").alias(column))
    return df.join(apps, df["app_id"] == apps["_app_id"], "left").drop("_app_id")
