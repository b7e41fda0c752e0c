"""Node inventory: nodes joined to their servers, with hardware properties.

Server ``properties`` and ``memory`` are maps of text. Disk properties are
gathered into one JSON column; the other keys can be spread into one column
each; memory sizes are taken from ``sizeMb`` when a value is a JSON object.
Finally report labels replace internal column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmlake.functions.text import snake_label
from apmlake.operators.joins import attach_servers

DISK_PREFIX = "Disk|"
# Property keys of the hardware report, in the order the inventory shows them.
HARDWARE_PROPERTY_KEYS = (
    "OS|Kernel|Name", "OS|Kernel|Release", "OS|Architecture", "Bios|Version",
    "Processor|Logical Core Count", "Processor|Physical Core Count",
    "Total|CPU|Logical Processor Count", "vCPU",
)
# The prefix of the machine agent's own property keys.
DEFAULT_VENDOR_PREFIX = "Vendor"
MEMORY_KEYS = ("Physical", "Swap")


def node_report_renames(vendor: str = DEFAULT_VENDOR_PREFIX) -> dict[str, str]:
    """Internal names to report labels of the node inventory."""
    return {
        "agentType": "Node - Agent Type",
        "appAgentVersion": "App Agent Version",
        "app_name": "Application Name",
        f"{vendor}|Agent|Agent version": "Machine Agent Version",
        f"{vendor}|Agent|Build Number": "Machine Agent Build #",
        f"{vendor}|Agent|Install Directory": "Machine Agent Path",
        f"{vendor}|Machine Type": "Machine Agent Type",
        "Bios|Version": "BIOS Version",
        "node_name": "Node Name",
        "OS|Architecture": "OS Arch",
        "OS|Kernel|Release": "OS Version",
        "OS|Kernel|Name": "OS Name",
        "Physical": "RAM MB",
        "Swap": "SWAP MB",
        "Processor|Logical Core Count": "CPU Logical Cores",
        "Processor|Physical Core Count": "CPU Physical Cores",
        "tierName": "Tier Name",
        "Total|CPU|Logical Processor Count": "CPU Total Logical Cores",
        "type_servers": "Server Type",
        "type": "Tier Type",
        "volumes": "Volumes",
        "vCPU": "CPU vCPU",
    }


def node_report_drops(vendor: str = DEFAULT_VENDOR_PREFIX) -> tuple[str, ...]:
    """Internal columns the node inventory leaves out."""
    return ("agentConfig", f"{vendor}|Agent|JVM Info", f"{vendor}|Agent|Agent Pid",
            f"{vendor}|Agent|Machine Info", "controllerConfig", "ipAddresses",
            "machineAgentVersion", "nodeUniqueLocalId")


def disk_json(properties: F.Column) -> F.Column:
    """Disk entries of a property map as a JSON object with sorted keys; null
    when there are none."""
    disks = F.map_filter(properties, lambda k, v: k.startswith(DISK_PREFIX))
    ordered = F.map_from_entries(F.array_sort(F.map_entries(disks)))
    return F.when(F.size(disks) > 0, F.to_json(ordered))


def group_disk_properties(servers: DataFrame, column: str = "properties") -> DataFrame:
    """Add ``Disk``: the JSON text of the ``Disk|...`` properties."""
    return servers.withColumn("Disk", disk_json(F.col(column)))


def widen_properties(df: DataFrame, keys=HARDWARE_PROPERTY_KEYS, column: str = "properties",
                     label_names: bool = False) -> DataFrame:
    """One text column per given property key (exact, case-sensitive match).

    Columns are named as the key in snake case, or as the key itself with
    ``label_names``. Disk keys are never spread; they belong to ``Disk``.
    """
    props = F.col(column)
    spread = {}
    for key in keys:
        if key.startswith(DISK_PREFIX):
            continue
        spread[key if label_names else snake_label(key)] = props.getItem(key)
    return df.withColumns(spread)


def size_mb(value: F.Column) -> F.Column:
    """``sizeMb`` of a JSON object value; any other value passes through."""
    return F.coalesce(F.get_json_object(value, "$.sizeMb"), value)


def memory_sizes(servers: DataFrame, column: str = "memory") -> DataFrame:
    """``ram_mb`` and ``swap_mb`` from the memory map's Physical and Swap entries."""
    mem = F.col(column)
    return servers.withColumns({
        "ram_mb": size_mb(mem.getItem("Physical")),
        "swap_mb": size_mb(mem.getItem("Swap")),
    })


MAX_SPREAD_KEYS = 2000


def discover_property_keys(df: DataFrame, columns) -> dict[str, list[str]]:
    """The distinct keys of each map column, found by one distributed aggregate.

    Only the key sets come back to the Spark driver: they are a schema (a few
    hundred property names at most), not data, and widening needs them because
    a column list must be known when the plan is built. Disk keys are left
    out, as they never become columns. One key more than ``MAX_SPREAD_KEYS`` is
    returned when there are more than that.
    """
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return {}
    tagged = F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.map_keys(F.col(c)).alias("keys"))
                                 for c in columns]))
    keys = (df.select(tagged.alias("t")).select("t.col", F.explode("t.keys").alias("key"))
            .where(~F.col("key").startswith(DISK_PREFIX)).distinct())
    first = Window.partitionBy("col").orderBy("key")
    pairs = (keys.withColumn("n", F.row_number().over(first)).where(F.col("n") <= MAX_SPREAD_KEYS + 1)
             .orderBy("col", "key").collect())
    found: dict[str, list[str]] = {c: [] for c in columns}
    for row in pairs:
        found[row["col"]].append(row["key"])
    return found


def widen_all(df: DataFrame, columns=("properties", "memory"),
              keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Spread every key of each map column into its own column and drop the source.

    A key whose name clashes with an existing column (case-insensitively) gets
    the source column name as prefix. Disk keys are gathered into ``Disk`` first.
    ``keys`` may name the keys per column to skip discovery. Of more than
    ``MAX_SPREAD_KEYS`` found keys, the first get columns and all others stay
    together as JSON text in ``{column}|other``.
    """
    out = df
    if "properties" in out.columns:
        out = out.withColumn("Disk", disk_json(F.col("properties")))
    missing = [c for c in columns if c in out.columns and (keys or {}).get(c) is None]
    discovered = discover_property_keys(out, missing) if missing else {}
    for column in columns:
        if column not in out.columns:
            continue
        found = (keys or {}).get(column)
        if found is None:
            found = discovered.get(column, [])
        taken = {c.lower() for c in out.columns if c != column}
        spread = {}
        if keys is None and len(found) > MAX_SPREAD_KEYS:
            found = found[:MAX_SPREAD_KEYS]
            rest = F.map_filter(column, lambda key, _: (key > found[-1]) & ~key.startswith(DISK_PREFIX))
            spread[f"{column}|other"] = F.when(F.size(rest) > 0, F.to_json(rest))
        for key in found:
            if key.startswith(DISK_PREFIX):
                continue
            name = key if key.lower() not in taken and key.lower() not in {s.lower() for s in spread} \
                else f"{column}|{key}"
            spread[name] = F.col(column).getItem(key)
        out = out.withColumns(spread).drop(column)
    return out


def curate_nodes(joined: DataFrame, vendor: str = DEFAULT_VENDOR_PREFIX) -> DataFrame:
    """Report labels for the node inventory, and internal columns dropped, where present."""
    present = set(joined.columns)
    renames = {k: v for k, v in node_report_renames(vendor).items() if k in present}
    out = joined.withColumnsRenamed(renames)
    return out.drop(*[c for c in node_report_drops(vendor) if c in set(out.columns)])


def node_inventory(nodes: DataFrame, servers: DataFrame | None,
                   vendor: str = DEFAULT_VENDOR_PREFIX, widen: bool = True,
                   keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Nodes joined to servers by cleaned machine name, properties spread,
    memory sizes taken from JSON, labels applied. With no servers, nodes are
    reported unjoined."""
    from apmlake.operators.joins import rename_entity, with_clean_machine_name

    if servers is None:
        return curate_nodes(with_clean_machine_name(rename_entity(nodes, "node")), vendor)
    joined = attach_servers(nodes, servers)
    if widen:
        if "cpus" in joined.columns and dict(joined.dtypes)["cpus"] == "string":
            # Only a JSON object spreads; a list or other text adds nothing.
            joined = joined.withColumn("cpus", F.from_json(F.col("cpus"), "map<string,string>"))
        joined = widen_all(joined, columns=("properties", "memory", "cpus"), keys=keys)
        for key in MEMORY_KEYS:
            if key in joined.columns:
                joined = joined.withColumn(key, size_mb(F.col(f"`{key}`")))
    return curate_nodes(joined, vendor)
