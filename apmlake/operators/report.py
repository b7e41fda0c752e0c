"""Report preparation: application selection, unions, projections and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL = "ALL"
# Report tables in the order a report lists them, with their storage names.
REPORT_TABLES = (
    ("Info", "information"),
    ("License Usage", "license_usage"),
    ("Applications", "applications"),
    ("BTs", "business_transactions"),
    ("Tiers", "tiers"),
    ("Nodes", "nodes"),
    ("Backends", "backends"),
    ("Health Rules", "health_rules"),
    ("Snapshots", "snapshots"),
    ("Servers", "servers"),
    ("Health Rule Violations", "health_rule_violations"),
    ("General Events", "general_events"),
    ("Custom Events", "custom_events"),
)
WIDTH_CAP = 50
WIDTH_PADDING = 2


def select_applications(applications: DataFrame, ids=None, names=None) -> DataFrame:
    """Applications by id, or by exact name when ``names`` is given. An empty id
    list, or one containing ``ALL``, keeps everything."""
    if names:
        return applications.filter(F.col("name").isin(list(names)))
    ids = list(ids or [])
    if not ids or any(str(i) == ALL for i in ids):
        return applications
    return applications.filter(F.col("id").isin([int(i) for i in ids]))


def union_extracts(frames: dict[str, DataFrame], source_column: str = "source") -> DataFrame:
    """Append tables by column name; missing columns become null, nothing is
    de-duplicated. Each row records the table it came from."""
    out = None
    for name, df in frames.items():
        df = df.withColumn(source_column, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def report_projection(df: DataFrame) -> DataFrame:
    """Columns in code-point order of their names (capitals first); null text
    becomes empty text, other types keep their nulls."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    ordered = sorted(df.columns, key=lambda c: [ord(ch) for ch in c])
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in text
                      else F.col(f"`{c}`") for c in ordered])


def first_of_lists(df: DataFrame) -> DataFrame:
    """Lists become their first element as text, or '' when empty (coloured rows)."""
    return df.select([
        F.coalesce(F.get(F.col(f"`{f.name}`"), 0).cast("string"), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.ArrayType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        c = F.to_json(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def column_width_profile(df: DataFrame) -> DataFrame:
    """Per column: the longest value rendered as text (characters) and the
    report width ``min(50, max(longest, header)) + 2``. One aggregate pass
    computes every column's maximum; the result is unpivoted to rows."""
    fields = df.schema.fields
    maxima = df.agg(*[F.coalesce(F.max(F.char_length(_as_text(f))), F.lit(0)).cast("bigint").alias(f"c{i}")
                      for i, f in enumerate(fields)])
    stacked = maxima.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").alias("longest"))
        for i, f in enumerate(fields)])).alias("p")).select("p.*")
    width = F.least(F.lit(WIDTH_CAP), F.greatest(F.col("longest"), F.char_length("column"))) + WIDTH_PADDING
    return stacked.select("column", "longest", width.cast("bigint").alias("width"))


def table_label(name: str) -> str:
    """``business_transactions`` -> ``Business Transactions``."""
    return " ".join(part.capitalize() for part in name.split("_"))


def extraction_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Records and columns per non-empty table, with a readable table name."""
    parts = [df.agg(F.count(F.lit(1)).alias("records"))
             .select(F.lit(table_label(name)).alias("data_type"), "records",
                     F.lit(len(df.columns)).cast("bigint").alias("columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("records") > 0)


def info_manifest(spark: SparkSession, run_time: str, base_url: str, account: str,
                  api_client: str, app_ids=None, apm_minutes: int = 60,
                  machine_minutes: int = 60, apm_availability: bool = True,
                  machine_availability: bool = True, rollup: bool = False,
                  snapshots: bool = False, snapshot_minutes: int = 60) -> DataFrame:
    """The eleven settings of a report run, as text, in fixed order."""
    ids = [str(i) for i in (app_ids or [])]
    settings = [
        ("RUN_DATE", run_time),
        ("BASE_URL", base_url),
        ("ACCOUNT_NAME", account),
        ("API_CLIENT", api_client),
        ("Selected Apps", ", ".join(ids) if ids else ALL),
        ("or application id", ""),
        ("APM availability (mins)", str(apm_minutes if apm_availability else 0)),
        ("Machine availability (mins)", str(machine_minutes if machine_availability else 0)),
        ("metric_rollup", "true" if rollup else "false"),
        ("Retrieve snapshots", "true" if snapshots else "false"),
        ("Snapshot range (mins)", str(snapshot_minutes if snapshots else 0)),
    ]
    return spark.createDataFrame([(i + 1, k, v) for i, (k, v) in enumerate(settings)],
                                 "ord int, setting string, value string")


def report_name(account: str, run_date: str, app_name: str | None = None) -> str:
    """Report folder name: ``{account}_analysis_{MM-dd-yyyy}``, or
    ``{account}-{app}-analysis_{MM-dd-yyyy}`` for a single application (spaces
    in its name become underscores). ``run_date`` is ISO ``yyyy-MM-dd``."""
    year, month, day = run_date[:10].split("-")
    stamp = f"{month}-{day}-{year}"
    if app_name:
        return f"{account}-{app_name.replace(' ', '_')}-analysis_{stamp}"
    return f"{account}_analysis_{stamp}"
