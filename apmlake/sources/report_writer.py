"""Writing a report: one folder per non-empty table, plus a manifest.

Tables are written as Parquet (or CSV / JSON) under a report root; a table with
no rows is skipped, as the workbook skipped empty sheets. The manifest lists
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apmlake.operators.report import REPORT_TABLES
from apmlake.session import new_run_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and return the written table.

    Reading back cuts the lineage: later steps read the stored rows instead of
    recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
        return df.sparkSession.read.option("header", "true").schema(df.schema).csv(path)
    if fmt == "json":
        writer.json(path)
        return df.sparkSession.read.schema(df.schema).json(path)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write one report table into a fresh run folder (or under ``root``)."""
    spark = df.sparkSession
    base = root or new_run_dir(spark, "reports")
    return write_table(df, f"{base.rstrip('/')}/{name}")


def write_report(tables: dict[str, DataFrame], root: str, fmt: str = "parquet",
                 keep_empty: bool = False) -> DataFrame:
    """Write each non-empty table, or with ``keep_empty`` every table, under its
    storage name; returns the manifest (report label, table, path, records)."""
    spark: SparkSession | None = None
    rows = []
    labels = dict((name, label) for label, name in REPORT_TABLES)
    for name, df in tables.items():
        if df is None:
            continue
        spark = df.sparkSession
        if not keep_empty and df.isEmpty():
            continue
        path = f"{root.rstrip('/')}/{name}"
        written = write_table(df, path, fmt)
        rows.append((labels.get(name, name), name, path, written.count()))
    return spark.createDataFrame(rows, "report_table string, table_name string, path string, records bigint")
