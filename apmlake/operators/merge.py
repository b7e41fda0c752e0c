"""Upserting extracts into a stored, versioned table.

A stored table is a Parquet dataset partitioned by ``version``. Merging an
extract writes the next version: stored rows whose key the extract does not
carry, plus the extract's rows. Versions are never overwritten, so a failed
merge leaves the previous version intact and a rerun of the same extract
produces the same rows.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest version stored under ``root``, or None when nothing is stored."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # Versions are read from folder names, so a version without rows counts too.
    return max((int(v) for file in files for v in re.findall(rf"/{VERSION}=(\d+)/", file)), default=None)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{VERSION}={int(version)}")


def create_table(spark: SparkSession, root: str, schema) -> DataFrame:
    """Start an empty stored table (version 0)."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{VERSION}=0")
    return read_version(spark, root, 0)


def merge_extract(spark: SparkSession, root: str, extract: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``extract`` (one row per key) into the stored table at ``root``.

    The anti-join shuffles only the stored rows and the extract's keys; rows of
    untouched keys are carried over unchanged.
    """
    current = latest_version(spark, root)
    if current is None:
        current = 0
        stored = create_table(spark, root, extract.schema)
    else:
        stored = read_version(spark, root, current)
    incoming = extract.dropDuplicates(keys)
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    merged = kept.unionByName(incoming.select(*stored.columns))
    nxt = current + 1
    merged.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{VERSION}={nxt}")
    return read_version(spark, root, nxt)
