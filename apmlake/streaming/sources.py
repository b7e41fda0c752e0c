"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apmlake.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream, with the schema of its current files.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of parts is streamed from that folder.
    """
    path = table_path(root, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single = bool(files) and all(f.rstrip("/").endswith(f"/{name}.parquet") for f in files)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
