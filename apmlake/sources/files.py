"""Listings stored as files rather than as response bodies in a table.

A very large listing (a long snapshot pull, say) is better kept as files: the
file readers split it across tasks, where a body held in one table cell is read
by one task. These readers return the same record shape as the payload scans:
XML row-tag elements at any depth, or JSON records (one per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apmlake.sources.payloads import CORRUPT, XML_ROW_TAGS


def read_xml_listing(spark: SparkSession, path: str, entity: str, schema: str | None = None) -> DataFrame:
    """Records of an XML listing; malformed records land in ``_corrupt_record``."""
    reader = (spark.read.option("rowTag", XML_ROW_TAGS[entity]).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).option("ignoreSurroundingSpaces", "false"))
    if schema:
        reader = reader.schema(f"{schema}, {CORRUPT} string")
    return reader.xml(path)


def read_json_listing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Records of a JSON-lines listing; malformed lines land in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema:
        reader = reader.schema(f"{schema}, {CORRUPT} string")
    return reader.json(path)
