"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, root) and works on all documents the stage before it
kept; ``root`` holds the tables of labels and benchmark items. All stages but the last
return the documents' own columns. The last returns where each piece of a document
stands in the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apmlake.llm.common import read_table, stored
from apmlake.llm.contamination import drop_contaminated
from apmlake.llm.near_duplicates import keep_one_of_each_group
from apmlake.llm.packing import pack_documents
from apmlake.llm.repeated_lines import without_repeated_lines
from apmlake.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of the labelled ones calls toxic."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep lines that many sites share only at their first place."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over three words differ in at most two bits."""
    return keep_one_of_each_group(docs, shingle_words=3, distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, writing and rereading each result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
