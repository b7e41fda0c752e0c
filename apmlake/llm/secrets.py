"""Secret scan over all versions of all files, each content read once per rule.

A ledger table records which content (by its SHA-256) was scanned under which
version of which rule, and what was found. A run scans only what the ledger lacks
and joins its findings back to every path that holds the content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.llm.common import map_batches, read_table, stored
from apmlake.session import new_run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern and how long its match (or the named group ``value``) must be."""

    name: str
    version: int
    pattern: str
    least: int = 1


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


KEYWORDS = "|".join(map(_either_case, ["password", "passwd", "secret", "token", "api_?key"]))
BASE_RULES = (
    Rule("assign", 1, rf"(?:{KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?(?P<value>[A-Za-z0-9+/_.=-]+)", 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 16),
)
MORE_RULES = (
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<rule:string,first:long,last:long>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


def find_spans(text: str, rules: list[Rule]) -> list[dict]:
    """Matches of each rule, left to right without overlap; places count characters."""
    return [{"rule": rule.name, "first": match.start(), "last": match.end()}
            for rule in rules for match in re.finditer(rule.pattern, text)
            if len(match[match.re.groups and "value" or 0]) >= rule.least]


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, spans) for every row of ``versions``, which has path and text.

    ``ledger`` is the folder of the ledger table in shared storage; it is created on
    first use, and each run appends what it scanned. A rule with a new version is run
    again over all contents; findings of its older versions are ignored. A null text
    counts as empty, and rows with a null path are scanned like any other. Rows with the same text share one scan, whatever their paths. A
    path should name one version: of several texts under one path, each is scanned.
    """
    spark = versions.sparkSession
    content = F.coalesce("text", F.lit(""))
    blobs = stored(versions.select("path", F.sha2(content, 256).alias("blob")), "blobs")
    ids = {f"{rule.name}@{rule.version}": rule for rule in rules}
    wanted = F.array(*map(F.lit, ids))
    done = _read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    missing = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    unseen = blobs.groupBy("blob").agg(F.min("path").alias("path")).join(done, "blob", "left").select("path", "blob", missing.alias("rules"))
    unseen = stored(unseen.where(F.size("rules") > 0), "unseen-blobs")

    def scan(batches):
        for batch in batches:
            todo = batch.column("rules").to_pylist()
            spans = [find_spans(text.as_py(), [ids[x] for x in some]) for text, some in zip(batch.column("text"), todo)]
            yield pa.RecordBatch.from_arrays([
                batch.column("blob"), batch.column("rules"),
                pa.array(spans, pa.list_(pa.struct([("rule", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))),
            ], ["blob", "rules", "spans"])

    texts = versions.select("path", content.alias("text"), F.sha2(content, 256).alias("blob")).alias("own")
    same = (F.col("own.blob") == F.col("unseen.blob")) & F.col("own.path").eqNullSafe(F.col("unseen.path"))
    texts = texts.join(unseen.alias("unseen"), same).select("own.blob", "rules", "text")
    map_batches(texts, scan, LEDGER).write.mode("append").parquet(ledger)
    # Only findings of the wanted versions count; a content scanned twice has equal findings.
    found = _read_ledger(spark, ledger).where(F.arrays_overlap("rules", wanted))
    names = F.transform(F.array_intersect("rules", wanted), lambda x: F.substring_index(x, "@", 1))
    spans = F.filter("spans", lambda x: F.array_contains(names, x["rule"]))
    found = found.select("blob", spans.alias("spans")).where(F.size("spans") > 0)
    found = stored(found.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans")), "findings")
    return blobs.join(found, "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    versions = read_table(spark, root, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(versions, new_run_dir(spark, "secret-ledger"))
    base = [rule.name for rule in BASE_RULES]
    order = F.array(*(F.lit(rule.name) for rule in RULES))
    ranked = F.array_sort(F.transform("spans", lambda x: F.struct(
        x["first"].alias("first"), F.array_position(order, x["rule"]).alias("place"), x["last"].alias("last"), x["rule"].alias("rule"))))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["rule"], x["first"], x["last"])), ",")
    of = lambda name: F.size(F.filter("spans", lambda x: x["rule"] == name)).cast("long")
    return found.withColumn("ranked", ranked).select(
        F.col("path").alias("doc_id"), *(of(x).alias(f"n_{x}") for x in base),
        F.sha2(text(F.filter("ranked", lambda x: x["place"] <= len(base))), 256).alias("base_sha256"),
        text(F.col("ranked")).alias("spans"), "blob")
