"""Remove lines that many sites share, such as menus, notices and copied passages.

A line's spread is the number of different sites it stands on. Sketches estimate
it for every line that may qualify; lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.llm.common import read_table, stored

MIN_SITES = 5
# Lines of more words than this don't repeat by chance: two sites are enough.
LONG_WORDS, LONG_MIN_SITES = 50, 2
# Lines of fewer words repeat by chance.
MIN_WORDS = 3
# Estimates this far from the threshold, as a share of it, are settled by exact counts.
NEAR = 0.2


def shared_lines(lines: DataFrame) -> DataFrame:
    """(line, sites) for the lines on at least ``min_sites`` different sites.

    ``lines`` has line (a hash), site and min_sites, which is the same wherever a line
    stands; a null site doesn't count as one.
    """
    least = F.col("min_sites")
    # Fewer rows than the threshold can't hold enough sites: most lines end here.
    often = stored(lines.where("site is not null").groupBy("line", "min_sites").count().where(F.col("count") >= least), "line-counts")
    rows = stored(lines.where("site is not null").join(often.select("line"), "line"), "frequent-lines")
    spread = stored(rows.groupBy("line", "min_sites").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites")), "line-spread")
    margin = 1 + NEAR * least
    near = spread.where(F.abs(F.col("sites") - least) <= margin).select("line")
    exact = rows.join(near, "line").groupBy("line", "min_sites").agg(F.count_distinct("site").alias("sites"))
    return spread.where(F.col("sites") > least + margin).unionAll(exact.where(F.col("sites") >= least)).select("line", "sites")


def remove_repeated_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                          min_words: int = MIN_WORDS) -> DataFrame:
    """(row, text, n_lines, n_removed): each row of ``docs`` as a struct, and its text without shared lines.

    A line of at least ``min_words`` words that stands on ``min_sites`` or more sites,
    or one of over 50 words that stands on two or more,
    stays only at its first place, by doc_id, a hash of the text and position; white
    space around it doesn't matter. All other lines, and the text of documents without
    shared lines, stay as they are. A null text stays null. Rows with equal doc_id (null
    included) and text count as one place. Other columns may have any name.
    """
    copy = F.xxhash64("text").alias("copy")
    parts = docs.select("doc_id", copy, F.col(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "text"))
    trimmed = F.trim(F.regexp_replace("text", r"\s+$", ""))
    n_words = F.size(F.split(trimmed, r"\s+"))
    least = F.when(n_words > LONG_WORDS, min(min_sites, LONG_MIN_SITES)).otherwise(min_sites)
    lines = stored(parts.where(n_words >= min_words)
                   .select("doc_id", "copy", "site", "place", F.xxhash64(trimmed).alias("line"), least.alias("min_sites")), "lines")
    shared = stored(shared_lines(lines), "shared-lines")
    found = stored(lines.join(shared, "line").select("line", F.struct("doc_id", "copy", "place").alias("at")), "shared-places")
    # Stored, so that the join below stands alone and a very common line can be split over tasks.
    first = stored(found.groupBy("line").agg(F.min("at").alias("first")), "first-places")
    extra = found.join(first, "line").where("at <> first").groupBy("at.doc_id", "at.copy").agg(F.collect_set("at.place").alias("extra"))
    extra = stored(extra, "extra-lines").select(F.col("doc_id").alias("extra_id"), F.col("copy").alias("extra_copy"), "extra")
    # A merge join at every size, so that the work grows in step with the texts.
    rows = docs.select("doc_id", copy, F.struct("*").alias("row")).join(
        extra.hint("merge"), F.col("doc_id").eqNullSafe(F.col("extra_id")) & (F.col("copy") == F.col("extra_copy")), "left")
    split = F.split("row.text", "\n")
    kept = F.filter(split, lambda _, i: ~F.array_contains("extra", i))
    return rows.select(
        "row", F.when(F.col("extra").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce(F.size("extra"), F.lit(0)).alias("n_removed"))


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sites share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return remove_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents, with all their columns, their texts without shared lines.

    Where a text changes and there is a column ``n_chars``, it gives the new length.
    """
    cleaned = remove_repeated_lines(docs)
    value = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))} \
        if "n_chars" in docs.columns else {"text": F.col("text")}
    return cleaned.select(*(value.get(x, F.col("row")[x]).alias(x) for x in docs.columns))
