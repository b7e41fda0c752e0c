"""Names as they were: snapshots joined to the listings that were valid when they were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Name column of the result, the table it comes from, and the snapshots' reference to it.
NAMED = (("app_name", "applications", "applicationId"), ("tier_name", "tiers", "applicationComponentId"),
         ("node_name", "nodes", "applicationComponentNodeId"), ("bt_name", "business_transactions", "businessTransactionId"))


def name_versions(history: DataFrame) -> DataFrame:
    """(id, versions): the successive names of each id with the time from which and until which they held.

    ``history`` has one row (listed_ms, id, name) per listing and listed id. Listings that
    repeat a name make one version. The first listing also speaks for all time before it.
    An id that a listing no longer has ends there, so its later snapshots have no name.
    """
    order = Window.orderBy("listed_ms")  # one row per listing
    listings = history.select("listed_ms").distinct().select(
        "listed_ms", F.row_number().over(order).alias("number"), F.lead("listed_ms").over(order).alias("until_ms"))
    own = Window.partitionBy("id").orderBy("number")
    numbered = history.select("listed_ms", "id", "name").join(listings, "listed_ms")
    same = F.lag("name").over(own).eqNullSafe(F.col("name")) & (F.lag("number").over(own) == F.col("number") - 1)
    marked = numbered.withColumn("begins", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    versions = marked.withColumn("version", F.sum("begins").over(own)).groupBy("id", "version").agg(
        F.min(F.when(F.col("number") > 1, F.col("listed_ms")).otherwise(F.lit(-2**63))).alias("from_ms"),
        F.max(F.coalesce("until_ms", F.lit(2**63 - 1))).alias("until_ms"), F.first("name").alias("name"))
    return versions.groupBy("id").agg(F.collect_list(F.struct("from_ms", "until_ms", "name")).alias("versions"))


def snapshot_names_at_time(snapshots: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Every snapshot row with the names of its application, tier, node and transaction at its start.

    Each history is joined by id alone, as one row per id; the version is picked within
    the row, so no snapshot meets more than one row of a history. Unlisted ids give null.
    """
    named = snapshots.select("id", "serverStartTime", *[reference for _, _, reference in NAMED])
    for column, table, reference in NAMED:
        versions = name_versions(histories[table]).withColumnRenamed("id", reference)
        held = F.filter("versions", lambda v: (v["from_ms"] <= F.col("serverStartTime")) & (F.col("serverStartTime") < v["until_ms"]))
        named = named.join(versions, reference, "left").withColumn(column, F.get(held, F.lit(0))["name"]).drop("versions")
    return named.select("id", "serverStartTime", *[column for column, _, _ in NAMED])
