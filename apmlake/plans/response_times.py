"""Response-time percentiles that grow with each extract.

Each extract leaves a quantile sketch per transaction and day, and the ids it counted.
Sketches merge, so a report reads them alone, and a day that is spread over several
extracts comes out like one that came at once. A later extract reads the stored ids of
its days to skip requests that were counted before, but never their times again. An
extract counts from the moment its last step has listed it; one that was cut short is
ignored and can simply be added again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.functions.epochs import epoch_ms_to_utc_date
from apmlake.sources.tables import read_if_there

# Size of the sketches: ranks are then within about half a percent of the true ones.
SKETCH_SIZE = 800
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def stored_extracts(spark: SparkSession, store: str) -> list[str]:
    """Folders of the extracts that were added completely."""
    added = read_if_there(lambda: spark.read.schema("path string").json(f"{store}/added"))
    return [] if added is None else sorted(r["path"] for r in added.collect())


def add_extract(snapshots: DataFrame, store: str) -> None:
    """Count the requests of ``snapshots`` that no extract in ``store`` has counted yet."""
    spark = snapshots.sparkSession
    requests = snapshots.filter(F.col("firstInChain") & F.col("timeTakenInMilliSecs").isNotNull()).select(
        "id", "businessTransactionId", epoch_ms_to_utc_date(F.col("serverStartTime")).alias("day"), "timeTakenInMilliSecs").dropDuplicates(["id"])
    earlier = [f"{path}/requests" for path in stored_extracts(spark, store)]
    if earlier:
        requests = requests.join(spark.read.parquet(*earlier).select("day", "id"), ["day", "id"], "left_anti")
    path = f"{store}/extract-{uuid.uuid4().hex[:12]}"
    requests.write.parquet(f"{path}/requests")
    counted = spark.read.schema(requests.schema).parquet(f"{path}/requests")
    counted.groupBy("businessTransactionId", "day").agg(
        F.count("*").alias("requests"), F.kll_sketch_agg_bigint("timeTakenInMilliSecs", SKETCH_SIZE).alias("times")).write.parquet(f"{path}/sketches")
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").json(f"{store}/added")


def response_time_percentiles(spark: SparkSession, store: str) -> DataFrame:
    """Requests and estimated percentiles of each transaction and UTC day over all stored extracts.

    An estimate is a time that occurred. Transactions need not be listed.
    """
    sketches = [f"{path}/sketches" for path in stored_extracts(spark, store)]
    merged = spark.read.parquet(*sketches).groupBy("businessTransactionId", "day").agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("times", SKETCH_SIZE).alias("times"))
    return merged.select("businessTransactionId", "day", "requests", *[
        F.kll_sketch_get_quantile_bigint("times", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])
