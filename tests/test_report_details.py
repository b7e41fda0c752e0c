"""Details that readers of the reports rely on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from apmlake.functions.epochs import format_epoch_ms, format_timestamp
from apmlake.operators import inventory
from apmlake.operators.merge import latest_version, merge_extract
from apmlake.plans import jobs


def test_utc_text_in_a_zone_with_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            format_epoch_ms(F.lit(1762065000999), "yyyy-MM-dd HH:mm:ss").alias("a"),
            format_timestamp(F.timestamp_millis(F.lit(1762065000000)), "HH:mm").alias("b"),
            format_epoch_ms(F.lit(-1), "yyyy-MM-dd HH:mm:ss").alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-11-02 06:30:00", "06:30", "1969-12-31 23:59:59")


def test_empty_extract_merges_twice(spark, scratch):
    empty = spark.createDataFrame([], "id long, name string")
    assert latest_version(spark, f"{scratch}/t") is None
    for version in (1, 2):
        assert merge_extract(spark, f"{scratch}/t", empty, ["id"]).count() == 0
        assert latest_version(spark, f"{scratch}/t") == version
    full = spark.createDataFrame([(1, "a")], "id long, name string")
    assert merge_extract(spark, f"{scratch}/t", full, ["id"]).count() == 1


def test_many_property_keys_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(inventory, "MAX_SPREAD_KEYS", 3)
    rows = [(i, {f"k{i}": str(i), f"Disk|d{i}": "x"}) for i in range(6)]
    wide = inventory.widen_all(spark.createDataFrame(rows, "id long, properties map<string,string>"), ["properties"])
    assert [c for c in wide.columns if c.startswith("k")] == ["k0", "k1", "k2"]
    assert [r["properties|other"] for r in wide.orderBy("id").collect()] == [None] * 3 + ['{"k3":"3"}', '{"k4":"4"}', '{"k5":"5"}']


@pytest.mark.parametrize("ids", [["ALL", 1], None])
def test_report_names_applications_and_all_selects_all(spark, data_dir, ids):
    report = jobs.build_report(spark, str(data_dir / "sf0.001"), app_ids=ids)
    names = {str(x.id): x.name for x in report["applications"].collect()}
    tiers = report["tiers"].collect()
    assert len(tiers) == spark.read.parquet(str(data_dir / "sf0.001/tiers.parquet")).count()
    for table in ("tiers", "backends", "health_rules"):
        assert all(x.app_name == names[str(x.app_id)] for x in report[table].collect())
    assert report["information"].where("setting = 'RUN_DATE'").first().value == "2026-03-15 00:00:00"
