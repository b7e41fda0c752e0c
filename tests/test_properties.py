"""Properties: encodings agree with plain Python on generated text, and results
do not depend on partitioning or row order."""

from __future__ import annotations

import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apmlake.functions.text import clean_machine_name, percent_encode
from apmlake.operators import licenses as lic
from apmlake.operators import snapshots as snap
from apmlake.operators.joins import node_server_rows
from apmlake.sources.tables import read_table

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_percent_encode_matches_urllib(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(percent_encode(F.col("v"))).collect()]
    assert got == [urllib.parse.quote(v, safe="/") for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(TEXT, TEXT.map(lambda s: s + "-java-MA"), st.none()), min_size=1, max_size=40))
def test_clean_machine_name_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(clean_machine_name(F.col("v"))).collect()]
    assert got == [None if v is None else re.sub(r"-java-MA\Z", "", v) for v in values]


def test_license_report_ignores_partitioning(spark, data_dir):
    root = str(data_dir / "odd")
    nodes, servers = read_table(spark, root, "nodes"), read_table(spark, root, "servers")
    base = sorted(lic.license_usage(node_server_rows(nodes, servers)).collect())
    for parts in (1, 7, 23):
        shuffled = nodes.repartition(parts).orderBy(F.rand(parts))
        again = lic.license_usage(node_server_rows(shuffled, servers.repartition(parts)))
        assert sorted(again.collect()) == base


def test_left_joins_on_unique_keys_keep_rows(spark, data_dir):
    root = str(data_dir / "sf0.01")
    s = read_table(spark, root, "snapshots")
    n = s.count()
    assert snap.join_snapshot_tiers(s, read_table(spark, root, "tiers")).count() == n
    assert snap.join_snapshot_nodes(s, read_table(spark, root, "nodes")).count() == n
    assert snap.join_snapshot_transactions(s, read_table(spark, root, "business_transactions")).count() == n
