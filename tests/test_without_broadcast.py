"""Join-heavy jobs give the same rows when no side may be broadcast, as on
tables too large for the broadcast threshold."""

from __future__ import annotations

import contextlib
import io

import pytest

from apmlake.plans.oracle import ORACLE_SQL
from tests.test_oracle import duck, job, norm

JOIN_HEAVY = ["license_usage_report", "join_node_servers", "join_snapshot_tiers", "join_snapshot_nodes",
              "tier_availability_report", "node_availability_report", "server_availability_report",
              "offline_agents", "orphan_snapshot_refs", "cap_snapshots", "tag_application",
              "agent_metric_keys", "violation_report"]


@pytest.fixture(scope="module")
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", JOIN_HEAVY)
def test_same_rows_with_sort_merge_joins(spark, data_dir, no_broadcast, name):
    root = str(data_dir / "odd")
    result = job(name)(spark, root)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        result.explain()
    if name.startswith("join_snapshot") or name in ("join_node_servers", "orphan_snapshot_refs"):
        assert "SortMergeJoin" in out.getvalue()
    got = sorted((norm(tuple(r)) for r in result.collect()), key=repr)
    want = sorted((norm(tuple(r)) for r in duck(root).execute(ORACLE_SQL[name]).fetchall()), key=repr)
    assert got == want
