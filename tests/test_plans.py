"""Physical plans: filters reach the scan, scans read only needed columns,
and no job outside the fetch step and the parsing of responses evaluates Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from apmlake.plans import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lookback_filter_reaches_the_scan(spark, data_dir):
    text = plan(jobs.last_seen(spark, str(data_dir / "sf0.01")))
    assert "PushedFilters" in text and "startTimeInMillis" in text.split("PushedFilters")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(jobs.license_usage_report.__wrapped__(spark, str(data_dir / "sf0.01"))
                if hasattr(jobs.license_usage_report, "__wrapped__") else
                jobs.agent_node_counts(spark, str(data_dir / "sf0.01")))
    nodes_schema = [line for line in text.splitlines() if "ReadSchema" in line and "machineName" in line][0]
    assert "ipAddresses" not in nodes_schema and "nodeUniqueLocalId" not in nodes_schema


@pytest.mark.parametrize("name", ["license_usage_report", "snapshot_report", "tier_availability_report",
                                  "general_event_report", "offline_agents", "event_slice_plan",
                                  "saturated_slice_split", "violation_report", "event_volume_by_day"])
def test_no_python_evaluation(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.01"))
    text = plan(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert marker not in text
