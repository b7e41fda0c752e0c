"""Outages, traces, deployments, peaks, names and percentiles on small hand-built tables with a hot key."""

from __future__ import annotations

import random
from collections import defaultdict

from apmlake.operators.names_at_time import name_versions
from apmlake.operators.outages import agent_outages
from apmlake.operators.requests_traced import deployment_impact, request_traces
from apmlake.operators.sweeps import open_violation_peaks
from apmlake.plans.response_times import add_extract, response_time_percentiles

MINUTE, DAY = 60_000, 86_400_000
SEGMENTS = ("id bigint, requestGUID string, app_id bigint, businessTransactionId bigint, applicationComponentId bigint, serverStartTime bigint, "
            "timeTakenInMilliSecs bigint, firstInChain boolean, userExperience string, url string")


def test_outages_across_days_of_one_long_series(spark):
    draw = random.Random(3)
    times = sorted({draw.randrange(1, 6 * DAY) for _ in range(300)})
    rows = [("a", "p", "Availability", t) for t in times + times[:50]] + [("b", "p", "Availability", 5 * MINUTE)]
    rows += [("c", "p", "METRIC DATA NOT FOUND", None), ("d", "p", "Availability", 0), ("e", "p", "Availability", 7 * DAY)]
    points = spark.createDataFrame(rows, "metric_app string, metric_path string, metricName string, startTimeInMillis bigint")
    found = agent_outages(points, 6 * DAY, gap=20).selectExpr("metric_app", "unix_millis(silent_from)", "unix_millis(silent_until)", "silent_minutes")
    want = [("a", a, b, ((b or 6 * DAY) - a) // MINUTE) for a, b in zip(times, [*times[1:], None]) if (b or 6 * DAY) - a > 20 * MINUTE]
    want.append(("b", 5 * MINUTE, None, 6 * DAY // MINUTE - 5))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def made_segments(n=1500):
    """Made-up request segments, most of them in application 1; copies and missing values among them."""
    draw = random.Random(4)
    rows = [(i, f"r{draw.randrange(n // 4)}", 1 if draw.random() < 0.8 else 2, draw.randrange(3), draw.randrange(4), draw.randrange(DAY, DAY + 300 * MINUTE),
             draw.choice([None, 5, 70, 900]), draw.random() < 0.6, draw.choice(["ERROR", "NORMAL", None]), f"/u{i}") for i in range(n)]
    return rows, rows + rows[:200]


def test_deployments_close_together_count_requests_in_full(spark):
    segments, stored = made_segments()
    deployed = [(1, k, DAY + m * MINUTE, "APPLICATION_DEPLOYMENT", 1) for k, m in enumerate((60, 61, 61, 150, 290, 299))]
    deployed += [(3, 9, DAY, "APPLICATION_DEPLOYMENT", 1), (1, 50, DAY, "CUSTOM", 1), (2, 60, DAY + 5, "APPLICATION_DEPLOYMENT", 1), (2, 60, DAY + 99, "APPLICATION_DEPLOYMENT", 2)]
    events = spark.createDataFrame(deployed, "app_id bigint, id bigint, eventTime bigint, type string, fetched_at bigint")
    found = {(r["app_id"], r["event_id"]): tuple(r)[2:] for r in deployment_impact(events, spark.createDataFrame(stored, SEGMENTS), minutes=45).collect()}
    want = {}
    for app, event, at, kind, fetched in deployed:
        if kind == "CUSTOM" or fetched == 2:
            continue
        sides = [[s for s in segments if s[7] and s[2] == app and a <= s[5] < b] for a, b in ((at - 45 * MINUTE, at), (at, at + 45 * MINUTE))]
        times = [[s[6] for s in side if s[6] is not None] for side in sides]
        want[app, event] = (at, *map(len, sides), *[sum(s[8] == "ERROR" for s in side) for side in sides], *[sum(t) / len(t) if t else None for t in times])
    assert found == want


def test_traces_of_one_request_with_most_segments(spark):
    segments, stored = made_segments(200)
    hot = [(i, "hot", 1, 1, i % 5, DAY + i % 7, 3, i == 700, "ERROR" if i == 801 else None, "/hot") for i in range(500, 1500)]
    tiers = spark.createDataFrame([(0, "web"), (1, "db"), (2, "db"), (3, "x")], "id bigint, name string")
    names, requests = {0: "web", 1: "db", 2: "db", 3: "x"}, defaultdict(list)
    for s in segments + hot:
        requests[s[1]].append(s)
    found = {r["requestGUID"]: r for r in request_traces(spark.createDataFrame(stored + hot * 3, SEGMENTS), tiers).collect()}
    assert set(found) == set(requests)
    for guid, parts in requests.items():
        parts.sort(key=lambda s: (s[5], s[0]))
        entry, broken = next((s for s in parts if s[7]), None), [s for s in parts if s[8] == "ERROR"]
        path = [names.get(s[4], "?") for s in parts]
        assert tuple(found[guid])[1:] == (
            *((entry[2], entry[3], entry[9]) if entry else (None,) * 3), parts[0][5], entry[6] if entry else None, len(parts), path,
            len(broken), names.get(broken[0][4], "?") if broken else None)


def test_peaks_of_an_application_with_most_violations(spark):
    rows = [(1, i, i * MINUTE + 1, (i + 30) * MINUTE, "RESOLVED") for i in range(5000)] + [(2, 1, 5, 0, "OPEN"), (2, 2, 5, 0, "CANCELLED"), (3, 1, 9, 9, "RESOLVED")]
    violations = spark.createDataFrame(rows * 2, "app_id bigint, id bigint, startTimeInMillis bigint, endTimeInMillis bigint, incidentStatus string")
    found = sorted(map(tuple, open_violation_peaks(violations, 10 * DAY).collect()))
    assert found == [(1, 5000, 30, 29 * MINUTE + 1, 5029 * MINUTE - 1), (2, 1, 1, 5, 10 * DAY - 5)]


def test_versions_end_where_a_listing_drops_an_id(spark):
    history = [(10, 1, "a"), (20, 1, "a"), (30, 1, "b"), (10, 2, "x"), (30, 2, "x"), (20, 3, None), (30, 3, None)]
    found = {r["id"]: sorted((v["from_ms"], v["until_ms"], v["name"]) for v in r["versions"])
             for r in name_versions(spark.createDataFrame(history, "listed_ms bigint, id bigint, name string")).collect()}
    low, high = -2**63, 2**63 - 1
    assert found == {1: [(low, 30, "a"), (30, high, "b")], 2: [(low, 20, "x"), (30, high, "x")], 3: [(20, high, None)]}


def test_percentiles_over_several_extracts(spark, scratch):
    draw = random.Random(9)
    rows = [(i, "g", 1, 1 if i % 10 else i % 70, 1, DAY * (1 + i % 2), int(draw.paretovariate(1) * 50), True, None, None) for i in range(20_000)]
    parts = [rows[i::3] for i in (2, 0, 1)]
    for part in (parts[0], parts[1] + parts[0][:900], parts[2] + parts[2]):
        add_extract(spark.createDataFrame(part, SEGMENTS), scratch)
    groups = defaultdict(list)
    for r in rows:
        groups[r[3], r[5]].append(r[6])
    found = response_time_percentiles(spark, scratch).collect()
    assert len(found) == len(groups)
    for r in found:
        times = groups[r["businessTransactionId"], (r["day"].toordinal() - 719163) * DAY]
        assert r["requests"] == len(times) and r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"]
        for name, p in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert r[name] in times and sum(t <= r[name] for t in times) >= (p - 0.02) * len(times) and sum(t < r[name] for t in times) <= (p + 0.02) * len(times)
