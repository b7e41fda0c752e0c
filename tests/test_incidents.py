"""Incidents, service map and silence alarms on small hand-built tables, most rows under one key."""

from __future__ import annotations

import random
from collections import defaultdict

from apmlake.operators.incidents import incident_report
from apmlake.operators.requests_traced import service_map
from apmlake.operators.timelines import latest_so_far
from apmlake.streaming.jobs import run_to_end
from apmlake.streaming.silence import report_stream, silence_alarms

MINUTE, DAY = 60_000, 86_400_000


def test_latest_value_is_carried_over_empty_days(spark):
    rows = [(1, DAY, "a"), (1, DAY + 5, None), (1, 4 * DAY, None), (1, 4 * DAY + 1, "b"), (1, 9 * DAY, None), (2, 9 * DAY, None), (2, 10 * DAY, "c")]
    found = latest_so_far(spark.createDataFrame(rows, "app_id bigint, at bigint, value string"), "app_id", "value")
    assert sorted(map(tuple, found.select("app_id", "at", "value").collect()), key=str) == sorted(
        [(1, DAY, "a"), (1, DAY + 5, "a"), (1, 4 * DAY, "a"), (1, 4 * DAY + 1, "b"), (1, 9 * DAY, "b"), (2, 9 * DAY, None), (2, 10 * DAY, "c")], key=str)


def test_incidents_across_midnight_with_failures_and_changes(spark):
    draw = random.Random(5)
    # Made-up violations over three days, most of them in application 1, each pulled twice.
    starts = {(1 if draw.random() < 0.9 else 2, i): draw.randrange(-5 * MINUTE, 3 * DAY) for i in range(400)}
    starts |= {(1, 900): DAY - 1, (1, 901): DAY + 10 * MINUTE - 1, (3, 1): 5 * MINUTE, (3, 2): 15 * MINUTE, (3, 3): 25 * MINUTE + 1}
    pulls = [(a, i, t + late, "CRITICAL" if i % 7 == 0 and late else None) for (a, i), t in starts.items() for late in (0, 99)]
    failed = [(1 if draw.random() < 0.9 else 3, i, draw.randrange(3 * DAY), True, draw.choice(["ERROR", "ERROR", "SLOW", None])) for i in range(3000)]
    changes = [(draw.choice([1, 1, 2]), i, draw.randrange(3 * DAY) // MINUTE * MINUTE, draw.choice(["APPLICATION_DEPLOYMENT", "APPLICATION_CONFIG_CHANGE", "CUSTOM"]), 1) for i in range(200)]
    changes += [(3, 7, 5 * MINUTE, "APPLICATION_DEPLOYMENT", 1), (3, 8, 5 * MINUTE, "APPLICATION_CONFIG_CHANGE", 1), (3, 9, 5 * MINUTE + 1, "APPLICATION_DEPLOYMENT", 1)]
    end = 3 * DAY - 9 * MINUTE
    found = incident_report(
        spark.createDataFrame(pulls, "app_id bigint, id bigint, startTimeInMillis bigint, severity string"),
        spark.createDataFrame(failed + failed[:500], "app_id bigint, id bigint, serverStartTime bigint, firstInChain boolean, userExperience string"),
        spark.createDataFrame(changes, "app_id bigint, id bigint, eventTime bigint, type string, fetched_at bigint"), end, gap=10, lead=30)
    groups = []
    for (app, i), t in sorted(starts.items(), key=lambda x: (x[0][0], x[1])):
        if not 0 < t < end:
            continue
        if not groups or groups[-1][0] != app or t - groups[-1][1][-1][0] > 10 * MINUTE:
            groups.append((app, []))
        groups[-1][1].append((t, i))
    want = []
    for app, own in groups:
        began, last = own[0][0], own[-1][0]
        change = max(((c[2], c[1], c[3]) for c in changes if c[0] == app and c[3] != "CUSTOM" and began - 30 * MINUTE <= c[2] <= began), default=(None,) * 3)
        want.append((app, began, last, len(own), sum(i % 7 == 0 for _, i in own),
                     sum(f[0] == app and f[4] == "ERROR" and began <= f[2] <= last + 10 * MINUTE for f in failed), change[1], change[2], change[0]))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert any(r[1] < DAY < r[2] for r in want) and any(r[:2] == (3, 5 * MINUTE) and r[6] == 8 for r in want)


def test_service_map_of_one_request_with_most_segments(spark):
    draw = random.Random(6)
    segments = [(i, "hot" if i % 3 else f"r{i % 40}", draw.randrange(50), draw.random() < 0.3, draw.choice([None, 4, 10]), draw.randrange(4),
                 draw.choice(["ERROR", None])) for i in range(1500)]
    segments += [(5000, "no entry", 1, False, 1, 0, None), (5001, "alone", 1, True, 1, 3, None), (5002, "no time", 1, True, 1, 9, None), (5003, "no time", 1, True, None, 9, None)]
    tiers = spark.createDataFrame([(0, "web"), (1, "db"), (2, "db"), (3, None)], "id bigint, name string")
    stored = spark.createDataFrame(segments + segments[:300], "id bigint, requestGUID string, serverStartTime bigint, firstInChain boolean, "
                                   "timeTakenInMilliSecs bigint, applicationComponentId bigint, userExperience string")
    requests, calls = defaultdict(list), defaultdict(list)
    for s in segments:
        requests[s[1]].append(s)
    for own in requests.values():
        entry = min((s for s in own if s[3]), key=lambda s: (s[2], s[0]), default=None)
        for s in own if entry else ():
            if s is not entry:
                calls[entry[5], s[5]].append(s)
    names, want = {0: "web", 1: "db", 2: "db"}, []
    for (a, b), own in calls.items():
        times = [s[4] for s in own if s[4] is not None]
        want.append((a, b, names.get(a), names.get(b), len({s[1] for s in own}), len(own), sum(s[6] == "ERROR" for s in own), sum(times) / len(times) if times else None))
    assert sorted(map(tuple, service_map(stored, tiers).collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_late_points_and_a_restart_lead_to_the_same_alarms(spark, scratch):
    draw = random.Random(7)
    times = {(app, "p"): sorted(draw.sample(range(1, 3 * DAY, 1000), n)) for app, n in (("hot", 1200), ("b", 30), ("gone", 1))}
    rows = [(*series, t) for series, own in times.items() for t in own]
    rows += rows[:300]
    draw.shuffle(rows)
    end = 3 * DAY + 2 * MINUTE

    def run(part):
        spark.createDataFrame(part, "metric_app string, metric_path string, at bigint").coalesce(2).write.mode("append").parquet(f"{scratch}/points")
        points = spark.readStream.schema("metric_app string, metric_path string, at bigint").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/points")
        run_to_end(report_stream(points, f"{scratch}/reports", f"{scratch}/checkpoint"))
        return alarms()

    def alarms(minutes=5):
        found = silence_alarms(spark, f"{scratch}/reports", end, minutes)
        return sorted(map(tuple, found.selectExpr("metric_app", "unix_millis(silent_since)", "unix_millis(raised_at)", "unix_millis(cleared_at)").collect()), key=str)

    def expected(rows, minutes=5):
        own = defaultdict(set)
        for app, _, t in rows:
            own[app].add(t)
        return sorted(((app, a, a + minutes * MINUTE, b) for app, ts in own.items() for a, b in zip(sorted(ts), [*sorted(ts)[1:], None])
                       if (b or end) - a > minutes * MINUTE), key=str)

    assert run(rows[:500]) == expected(rows[:500])
    assert run(rows[500:]) == expected(rows)
    assert alarms(12) == expected(rows, 12)
    # A micro-batch that is stored twice, as after a crash, changes nothing.
    spark.read.parquet(f"{scratch}/reports").limit(200).write.mode("append").parquet(f"{scratch}/again")
    spark.read.parquet(f"{scratch}/again").write.mode("append").parquet(f"{scratch}/reports")
    assert alarms() == expected(rows)
