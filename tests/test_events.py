"""Event and violation reports on hand-built rows."""

from __future__ import annotations

import datetime as dt

from apmlake.operators import events as ev
from apmlake.operators import violations as vio

AS_OF = 1_000_000_000_000
EVENTS = ("id bigint, app_id bigint, eventTime bigint, type string, severity string, summary string, "
          "affectedEntities array<struct<entityType:string,type:string,name:string,entityName:string,entityId:bigint,id:bigint>>, "
          "triggeredEntity struct<entityType:string,type:string,name:string,entityName:string,entityId:bigint,id:bigint>, "
          "fetched_at timestamp")
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def test_selection_and_earliest_copy(spark):
    e = events(spark, [
        (1, 1, AS_OF - 1000, "DEADLOCK", "ERROR", "s", None, None, T0 + dt.timedelta(days=2)),
        (1, 1, AS_OF - 1000, "DEADLOCK", "ERROR", "s", None, None, T0),
        (2, 1, AS_OF - 1000, "DEADLOCK", "INFO", "s", None, None, T0),
        (3, 1, AS_OF, "DEADLOCK", "ERROR", "s", None, None, T0),
        (4, 1, AS_OF - 1000, "CUSTOM", "INFO", "s", [], None, T0),
        (5, 1, AS_OF - 1000, "DEADLOCK", None, "s", None, None, T0),
    ])
    got = ev.filter_events(e, ["DEADLOCK"], as_of=AS_OF, minutes=60).collect()
    assert [(r["event_id"], r["severity"]) for r in got] == [(1, "ERROR")]
    assert ev.filter_events(e, [], as_of=AS_OF).count() == 0
    custom = ev.custom_event_report(e, as_of=AS_OF, minutes=60).collect()
    assert [(r["event_id"], r["affectedEntities"], r["triggeredEntity"]) for r in custom] == [(4, "", "")]
    merged = ev.merge_event_slices(e).filter("id = 1").collect()
    assert len(merged) == 1 and merged[0]["fetched_at"] == dt.datetime(2026, 3, 1)


VIOLATIONS = ("id bigint, app_id bigint, name string, severity string, incidentStatus string, "
              "startTimeInMillis bigint, detectedTimeInMillis bigint, endTimeInMillis bigint, fetched_at timestamp")


def test_violations_latest_state(spark):
    v = spark.createDataFrame([
        (1, 1, "cpu", "WARNING", "OPEN", AS_OF - 7_200_000, AS_OF - 7_200_000, 0, T0),
        (1, 1, "cpu", "WARNING", "RESOLVED", AS_OF - 7_200_000, AS_OF - 7_200_000, AS_OF - 3_600_000, T0 + dt.timedelta(days=1)),
        (2, 1, "cpu", "CRITICAL", "OPEN", AS_OF - 7_200_000, AS_OF - 7_200_000, 0, T0),
        (3, 1, "cpu", "CRITICAL", "RESOLVED", AS_OF - 60_000, AS_OF - 60_000, AS_OF - 1, T0),
    ], VIOLATIONS)
    report = sorted(r["violation_id"] for r in vio.violation_report(v, AS_OF, 60).collect())
    assert report == [2, 3]
    dur = vio.violation_durations(v).collect()[0]
    assert dur["resolved"] == 2 and abs(dur["max_minutes"] - 60.0) < 1e-9
    state = {r["id"]: (r["is_open"], r["end_time"]) for r in vio.violation_state(v).collect()}
    assert state[2] == (True, None) and state[1][0] is False


def test_event_volume_counts_distinct_ids(spark):
    e = events(spark, [(1, 1, 0, "A", None, "s", None, None, T0), (1, 1, 0, "A", None, "s", None, None, T0),
                       (2, 1, 86_399_999, "A", None, "s", None, None, T0), (3, 1, 86_400_000, "A", None, "s", None, None, T0)])
    got = sorted((str(r["day"]), r["events"]) for r in ev.event_volume_by_day(e).collect())
    assert got == [("1970-01-01", 2), ("1970-01-02", 1)]
