"""Streams, the resumable extract and upserts, checked against batch results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from apmlake.operators.dedup import earliest_per_key
from apmlake.operators.merge import merge_extract
from apmlake.plans.incremental import event_extract_table, run_event_extract, stored_events
from apmlake.streaming import jobs as sj

T0 = dt.datetime(2026, 3, 1)
EVENTS = "app_id bigint, id bigint, eventTime bigint, type string, severity string, fetched_at timestamp"


def event_rows():
    rows = []
    for i in range(40):
        first = T0 + dt.timedelta(hours=7 * i)
        rows.append((i % 3, i, 1_000 * i, "T", "INFO", first))
        if i % 4 == 0:
            rows.append((i % 3, i, 1_000 * i, "T", "INFO", first))  # exact repeat
        if i % 5 == 0:
            rows.append((i % 3, i, 1_000 * i, "T", "INFO", first + dt.timedelta(days=2)))  # later pull
    rows.append((None, 99, 5, "T", None, T0))  # odd row: null application
    return rows


def table(spark, scratch, name, rows, schema):
    path = f"{scratch}/{name}"
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def expected_events(spark):
    return sorted((tuple(r) for r in earliest_per_key(spark.createDataFrame(event_rows(), EVENTS),
                                                       ["app_id", "id"]).collect()), key=repr)


def test_resumed_extract_equals_clean_run(spark, scratch):
    events = spark.createDataFrame(event_rows(), EVENTS)
    clean = f"{scratch}/clean"
    assert run_event_extract(events, clean)
    want = sorted((tuple(r) for r in stored_events(spark, clean, events.schema).collect()), key=repr)
    assert want == expected_events(spark)
    for stop in (1, 5):
        root = f"{scratch}/stop{stop}"
        assert not run_event_extract(events, root, stop_after=stop)
        while not run_event_extract(events, root, stop_after=stop):
            pass
        got = sorted((tuple(r) for r in stored_events(spark, root, events.schema).collect()), key=repr)
        assert got == want
    assert event_extract_table(stored_events(spark, clean, events.schema)).columns == \
        ["app_id", "event_id", "eventTime", "type", "severity", "fetched_at"]


def test_extract_finds_events_added_since_though_old_days_are_gone(spark, scratch):
    def at(day, hour):
        return T0 + dt.timedelta(days=day, hours=hour)

    early = [(1, n, n, "T", "INFO", at(n, 6)) for n in range(4)]
    later = [(1, 10, 10, "T", "INFO", at(3, 6)), (1, 11, 11, "T", "INFO", at(3, 9)), (1, 3, 3, "T", "INFO", at(3, 10)),
             (1, 12, 12, "T", "INFO", at(6, 1))]
    root = f"{scratch}/growing"
    assert run_event_extract(spark.createDataFrame(early, EVENTS), root)
    assert run_event_extract(spark.createDataFrame(early[2:] + later, EVENTS), root)
    stored = stored_events(spark, root, spark.createDataFrame(early, EVENTS).schema)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(early + later[:2] + later[3:])


def test_extract_batches_push_their_time_bounds_into_the_scan(spark, scratch):
    from apmlake.plans.incremental import _fetched

    events = spark.read.parquet(table(spark, scratch, "events_in", event_rows(), EVENTS))
    plan = events.filter(F.col("fetched_at") >= _fetched(1_772_400_000_000_000))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(fetched_at" in plan


def test_event_dedup_stream_loses_nothing_when_files_come_newest_first(spark, scratch):
    first = [(1, n, n, "T", "INFO", T0 + dt.timedelta(days=10 * n)) for n in range(3)]
    repeat = (1, 0, 0, "T", "INFO", T0 + dt.timedelta(days=20))
    src = f"{scratch}/newest_first"
    for i, rows in enumerate([[first[2], repeat], [first[1]], [first[0]]]):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{src}/part{i}")
    stream = (spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    sj.run_to_end(sj.event_dedup_stream(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    assert sorted(tuple(r) for r in sj.deduplicated_events(spark, f"{scratch}/out").collect()) == first


def test_event_dedup_stream_keeps_first_arrival(spark, scratch):
    src = table(spark, scratch, "events_in", event_rows(), EVENTS)
    stream = spark.readStream.schema(EVENTS).parquet(src)
    sj.run_to_end(sj.event_dedup_stream(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/out").select(*sj.EVENT_COLUMNS).collect()), key=repr)
    assert got == expected_events(spark)


def test_event_dedup_stream_keeps_earliest_across_files_and_batches(spark, scratch):
    src = f"{scratch}/events_files"
    hot = [(1, 7, 70, "T", "INFO", T0 + dt.timedelta(hours=h)) for h in range(200)]  # one key, many copies
    files = [
        # Later copies come in the first file of a micro-batch, the earliest in the second.
        [(1, 1, 10, "T", "WARN", T0 + dt.timedelta(days=1)), *hot[100:]],
        [(1, 1, 10, "T", "WARN", T0), (2, 2, 20, "T", "ERROR", T0), *hot[:100]],
        # A later micro-batch repeats keys already stored.
        [(1, 1, 10, "T", "WARN", T0 + dt.timedelta(days=2)), (2, 2, 20, "T", "ERROR", T0 + dt.timedelta(days=3))],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{src}/part{i}")
    stream = (spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 2)
              .option("recursiveFileLookup", "true").parquet(src))
    sj.run_to_end(sj.event_dedup_stream(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/out").select(*sj.EVENT_COLUMNS).collect()), key=repr)
    assert got == sorted([(1, 1, 10, "T", "WARN", T0), (2, 2, 20, "T", "ERROR", T0), (1, 7, 70, "T", "INFO", T0)],
                         key=repr)


POINTS = "metric_app string, metric_path string, metricName string, startTimeInMillis bigint, current bigint"


def test_last_seen_stream_matches_batch(spark, scratch):
    rows = [("a", "p", "m", 10, 1), ("a", "p", "m", 30, 0), ("a", "p", "m", 30, 2), ("a", "p", "m", 0, 5),
            ("a", "q", "METRIC DATA NOT FOUND", None, None), ("b", "p", "m", None, 3), ("b", "p", "m", 7, None)]
    src = table(spark, scratch, "points_in", rows, POINTS)
    sj.run_to_end(sj.last_seen_stream(spark.readStream.schema(POINTS).parquet(src),
                                      f"{scratch}/log", f"{scratch}/ckpt"))
    got = {(r["metric_app"], r["metric_path"]): r["last_value"]
           for r in sj.resolve_changes(spark, f"{scratch}/log", ["metric_app", "metric_path"]).collect()}
    assert got == {("a", "p"): 2, ("b", "p"): None}


VIOLATIONS = "app_id bigint, id bigint, incidentStatus string, endTimeInMillis bigint, fetched_at timestamp"


def test_violation_state_stream_upserts_in_order(spark, scratch):
    first = table(spark, scratch, "v1", [(1, 1, "OPEN", 0, T0), (1, 2, "OPEN", 0, T0)], VIOLATIONS)
    later = [(1, 1, "RESOLVED", 5_000, T0 + dt.timedelta(days=1))]
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    sj.run_to_end(sj.violation_state_stream(spark.readStream.schema(VIOLATIONS).parquet(first), log, ckpt))
    spark.createDataFrame(later, VIOLATIONS).write.mode("append").parquet(first)
    sj.run_to_end(sj.violation_state_stream(spark.readStream.schema(VIOLATIONS).parquet(first), log, ckpt))
    got = {r["id"]: (r["incidentStatus"], r["is_open"], r["end_time"] is None)
           for r in sj.resolve_changes(spark, log, ["app_id", "id"]).collect()}
    assert got == {1: ("RESOLVED", False, False), 2: ("OPEN", True, True)}


def test_merge_is_an_idempotent_upsert(spark, scratch):
    schema = "app_id bigint, id bigint, name string"
    first = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], schema)
    root = f"{scratch}/stored"
    merge_extract(spark, root, first, ["app_id", "id"])
    again = merge_extract(spark, root, first, ["app_id", "id"])
    assert sorted(tuple(r) for r in again.drop("version").collect()) == [(1, 1, "a"), (1, 2, "b")]
    changed = spark.createDataFrame([(1, 2, "B"), (2, 2, "c")], schema)
    out = merge_extract(spark, root, changed, ["app_id", "id"]).drop("version")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, "a"), (1, 2, "B"), (2, 2, "c")]
    assert spark.read.parquet(root).select(F.max("version")).first()[0] == 3
