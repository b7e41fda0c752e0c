"""Event slice plans and the splitting of full slices."""

from __future__ import annotations

from apmlake.operators.slices import event_time_slices, slice_counts, split_saturated_slices

AS_OF = 1_000_000_000_000  # a whole minute


def apps(spark, ids=(1,)):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def test_plan_widths(spark):
    got = event_time_slices(apps(spark, (1, 1)), AS_OF, 500, 240).orderBy("slice_no").collect()
    assert [r["width_min"] for r in got] == [240, 240, 20]
    assert got[0]["end_ms"] == AS_OF and got[2]["start_ms"] == AS_OF - 500 * 60_000
    assert all(a["start_ms"] == b["end_ms"] for a, b in zip(got, got[1:]))
    assert event_time_slices(apps(spark), AS_OF, 0, 240).count() == 0


def events_at(spark, spans):
    """``spans``: (minutes back from the end of the period, number of events)."""
    rows, n = [], 0
    for back, count in spans:
        for _ in range(count):
            rows.append((1, n, AS_OF - back * 60_000 - 1))
            n += 1
    return spark.createDataFrame(rows, "app_id bigint, id bigint, eventTime bigint")


def split(spark, events, minutes, width, cap, floor=5):
    out = split_saturated_slices(apps(spark), events, AS_OF, minutes, width, cap, floor)
    return sorted(((r["width_min"], r["events"], r["truncated"]) for r in out.collect()), reverse=True)


def test_below_cap_is_unchanged(spark):
    assert split(spark, events_at(spark, [(10, 3), (200, 2)]), 240, 240, 6) == [(240, 5, False)]


def test_full_slice_splits_in_halves(spark):
    got = split(spark, events_at(spark, [(10, 3), (200, 3)]), 240, 240, 6)
    assert got == [(120, 3, False), (120, 3, False)]


def test_narrow_slice_splits_at_floor(spark):
    got = split(spark, events_at(spark, [(1, 2), (6, 2)]), 7, 7, 4)
    assert sorted(got) == [(2, 2, False), (5, 2, False)]


def test_floor_slice_is_truncated(spark):
    assert split(spark, events_at(spark, [(1, 6)]), 5, 5, 6) == [(5, 6, True)]


def test_repeats_count_once_and_slices_tile(spark):
    ev = events_at(spark, [(0, 8), (100, 1)])
    ev = ev.unionByName(ev)  # every event pulled twice
    out = split_saturated_slices(apps(spark), ev, AS_OF, 240, 240, 4, 5).orderBy("start_ms").collect()
    assert sum(r["events"] for r in out) == 9
    assert all(a["end_ms"] == b["start_ms"] for a, b in zip(out, out[1:]))
    assert out[0]["start_ms"] == AS_OF - 240 * 60_000 and out[-1]["end_ms"] == AS_OF
    assert any(r["truncated"] for r in out)


def test_event_that_moved_within_a_slice_counts_once(spark):
    ev = spark.createDataFrame([(1, 7, AS_OF - back * 60_000 - 1) for back in (10, 100, 200)],
                               "app_id bigint, id bigint, eventTime bigint")
    assert split(spark, ev, 240, 240, 2) == [(240, 1, False)]
    assert split(spark, ev, 240, 120, 2) == [(120, 1, False), (120, 1, False)]


def test_only_slices_with_events_are_counted(spark):
    """One event lies in one slice of each width, however long the look-back is."""
    for minutes in (240, 100_000):
        found = slice_counts(events_at(spark, [(100, 1)]), AS_OF, minutes, 240, 5).collect()
        assert sorted((r["off"], r["width_min"], r["events"]) for r in found) == [
            (0, 120, 1), (0, 240, 1), (60, 60, 1), (90, 15, 1), (90, 30, 1), (97, 5, 1), (97, 8, 1)]


def simulate(offsets_by_app, apps_ids, minutes, width, cap, floor):
    """Plain-Python splitting of every application's plan."""
    out = []
    for app in apps_ids:
        offsets = offsets_by_app.get(app, [])
        pending = [(k * width, min(width, minutes - k * width)) for k in range(-(-minutes // width))]
        while pending:
            off, w = pending.pop()
            n = sum(1 for m in offsets if off <= m < off + w)
            if n >= cap and w > floor:
                newer = max(floor, w // 2)
                pending += [(off, newer), (off + newer, w - newer)]
            else:
                out.append((app, off, w, n, n >= cap and w <= floor))
    return sorted(out)


def test_split_matches_plain_python_on_stored_events(spark, data_dir):
    from apmlake.functions.epochs import to_epoch_ms
    from apmlake.sources.tables import read_table

    root = str(data_dir / "sf0.01")
    as_of = to_epoch_ms("2026-03-15T00:00:00Z")
    minutes, width, cap, floor = 1440, 240, 3, 5
    apps_df, events = read_table(spark, root, "applications"), read_table(spark, root, "app_events")
    distinct = {(r["app_id"], r["id"], r["eventTime"]) for r in events.select("app_id", "id", "eventTime").collect()}
    offsets = {}
    for app, _, t in distinct:
        if t is not None and as_of - minutes * 60_000 <= t < as_of:
            offsets.setdefault(app, []).append((as_of - 1 - t) // 60_000)
    app_ids = sorted({r["id"] for r in apps_df.collect()})
    want = simulate(offsets, app_ids, minutes, width, cap, floor)
    got = sorted((r["app_id"], (as_of - r["end_ms"]) // 60_000, r["width_min"], r["events"], r["truncated"])
                 for r in split_saturated_slices(apps_df, events, as_of, minutes, width, cap, floor).collect())
    assert got == want and any(w < width for _, _, w, _, _ in got)
