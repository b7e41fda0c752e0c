"""Request rows and the executor-side fetch with a plain function as transport."""

from __future__ import annotations

from apmlake.operators.slices import event_time_slices
from apmlake.sources.fetch import fetch_payloads, store_payloads
from apmlake.sources.requests import entity_requests, event_requests

AS_OF = 1_000_000_000_000


def test_entity_requests(spark):
    apps = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    rows = entity_requests(apps, AS_OF, 60, events=True).collect()
    assert len(rows) == 2 * 6 + 1
    events = [r for r in rows if r["entity"] == "events"]
    assert all(r["end_ms"] - r["start_ms"] == 3_600_000 for r in events)
    rules = [r["route"] for r in rows if r["entity"] == "health_rules"]
    assert sorted(rules) == ["/controller/alerting/rest/v1/applications/1/health-rules",
                             "/controller/alerting/rest/v1/applications/2/health-rules"]
    assert [r["app_id"] for r in rows if r["entity"] == "servers"] == [None]


def test_event_requests_from_slices(spark):
    slices = event_time_slices(spark.createDataFrame([(7,)], "id bigint"), AS_OF, 300, 240)
    routes = sorted(r["route"] for r in event_requests(slices, ["CUSTOM", "DEADLOCK"], ["WARN"]).collect())
    assert len(routes) == 2
    assert routes[0].startswith("/controller/rest/applications/7/events?time-range-type=BETWEEN_TIMES&start-time=")
    assert routes[0].endswith("&event-types=CUSTOM,DEADLOCK&severities=WARN&output=XML")


def made_up_controller(route, start_ms, end_ms):
    """Answers made up for the test: refuses one route, fails another."""
    if route.endswith("/tiers"):
        raise ConnectionError("refused")
    if route.endswith("/nodes"):
        return 503, "<html/>"
    if route.endswith("/backends"):
        raise ValueError("broken transport")
    return 200, "[]"


def test_fetch_records_status_and_failure_kind(spark, scratch):
    apps = spark.createDataFrame([(1,), (2,)], "id bigint")
    fetched = fetch_payloads(entity_requests(apps, AS_OF), made_up_controller, partitions=3, retries=1)
    stored = store_payloads(fetched, f"{scratch}/payloads")
    kinds = {(r["entity"], r["http_status"], r["error_kind"]) for r in stored.collect()}
    assert ("tiers", None, "connection") in kinds and ("nodes", 503, "http") in kinds
    assert ("backends", None, "unexpected") in kinds and ("servers", 200, None) in kinds
    assert stored.select("request_id").distinct().count() == stored.count() == 11


def long_answers(route, start_ms, end_ms):
    """Answers made up for the test, two of which fill a batch."""
    return 200, route + " " * 2_500_000


def test_long_responses_leave_in_parts_and_none_is_lost(spark):
    requests = spark.range(7).selectExpr("concat('/r', id) AS route").coalesce(1)
    got = fetch_payloads(requests, long_answers).selectExpr("route", "trim(body) AS body", "http_status").collect()
    assert sorted(tuple(r) for r in got) == [(f"/r{i}", f"/r{i}", 200) for i in range(7)]


def test_a_request_has_one_time_range(monkeypatch):
    import io
    import urllib.request

    from apmlake.sources.fetch import HttpTransport

    class Answer(io.BytesIO):
        status = 200

    sent = []
    monkeypatch.setattr(urllib.request, "urlopen", lambda req, timeout: sent.append(req.full_url) or Answer(b"[]"))
    transport = HttpTransport("https://controller.example")
    for route in ("/events?time-range-type=BEFORE_NOW&duration-in-mins=60", "/events"):
        assert transport(route, 1, 2) == (200, "[]")
    assert [url.count("time-range-type=") for url in sent] == [1, 1]
