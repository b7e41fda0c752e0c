"""Cutting response bodies into records. All bodies here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from apmlake.sources import scans
from apmlake.sources.bodies import body_records, count_records
from tests.test_payloads import payloads, statuses


@pytest.mark.parametrize("body, count", [
    ('[{"id":1}][{"id":2}]', None), ('{"id":1}{"id":2}', None), ('[{"id":1},]', None), ("[1 2]", None),
    ("[", None), ("[NaN]", None), ("[" * 100_000, None), (' [ {"id":1} , [] ] ', 2), ("[{}]", 1), ("7", 1),
])
def test_json_documents(body, count):
    assert count_records(body, None) == count


def test_last_value_of_a_repeated_key_counts_and_other_records_stay():
    assert list(body_records('[{"id":1,"id":2},{"id":3.50}]', None)) == ['{"id": 2}', '{"id":3.50}']


@pytest.mark.parametrize("body, count", [
    ("<events><!-- <event><id>9</id></event> --><event><id>1</id></event></events>", 1),
    ("<events><event><summary><![CDATA[</event><event>]]></summary></event></events>", 1),
    ("<events><event><id>1</id><event><id>2</id></event></event></events>", 2),
    ("<events><event/></events><events/>", None), ("<events><event></events>", None),
    ('<?xml version="1.0" encoding="ISO-8859-1"?><events><event>é</event></events>', 1),
])
def test_xml_documents(body, count):
    assert count_records(body, "event") == count


def test_events_in_comments_cdata_and_one_another(spark):
    body = ("<events><!-- <event><id>9</id></event> --><event><id>1</id><summary><![CDATA[</event> & more]]></summary>"
            "<event><id>2</id></event></event></events>")
    got = scans.ingest_events(payloads(spark, [("events", 3, 200, None, body)])).orderBy("event_id").collect()
    assert [(r["event_id"], r["summary"]) for r in got] == [(1, "</event> & more"), (2, None)]


def test_no_record_of_a_very_long_listing_is_lost(spark):
    body = F.expr("concat('[', array_join(transform(sequence(0, 159999), i -> "
                  "concat('{\"id\":', i, ',\"name\":\"', repeat('x', 950), '\"}')), ','), ']')")
    rows = payloads(spark, [("tiers", 1, 200, None, "")]).withColumn("body", body)
    assert rows.select(F.length("body")).first()[0] > 150_000_000
    tiers = scans.ingest_tiers(rows)
    assert tiers.selectExpr("count(DISTINCT tier_id)", "min(length(tier_name))").first() == (160_000, 950)


def test_joined_documents_are_an_error(spark):
    assert statuses(spark, [("tiers", 1, 200, None, '[{"id":1}][{"id":2}]')]) == [("error", 0)]
