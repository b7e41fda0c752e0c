"""Cutting response bodies into records.

A JSON body holds an array of records or one record; an XML body holds elements of a
row tag at any depth, also inside one another. A body that is not one well-formed
document gives no records at all. Bodies pass through tasks in Arrow batches, and their
records leave in batches of a few megabytes, so a listing of any length is never held
as one row of records.
"""

from __future__ import annotations

import json
import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from apmlake.session import ship_by_value

VALID, EMPTY, ERROR = "valid", "empty", "error"
SPACE = " \t\n\r\x0b\x0c"
JSON_SPACE = re.compile(r"[ \t\n\r]*")
# Records leave a task in batches of about this many characters.
BATCH_CHARS = 4_000_000


def clean(body: str) -> str:
    """The body without a leading byte-order mark and surrounding white space."""
    return body.lstrip(SPACE + "\ufeff").rstrip(SPACE)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def json_records(text: str) -> Iterator[str]:
    """The text of each top-level record, in order; ``ValueError`` where the text stops
    being one JSON document.

    Of a key repeated in an object, the last value counts.
    """
    repeated = False

    def build(pairs):
        nonlocal repeated
        built = dict(pairs)
        repeated |= len(built) < len(pairs)
        return built

    decoder = json.JSONDecoder(object_pairs_hook=build, parse_constant=_reject_constant)

    def skip(at: int) -> int:
        return JSON_SPACE.match(text, at).end()

    def read(at: int) -> tuple[str, int]:
        nonlocal repeated
        repeated = False
        try:
            value, end = decoder.raw_decode(text, at)
        except RecursionError as error:
            raise ValueError("nested too deeply") from error
        return (json.dumps(value) if repeated else text[at:end]), end

    at = skip(0)
    if text[at:at + 1] != "[":
        record, at = read(at)
        if not is_blank_record(record):
            yield record
    else:
        at = skip(at + 1)
        if text[at:at + 1] != "]":
            while True:
                record, at = read(at)
                yield record
                at = skip(at)
                if text[at:at + 1] != ",":
                    break
                at = skip(at + 1)
        if text[at:at + 1] != "]":
            raise ValueError("the array does not end")
        at += 1
    if skip(at) != len(text):
        raise ValueError("text after the document")


def is_blank_record(record: str) -> bool:
    """Whether a body that is this one value means "no data"."""
    return json.loads(record) in (None, False, 0, "", {})


class _TagCounter:
    """Parser target that counts elements of one tag and keeps nothing."""

    def __init__(self, tag: str):
        self.tag, self.count = tag, 0

    def start(self, tag, attributes):
        self.count += tag == self.tag

    def close(self) -> int:
        return self.count


def count_elements(text: str, tag: str) -> int:
    """Elements named ``tag`` at any depth; ``ParseError`` if the text is not one document."""
    parser = ET.XMLParser(target=_TagCounter(tag))
    parser.feed(text)
    return parser.close()


def xml_records(text: str, tag: str) -> Iterator[str]:
    """Each element named ``tag`` as XML text of its own, comments and CDATA resolved."""
    parser = ET.XMLPullParser(("start", "end"))
    depth = 0
    for at in range(0, len(text), BATCH_CHARS):
        parser.feed(text[at:at + BATCH_CHARS])
        for event, element in parser.read_events():
            if element.tag != tag:
                continue
            depth += 1 if event == "start" else -1
            if event == "end":
                element.tail = None
                yield ET.tostring(element, encoding="unicode")
                if depth == 0:
                    element.clear()


def count_records(body: str, tag: str | None) -> int | None:
    """Number of records in a body, or None if it does not parse. A blank XML body has none."""
    text = clean(body)
    try:
        if tag is None:
            return sum(1 for _ in json_records(text))
        return count_elements(text, tag) if text else 0
    except (ValueError, ET.ParseError):
        return None


def body_records(body: str, tag: str | None) -> Iterator[str]:
    """The records of a body that parses as a whole; none of any other.

    Bodies are read once to check them and once more to hand out records, so that the
    records of a long body need not be held until its end is seen.
    """
    if count_records(body, tag):
        yield from json_records(clean(body)) if tag is None else xml_records(clean(body), tag)


def split_bodies(bodies: DataFrame, tag: str | None = None, last_only: bool = False) -> DataFrame:
    """One row per record: the other columns of ``bodies`` and the record's text as ``record``.

    ``tag`` names the row tag of XML bodies; without it bodies are JSON. ``last_only``
    keeps the last record of each body. Null bodies have no records.
    """
    keep = [field for field in bodies.schema.fields if field.name != "body"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select([field.name for field in keep])

            def rows(origins: list[int], records: list[str]) -> pa.RecordBatch:
                columns = kept.take(pa.array(origins, pa.int64())).columns
                return pa.RecordBatch.from_arrays([*columns, pa.array(records, pa.string())],
                                                  [*kept.schema.names, "record"])

            origins, records, chars = [], [], 0
            for origin, body in enumerate(batch.column("body")):
                found = body_records(body.as_py(), tag) if body.is_valid else iter(())
                if last_only:
                    last = None
                    for last in found:
                        pass
                    found = iter(() if last is None else (last,))
                for record in found:
                    origins.append(origin)
                    records.append(record)
                    chars += len(record)
                    if chars >= BATCH_CHARS:
                        yield rows(origins, records)
                        origins, records, chars = [], [], 0
            if records:
                yield rows(origins, records)

    ship_by_value(sys.modules[__name__])
    return bodies.mapInArrow(split, StructType([*keep, StructField("record", StringType())]))


def body_status(bodies: DataFrame, row_tags: dict[str, str]) -> DataFrame:
    """Whether each body (``request_id``, ``entity``, ``body``) is valid, empty or an error,
    and how many records it has. ``row_tags`` names the row tag of each XML entity."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_records(body.as_py(), row_tags.get(entity.as_py())) if body.is_valid else None
                      for entity, body in zip(batch.column("entity"), batch.column("body"))]
            statuses = [ERROR if n is None else VALID if n else EMPTY for n in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("request_id"), batch.column("entity"), pa.array(statuses, pa.string()),
                 pa.array([n or 0 for n in counts], pa.int64())],
                ["request_id", "entity", "status", "record_count"])

    ship_by_value(sys.modules[__name__])
    fields = bodies.schema
    return bodies.mapInArrow(classify, f"request_id {fields['request_id'].dataType.simpleString()}, "
                                       "entity string, status string, record_count bigint")
