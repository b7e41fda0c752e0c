"""Stored REST responses: status, failures and record parsing.

A payload row holds one response body with the request it answered. Bodies of
transactions, snapshots, violations and events are XML; all others JSON. A
payload is usable when the fetch returned HTTP 200 with no transport error and
its body parses; a leading byte-order mark and surrounding white space are
ignored.

Bodies are cut into records by ``apmlake.sources.bodies``, which reads them with the
standard library's JSON and XML parsers inside Arrow-batched tasks. Each record then
becomes typed columns by built-in expressions: JSON through ``VARIANT`` fields, so a
value that does not fit its type becomes null without spoiling the rest of the record,
XML through ``from_xml`` and ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apmlake.sources.bodies import body_status, split_bodies

# Row tag of each XML listing.
XML_ROW_TAGS = {
    "business_transactions": "business-transaction",
    "snapshots": "request-segment-data",
    "violations": "policy-violation",
    "events": "event",
}
CORRUPT = "_corrupt_record"

# Text is kept as written (surrounding spaces are data: names may end in one).
XML_READ_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}

# Labels for failed fetches.
HTTP_REASONS = {
    400: "bad_request",
    401: "unauthorized",
    403: "forbidden",
    404: "not_found",
    500: "server_error",
}
OTHER_HTTP_REASON = "http_error"
ERROR_KIND_REASONS = {
    "connection": "connection_error",
    "timeout": "request_error",
}
UNEXPECTED_REASON = "unexpected_error"


def fetched_ok() -> Column:
    return (F.col("http_status") == F.lit(200)) & F.col("error_kind").isNull()


def payload_status(payloads: DataFrame) -> DataFrame:
    """Classify every response as valid, empty or error and count its records.

    A failed fetch or a null body is an error. A blank JSON body is an error
    (it does not parse); a blank XML body is empty.
    """
    usable = F.coalesce(fetched_ok(), F.lit(False))
    return body_status(payloads.select("request_id", "entity", F.when(usable, F.col("body")).alias("body")),
                       XML_ROW_TAGS)


def failure_reason(status: Column, error_kind: Column) -> Column:
    reason = None
    for code, label in HTTP_REASONS.items():
        cond = status == F.lit(code)
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    reason = reason.when(status.isNotNull(), F.lit(OTHER_HTTP_REASON))
    for kind, label in ERROR_KIND_REASONS.items():
        reason = reason.when(error_kind == F.lit(kind), F.lit(label))
    return reason.otherwise(F.lit(UNEXPECTED_REASON))


def failed_payloads(payloads: DataFrame) -> DataFrame:
    """Fetches that did not return HTTP 200, with a reason label. Bodies are not
    inspected."""
    failed = payloads.filter(F.col("http_status").isNull() | (F.col("http_status") != F.lit(200)))
    return failed.select("request_id", "entity", "app_id", "route", "http_status",
                         failure_reason(F.col("http_status"), F.col("error_kind")).alias("reason"))


# ---------------------------------------------------------------- JSON records

def usable_bodies(payloads: DataFrame, entity: str, keep) -> DataFrame:
    """Bodies of the successful fetches of one listing, with the columns to keep."""
    return payloads.filter((F.col("entity") == F.lit(entity)) & fetched_ok()).select(*keep, "body")


def json_records(payloads: DataFrame, entity: str, keep=("request_id", "app_id"),
                 last_only: bool = False) -> DataFrame:
    """One row per record (``rec`` as VARIANT) of the usable JSON payloads of
    ``entity``: array elements, or the object itself. ``last_only`` keeps each
    payload's last record."""
    records = split_bodies(usable_bodies(payloads, entity, keep), last_only=last_only)
    return records.select(*keep, F.try_parse_json(F.col("record")).alias("rec"))


INTEGER_VARIANTS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def variant_field(rec: Column, path: str, dtype: str) -> Column:
    """A field of a JSON record with the given type. Integers and booleans must
    be JSON integers and booleans; any other value (text, fractions, objects)
    does not fit and gives null. Text fields take scalars as their text."""
    json_path = f"$['{path}']" if not path.startswith("$") else path
    value = F.try_variant_get(rec, json_path, "variant")
    kind = F.schema_of_variant(value)
    if dtype in ("bigint", "int"):
        return F.when(kind.isin(list(INTEGER_VARIANTS)), F.try_variant_get(value, "$", dtype))
    if dtype == "boolean":
        return F.when(kind == F.lit("BOOLEAN"), F.try_variant_get(value, "$", dtype))
    if dtype == "string":
        return F.when(~kind.startswith("OBJECT") & ~kind.startswith("ARRAY"),
                      F.try_variant_get(value, "$", dtype))
    return F.try_variant_get(rec, json_path, dtype)


def variant_text_map(rec: Column, path: str) -> Column:
    """A JSON object as ``map<string,string>``; nested values as compact JSON text."""
    m = F.try_variant_get(rec, f"$['{path}']", "map<string,variant>")
    return F.transform_values(m, lambda k, v: F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))
                              .when(F.schema_of_variant(v) != F.lit("VOID"), F.to_json(v)))


def typed_json_records(payloads: DataFrame, entity: str, fields: list[tuple[str, str, str]],
                       keep=("request_id", "app_id")) -> DataFrame:
    """Records with typed columns: ``fields`` lists (output name, JSON field, type)."""
    recs = json_records(payloads, entity, keep)
    cols = []
    for out, src, dtype in fields:
        if dtype == "map<string,string>":
            cols.append(variant_text_map(F.col("rec"), src).alias(out))
        elif dtype == "json":
            value = F.try_variant_get(F.col("rec"), f"$['{src}']", "variant")
            cols.append(F.when(F.schema_of_variant(value) != F.lit("VOID"), F.to_json(value)).alias(out))
        else:
            cols.append(variant_field(F.col("rec"), src, dtype).alias(out))
    return recs.select(*keep, *cols)


# ----------------------------------------------------------------- XML records

def xml_records(payloads: DataFrame, entity: str, schema: str,
                keep=("request_id", "app_id")) -> DataFrame:
    """One row per row-tag element (``rec`` struct parsed to ``schema``) of the
    usable XML payloads of ``entity``."""
    records = split_bodies(usable_bodies(payloads, entity, keep), XML_ROW_TAGS[entity])
    return records.select(*keep, F.from_xml(F.col("record"), schema, XML_READ_OPTIONS).alias("rec"))


def xml_text(text: Column) -> Column:
    """An XML leaf as text; an empty element counts as missing."""
    return F.when(text != F.lit(""), text)


def text_to_boolean(text: Column) -> Column:
    """``true``/``false`` in any case; anything else is null."""
    t = F.lower(F.trim(text))
    return F.when(t == F.lit("true"), F.lit(True)).when(t == F.lit("false"), F.lit(False))
