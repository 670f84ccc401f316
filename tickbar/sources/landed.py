"""Landed broker responses: validation and record extraction.

Arrays computed from a body are expanded with the *outer* generators and
empty rows dropped afterwards: a plain explode makes the optimizer infer a
``size(array) > 0`` filter and push it below the parse, which would then run
twice.

Each landed row is one HTTP attempt with its body as JSON text.  The body is
parsed once to a VARIANT; the records of a response stay together in one array
column, so per-response rules run inside the row without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbar.functions import json as J
from tickbar.functions.text import blank
from tickbar.session import ensure_json_settings

MINUTE_LIST_KEYS = ("stk_min_pole_chart_qry", "output")
LISTING_LIST_KEY = "list"


def with_validation(df: DataFrame, body: str = "body", error: str = "error") -> DataFrame:
    """Add ``_json`` (parsed body), ``reason`` and ``ok``.

    reason, first that applies: transport_error (error set), invalid_json,
    not_object, api_error (return_code other than null, numeric zero or "0").
    A null or blank body without error counts as the empty object.
    """
    ensure_json_settings(df.sparkSession)
    parsed = df.withColumn(
        "_json",
        F.when(blank(F.col(body)), F.parse_json(F.lit("{}"))).otherwise(J.parse(F.col(body))),
    )
    v = F.col("_json")
    code = J.member(v, "return_code")
    reason = (
        F.when(F.col(error).isNotNull(), F.lit("transport_error"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(~(blank(F.col(body)) | J.text_is_object(F.col(body))), F.lit("not_object"))
        .when(code.isNotNull() & ~J.is_zero_like(code), F.lit("api_error"))
    )
    return parsed.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per minute-chart attempt: usable or not, with the reason."""
    return with_validation(responses).select(
        "response_id", "asset_code", "slot", "attempt", "ok", "reason"
    )


def minute_list(v: Column) -> Column:
    """The chosen record list: the first list key whose value is not empty-like."""
    first = J.member(v, MINUTE_LIST_KEYS[0])
    second = J.member(v, MINUTE_LIST_KEYS[1])
    return F.when(~J.is_empty_like(first), first).when(~J.is_empty_like(second), second)


def minute_list_text(v: Column, body: Column, kind: str = "string") -> Column:
    """The list that ``minute_list`` chooses, as the body writes it or read as the type ``kind``."""
    first, second = (F.from_json(body, f"{k} {kind}")[k] for k in MINUTE_LIST_KEYS)
    has_first, has_second = (~J.is_empty_like(J.member(v, k)) for k in MINUTE_LIST_KEYS)
    return F.when(has_first, first).when(has_second, second)


def with_minute_records(validated: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``records``: ``fields`` of the object records of each usable response (else empty)."""
    v = F.col("_json")
    structs = minute_list_text(v, F.col("body"), f"array<struct<{', '.join(f'{f}: string' for f in fields)}>>")
    structs = F.when(~J.has_bare_fraction(F.col("body")), structs)
    recs = F.when(F.col("ok"), J.object_fields(minute_list(v), structs, fields))
    return validated.withColumn("records", F.coalesce(recs, F.array()))


def _exploded(df: DataFrame, objects: Column, columns: list[str]) -> DataFrame:
    """One row per object of each row: ``pos`` and ``record``, a map of its values.

    Nested values keep the order of their keys and numbers their digits; white
    space between tokens is left out.
    """
    rows = df.select(*columns, F.inline_outer(objects)).where(F.col("pos").isNotNull())
    rows = rows.withColumn("record", F.from_json("text", "map<string,string>"))
    return rows.select(*columns, "pos", J.last_values(F.col("record")).alias("record"))


def explode_minutes(responses: DataFrame) -> DataFrame:
    """One row per JSON-object record of each usable minute-chart response."""
    v = F.col("_json")
    objects = F.when(F.col("ok"), J.written_objects(minute_list(v), minute_list_text(v, F.col("body"))))
    return _exploded(with_validation(responses), objects, ["response_id", "asset_code", "slot", "attempt"])


def with_listing_records(pages: DataFrame) -> DataFrame:
    """Validate listing pages and add ``records`` (object records of ``list``)."""
    validated = with_validation(pages)
    lst = J.member(F.col("_json"), LISTING_LIST_KEY)
    recs = F.when(F.col("ok"), J.object_records(lst))
    return validated.withColumn("records", F.coalesce(recs, F.array()))


def explode_listings(pages: DataFrame) -> DataFrame:
    """One row per JSON-object record in the list of each usable listing page."""
    text = F.from_json("body", f"{LISTING_LIST_KEY} string")[LISTING_LIST_KEY]
    objects = F.when(F.col("ok"), J.written_objects(J.member(F.col("_json"), LISTING_LIST_KEY), text))
    return _exploded(with_validation(pages), objects, ["page_id", "fetched_at"])
