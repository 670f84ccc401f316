"""Reference-data JSON documents as typed entities, and JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbar.functions import json as J
from tickbar.functions.times import iso_time
from tickbar.session import ensure_json_settings, run_folder

# Fields of each entity schema.  Required fields have no default; optional
# ones default to "" (text), {} (details) or null (datetimes).
ENTITY_SCHEMAS = {
    "account": {
        "required": ["id", "number", "source", "name"],
        "datetimes": ["created_datetime", "opened_datetime", "closed_datetime"],
        "text_defaults": ["description"],
    },
    "asset": {
        "required": ["id", "source", "name", "ticker", "type"],
        "datetimes": ["created_datetime", "listed_datetime", "delisted_datetime"],
        "text_defaults": ["description", "region"],
    },
    "sector": {"required": ["id", "name", "source"], "datetimes": [], "text_defaults": ["description"]},
    "index": {"required": ["id", "name", "source"], "datetimes": [], "text_defaults": ["description"]},
    "theme": {"required": ["id", "name", "source"], "datetimes": [], "text_defaults": ["description"]},
    "ohlcv": {
        "required": ["open", "high", "low", "close", "volume"],
        "datetimes": [],
        "text_defaults": ["asset_id"],
    },
}

def _bad_datetime(v: Column, fields: list[str]) -> Column:
    bad = F.lit(False)
    for f in fields:
        m = J.member(v, f)
        present = m.isNotNull() & ~F.is_variant_null(m)
        is_text = J.kind(m) == "STRING"
        text = J.as_text(m)
        bad = bad | (present & ~(is_text & ((text == "") | iso_time(text).isNotNull())))
    return bad


def load_entities(docs: DataFrame, *keep: str) -> DataFrame:
    """Typed entity fields with defaults, or the reason a document is rejected.

    reason, first that applies: invalid_json, not_object, bad_datetime (a
    datetime key of an account or asset holds a non-empty non-ISO value),
    missing_key (a required key of the entity's schema is absent).  Unknown
    and ``_``-prefixed keys are ignored; an explicit null stays null while an
    absent text field takes its default.  Columns named in ``keep`` follow.
    """
    ensure_json_settings(docs.sparkSession)
    v = J.parse(F.col("body"))
    df = docs.withColumn("_v", v)
    v = F.col("_v")
    etype = F.col("entity_type")
    bad_dt = F.lit(False)
    missing = F.lit(False)
    for name, schema in ENTITY_SCHEMAS.items():
        if schema["datetimes"]:
            bad_dt = F.when(etype == name, _bad_datetime(v, schema["datetimes"])).otherwise(bad_dt)
        absent = F.lit(False)
        for key in schema["required"]:
            absent = absent | J.member(v, key).isNull()
        missing = F.when(etype == name, absent).otherwise(missing)
    known = etype.isin(*ENTITY_SCHEMAS)
    reason = (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~J.text_is_object(F.col("body")), F.lit("not_object"))
        .when(bad_dt, F.lit("bad_datetime"))
        .when(missing | ~known, F.lit("missing_key"))
    )
    df = df.withColumn("reason", reason)
    loaded = F.col("reason").isNull()

    def text(key: str) -> Column:
        return J.as_text(J.member(v, key))

    has_text_fields = etype != "ohlcv"
    desc_member = J.member(v, "description")
    description = F.when(desc_member.isNull(), F.lit("")).otherwise(J.as_text(desc_member))
    return df.select(
        "doc_id",
        "entity_type",
        loaded.alias("loaded"),
        "reason",
        F.when(loaded & has_text_fields, text("id")).alias("id"),
        F.when(loaded & has_text_fields, text("name")).alias("name"),
        F.when(loaded & has_text_fields, text("source")).alias("source"),
        F.when(loaded & has_text_fields, description).alias("description"),
        *keep,
    )


# Columns of the typed tables, by what they hold.
_TEXTS = {
    "account": ["id", "number", "source", "name", "description"],
    "asset": ["id", "source", "name", "ticker", "type", "description", "region"],
    "sector": ["id", "name", "source", "description"],
    "index": ["id", "name", "source", "description"],
    "theme": ["id", "name", "source", "description"],
    "ohlcv": ["asset_id"],
}
_TIMES = {
    "account": ["created_datetime", "opened_datetime", "closed_datetime"],
    "asset": ["created_datetime", "listed_datetime", "delisted_datetime"],
    "ohlcv": ["datetime", "modified_datetime"],
}
_NUMBERS = {"ohlcv": ["open", "high", "low", "close", "volume"]}
_WITH_DETAILS = ["asset", "sector", "index", "theme"]


def typed_entities(docs: DataFrame, entity_type: str) -> DataFrame:
    """The loaded documents of one type as a table with that type's own columns.

    Absent texts are empty, absent details ``{}`` and absent times null; an
    explicit null stays null.  Empty times, numbers that are no JSON numbers
    and bar times that are not ISO 8601 are null.
    """
    ensure_json_settings(docs.sparkSession)
    docs = docs.where(F.col("entity_type") == entity_type)
    loaded = load_entities(docs.select("doc_id", "entity_type", "body"), "body").where("loaded")
    v = F.col("_v")
    columns = [
        F.when(J.member(v, c).isNull(), F.lit("")).otherwise(J.as_text(J.member(v, c))).alias(c)
        for c in _TEXTS[entity_type]
    ]
    for c in _NUMBERS.get(entity_type, []):
        columns.append(F.when(J.is_number(J.member(v, c)), J.as_double(J.member(v, c))).alias(c))
    for c in _TIMES.get(entity_type, []):
        columns.append(iso_time(J.as_text(J.member(v, c))).alias(c))
    if entity_type in _WITH_DETAILS:
        details = J.member(v, "details")
        columns.append(
            F.when(details.isNull(), F.lit("{}")).when(~F.is_variant_null(details), F.to_json(details)).alias("details")
        )
    return loaded.withColumn("_v", J.parse(F.col("body"))).select("doc_id", "entity_type", *columns)


def write_reference_tables(docs: DataFrame, folder: str | None = None) -> dict[str, str]:
    """Write one table per entity type, each with its own columns; returns their paths."""
    folder = folder or run_folder(docs.sparkSession, "reference")
    paths = {name: f"{folder}/{name}" for name in ENTITY_SCHEMAS}
    for name, path in paths.items():
        typed_entities(docs, name).write.parquet(path)
    return paths


REFERENCE_COLUMNS = [
    "doc_id", "entity_type", "id", "number", "source", "name", "ticker", "type", "description", "region",
    "created_datetime", "opened_datetime", "closed_datetime", "listed_datetime", "delisted_datetime", "details",
    "open", "high", "low", "close", "volume", "asset_id", "datetime", "modified_datetime",
]


def load_reference_tables(docs: DataFrame) -> DataFrame:
    """The written tables of all types in one, columns of other types null."""
    out = None
    for path in write_reference_tables(docs).values():
        table = docs.sparkSession.read.parquet(path)
        out = table if out is None else out.unionByName(table, allowMissingColumns=True)
    return out.select(*REFERENCE_COLUMNS)


def json_columns(docs: DataFrame, column: str = "body", key: str = "doc_id") -> DataFrame:
    """Decode a JSON text column where it starts with '{' or '['; keep other text.

    Reports whether each value decoded, its JSON type and its number of
    distinct keys or elements.
    """
    ensure_json_settings(docs.sparkSession)
    text = F.col(column)
    looks = text.startswith("{") | text.startswith("[")
    df = docs.withColumn("_v", F.when(looks, J.parse(text)))
    v = F.col("_v")
    decoded = v.isNotNull()
    is_obj = decoded & J.text_is_object(text)
    is_arr = decoded & J.text_is_array(text)
    compact = F.to_json(v)
    n_items = F.when(is_obj, F.size(F.json_object_keys(compact))).when(is_arr, F.json_array_length(compact))
    return df.select(
        key,
        decoded.alias("decoded"),
        F.when(is_obj, F.lit("object")).when(is_arr, F.lit("array")).alias("json_type"),
        n_items.cast("int").alias("n_items"),
    )
