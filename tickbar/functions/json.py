"""JSON inspection on VARIANT values.

Bodies are parsed once with ``try_parse_json``; the variant keeps exact JSON
types, so null, false, 0, "" and [] stay distinguishable.  Structural tests
use casts (an array casts to ``array<variant>``, an object to a map) because
``schema_of_variant`` renders the type of the whole value and is only used on
scalars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# JSON's insignificant white space.
_JSON_SPACE = " \t\n\r"


# Stands after the text, so that text after the first JSON value shows.
_END = "end of text"


def parse(col: Column) -> Column:
    """Variant of the JSON text, or null when it is not valid JSON as a whole.

    The parser stops after the first value.  The text is therefore parsed as
    the first of two elements: anything after its value breaks that array.
    """
    both = F.try_parse_json(F.concat(F.lit("["), col, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def kind(v: Column) -> Column:
    """Type name of a variant: OBJECT<...>, ARRAY<...>, STRING, VOID, ..."""
    return F.schema_of_variant(v)


def text_is_object(text: Column) -> Column:
    """For valid JSON text: true when the value is an object."""
    return F.substring(F.ltrim(text, F.lit(_JSON_SPACE)), 1, 1) == F.lit("{")


def text_is_array(text: Column) -> Column:
    return F.substring(F.ltrim(text, F.lit(_JSON_SPACE)), 1, 1) == F.lit("[")


def as_array(v: Column) -> Column:
    """Elements of an array value; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """Members of an object value as a map; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def member(v: Column, key: str) -> Column:
    """Value under a top-level key as a variant; SQL null when absent."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.variant_get(v, f"$['{escaped}']", "variant")


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def is_number(v: Column) -> Column:
    """True for a JSON number."""
    return kind(v).rlike(_NUMERIC)


def is_zero_like(v: Column) -> Column:
    """JSON null, numeric zero or the string "0" (a scalar test)."""
    k = kind(v)
    return (
        F.is_variant_null(v)
        | (k.rlike(_NUMERIC) & (as_double(v) == 0))
        | ((k == "STRING") & (as_text(v) == "0"))
    )


def is_empty_like(v: Column) -> Column:
    """Absent, null, false, 0, "", [] or {}: the values Python treats as falsy."""
    filled = F.try_variant_get(v, "$[0]", "variant").isNotNull()
    arr = as_array(v)
    obj = as_object(v)
    k = kind(v)
    scalar_empty = (
        F.is_variant_null(v)
        | ((k == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | (k.rlike(_NUMERIC) & (as_double(v) == 0))
        | ((k == "STRING") & (as_text(v) == ""))
    )
    return (
        F.when(v.isNull(), F.lit(True))
        .when(filled, F.lit(False))
        .when(arr.isNotNull(), F.size(arr) == 0)
        .when(obj.isNotNull(), F.size(obj) == 0)
        .otherwise(scalar_empty)
    )


def object_records(array_value: Column) -> Column:
    """The JSON-object elements of an array value, with 0-based positions.

    Returns ``array<struct<pos:int, record:map<string,string>>>``; other
    elements are dropped but still counted in ``pos``.  Strings keep their
    exact text, JSON null becomes null and other values compact JSON text.
    Null when the value is not an array.
    """
    elements = as_array(array_value)
    indexed = F.transform(
        elements,
        lambda x, i: F.struct(i.alias("pos"), F.try_variant_get(x, "$", "map<string,string>").alias("record")),
    )
    return F.filter(indexed, lambda e: e["record"].isNotNull())


def has_bare_fraction(text: Column) -> Column:
    """True when a member may be an unquoted number with a fraction or exponent.

    ``from_json`` may write such a number as text with an exponent that the JSON
    text lacks.
    """
    return text.rlike(r":[ \t\r\n]*+-?[0-9]++[.eE]")


def object_fields(array_value: Column, list_of_fields: Column, fields: list[str]) -> Column:
    """Like ``object_records``, with only ``fields`` of each object, as a struct of texts.

    ``list_of_fields`` is the same array read by ``from_json`` as an array of
    such structs, which is much cheaper than a variant's members.  Where it is
    null, as with an element that is no object, the variant gives the records.
    """
    one = f"struct<{', '.join(f'{f}: string' for f in fields)}>"
    records = F.coalesce(list_of_fields, F.transform(as_array(array_value), lambda x: F.try_variant_get(x, "$", one)))
    indexed = F.transform(records, lambda x, i: F.struct(i.alias("pos"), x.alias("record")))
    return F.filter(indexed, lambda e: e["record"].isNotNull())


def written_objects(array_value: Column, list_text: Column) -> Column:
    """The JSON-object elements of an array value as the text writes them, with 0-based positions.

    ``list_text`` is the JSON text of the same array.  Returns
    ``array<struct<pos:int, text:string>>``; other elements are dropped but
    still counted in ``pos``.
    """
    flags = F.transform(as_array(array_value), is_object)
    both = F.arrays_zip(F.from_json(list_text, "array<string>").alias("text"), flags.alias("is_object"))
    indexed = F.transform(both, lambda e, i: F.struct(i.alias("pos"), e["text"].alias("text"), e["is_object"].alias("is_object")))
    return F.transform(F.filter(indexed, lambda e: e["is_object"]), lambda e: F.struct(e["pos"].alias("pos"), e["text"].alias("text")))


def last_values(members: Column) -> Column:
    """A parsed map without repeated keys: of each the last value counts."""
    keys = F.map_keys(members)
    last = F.filter(F.map_entries(members), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), members).otherwise(F.map_from_entries(last))
