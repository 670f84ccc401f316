"""Broker number strings to doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbar.functions.text import strip

# Finite decimal with optional sign and exponent.  It rejects nan, inf, 1_000,
# hex floats and Java suffixes such as 1d that a plain cast would accept.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_number(col: Column) -> Column:
    """Parse one quote field: commas removed, outer white space trimmed.

    A sign in front of a plain decimal (no exponent) marks the direction
    against the previous close and is dropped: "-70,100" is 70100 while
    "-1e3" is -1000.  Anything that is not a finite decimal is null.
    """
    text = strip(F.replace(col, F.lit(","), F.lit("")))
    exponent = text.contains("e") | text.contains("E")
    unsigned = F.when(exponent, text).otherwise(F.ltrim(text, F.lit("+-")))
    value = F.when(text.rlike(_DECIMAL), unsigned.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parsed_number_text(text: Column) -> Column:
    """Value of already comma-free, trimmed number text; may be infinite (see ``finite``)."""
    exponent = text.contains("e") | text.contains("E")
    unsigned = F.when(exponent, text).otherwise(F.ltrim(text, F.lit("+-")))
    return F.when(text.rlike(_DECIMAL), unsigned.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when finite, else null."""
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def clean_columns(df, columns: dict[str, str]):
    """Add cleaned number columns ``{out: source}`` to a DataFrame, in stages.

    Each stage refers to the previous stage's column, so the optimizer keeps
    the trimmed text and the parsed value computed once per row instead of
    repeating them inside conditional branches.
    """
    staged = df
    for out, src in columns.items():
        staged = staged.withColumn(f"_{out}_text", strip(F.replace(F.col(src), F.lit(","), F.lit(""))))
    for out in columns:
        text = F.col(f"_{out}_text")
        exponent = text.contains("e") | text.contains("E")
        unsigned = F.when(exponent, text).otherwise(F.ltrim(text, F.lit("+-")))
        staged = staged.withColumn(f"_{out}_value", F.when(text.rlike(_DECIMAL), unsigned.try_cast("double")))
    for out in columns:
        value = F.col(f"_{out}_value")
        staged = staged.withColumn(out, F.when(F.abs(value) != F.lit(float("inf")), value))
    return staged.drop(*[f"_{o}_{k}" for o in columns for k in ("text", "value")])


def first_parsed(record: Column, aliases: tuple[str, ...]) -> Column:
    """First alias present in a string map whose value parses as a number."""
    return F.coalesce(*[clean_number(record.getItem(a)) for a in aliases])
