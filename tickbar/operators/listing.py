"""Listings of a table by an optional filter, order and limit.

Filter values are bound as literals, never spliced into query text, so a value
that looks like SQL is compared as the text it is.
"""

from __future__ import annotations

import datetime as dt
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.times import wall_literal
from tickbar.session import run_folder

_COMPARE = {
    "=": operator.eq, "<>": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
}


@dataclass(frozen=True)
class Listing:
    """One request; a part that is not given has no effect."""

    #: (column, comparison, value); all must hold, and null columns never match.
    where: tuple[tuple[str, str, object], ...] = ()
    #: (column, descending); nulls come last either way.
    order: tuple[tuple[str, bool], ...] = ()
    limit: int | None = None


def _value(value) -> Column:
    return wall_literal(value) if isinstance(value, dt.datetime) else F.lit(value)


def _sort_columns(rows: DataFrame, listing: Listing) -> list[Column]:
    """The requested order, then all columns, so that only equal rows tie."""
    asked = [F.col(c).desc_nulls_last() if down else F.col(c).asc_nulls_last() for c, down in listing.order]
    return asked + [F.col(c).asc_nulls_last() for c in rows.columns]


def matching_rows(target: DataFrame, listing: Listing) -> DataFrame:
    """Rows that the filter of ``listing`` lets through."""
    for column, compare, value in listing.where:
        target = target.where(_COMPARE[compare](F.col(column), _value(value)))
    return target


def ranked_rows(target: DataFrame, listing: Listing) -> DataFrame:
    """The listed rows behind their ``rank`` from 1; it is null without an order.

    A limited listing ranks no more rows than its limit.  An unlimited one is
    cut into ranges of the order, which are ranked side by side and shifted by
    the number of rows before them.
    """
    rows = matching_rows(target, listing)
    if not listing.order:
        rows = rows if listing.limit is None else rows.limit(listing.limit)
        return rows.select(F.lit(None).cast("long").alias("rank"), "*")
    order = _sort_columns(target, listing)
    if listing.limit is not None:
        rows = rows.orderBy(*order).limit(listing.limit)
        return rows.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "*")
    path = run_folder(target.sparkSession, "listing")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = target.sparkSession.read.parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").count().select("_range", F.sum("count").over(earlier).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranges.withColumn("_place", place).join(F.broadcast(before), "_range")
        .select((F.col("_place") + F.coalesce("_before", F.lit(0))).alias("rank"), *target.columns)
    )


def answer_listings(target: DataFrame, listings: dict[int, Listing]) -> DataFrame:
    """All rows of every listing behind the number of its ``request`` and their ``rank``."""
    answers = [
        ranked_rows(target, listing).select(F.lit(number).cast("int").alias("request"), "*")
        for number, listing in listings.items()
    ]
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return out
