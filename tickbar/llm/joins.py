"""Joins whose keys may be shared by a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that may be broadcast, at most.
HOT_KEYS = 1 << 16


def join_spread(rows: DataFrame, table: DataFrame, key: str, rows_of: str) -> DataFrame:
    """``rows`` left-joined with ``table``, in which ``key`` is unique and not null.

    ``rows_of`` is the column of ``table`` that says how many rows have a key;
    it is left out of the result.  A key with more than one in 2**16 of all
    rows is looked up by broadcast, and there are at most 2**16 of those, so
    its rows stay where they are.  The others are shuffled.  Both inputs are
    read more than once and should be stored tables.
    """
    total = table.agg(F.sum(rows_of)).first()[0] or 0
    often = F.col(rows_of) > total // HOT_KEYS
    hot = F.broadcast(table.where(often).drop(rows_of))
    rare = table.where(~often).drop(rows_of)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rare, key, "left"))
