"""Keyed-table maintenance as pure DataFrame functions.

Plain Parquet tables have no MERGE, UPDATE or DELETE, so each mutation is a
function ``(target, changes) -> DataFrame``; writers then rewrite only the
partitions that changed.  Joins are equi-joins on the key, so a null key part
never matches; the optimizer broadcasts the change set when it is measured
small and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tickbar.functions.times import wall_literal

BAR_KEY = ["asset_type", "asset_code", "market_time"]
OHLCV = ["open_price", "high_price", "low_price", "close_price", "volume"]
HISTORY_COLUMNS = [
    "asset_type",
    "asset_code",
    "market_time",
    *OHLCV,
    "partition_date",
    "partition_hour",
    "created_at",
]


def _tag(df: DataFrame, prefix: str, key: list[str]) -> DataFrame:
    return df.select(*key, *[F.col(c).alias(prefix + c) for c in df.columns if c not in key])


def _values_equal(cols: list[str], a: str, b: str) -> Column:
    eq = F.lit(True)
    for c in cols:
        eq = eq & F.col(a + c).eqNullSafe(F.col(b + c))
    return eq


def merge_rows(
    target: DataFrame,
    staged: DataFrame,
    key: list[str] = BAR_KEY,
    compare: list[str] = OHLCV,
    columns: list[str] = HISTORY_COLUMNS,
    keep_first_created_at: bool = False,
) -> DataFrame:
    """Upsert ``staged`` into ``target`` by key, adding ``action``.

    A target row whose key is staged is ``unchanged`` when the compared values
    are null-safe equal, else ``update`` and takes every staged column
    (``created_at`` kept from the target when ``keep_first_created_at``).
    Staged keys the target lacks are ``insert``ed once.  Nothing is deleted and
    repeated target rows are each handled alike.
    """
    s = _tag(staged.select(*columns), "_s_", key).withColumn("_s_hit", F.lit(True))
    joined = target.select(*columns).join(s, key, "left")
    hit = F.coalesce(F.col("_s_hit"), F.lit(False))
    same = _values_equal(compare, "", "_s_")
    changed = hit & ~same
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        elif c == "created_at" and keep_first_created_at:
            out.append(F.col(c))
        else:
            out.append(F.when(changed, F.col("_s_" + c)).otherwise(F.col(c)).alias(c))
    updated = joined.select(
        *out, F.when(changed, F.lit("update")).otherwise(F.lit("unchanged")).alias("action")
    )
    inserts = staged.select(*columns).join(target.select(*key), key, "left_anti").withColumn(
        "action", F.lit("insert")
    )
    return updated.unionByName(inserts)


def merge_counts(merged: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows and the rows a merge affected; an update counts twice."""
    kinds = merged.select(F.col("action").alias("_k")).unionByName(staged.select(F.lit("staged").alias("_k")))
    m = kinds.agg(
        F.count_if(F.col("_k") == "staged").alias("staged"),
        F.count_if(F.col("_k") == "insert").alias("inserted"),
        F.count_if(F.col("_k") == "update").alias("updated"),
    )
    return m.select("staged", "inserted", "updated", (F.col("inserted") + 2 * F.col("updated")).alias("affected"))


def missing_partitions(staged: DataFrame, target: DataFrame, col: str = "partition_date") -> DataFrame:
    """Distinct staged partition dates the target lacks, with name and upper bound.

    Staged rows always carry a partition date (it derives from the bar key's
    market time), so no null filter is applied: it would be pushed below the
    staging aggregation and re-run its time parse.
    """
    need = staged.select(col).distinct()
    have = target.select(col).distinct()
    return need.join(have, col, "left_anti").select(
        col,
        F.concat(F.lit("p_"), F.date_format(F.col(col), "yyyy_MM_dd")).alias("partition_name"),
        F.date_add(F.col(col), 1).alias("upper_bound"),
    )


def append_rows(target: DataFrame, new: DataFrame, key: list[str] = BAR_KEY, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """Target rows as ``existing`` plus each new row ``appended`` or ``rejected``.

    A new row is rejected when a key part is null or the target has its key.
    """
    existing = target.select(*columns).withColumn("status", F.lit("existing"))
    have = target.select(*key).distinct().withColumn("_have", F.lit(True))
    incomplete = F.lit(False)
    for k in key:
        incomplete = incomplete | F.col(k).isNull()
    tagged = new.select(*columns).join(have, key, "left")
    status = F.when(incomplete | F.col("_have").isNotNull(), F.lit("rejected")).otherwise(F.lit("appended"))
    return existing.unionByName(tagged.select(*columns, status.alias("status")))


def lookup_rows(target: DataFrame, keys: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """Target rows whose key is one of ``keys``; repeats kept, null parts never match."""
    return target.join(keys.select(*key).distinct(), key, "left_semi")


def list_rows(
    target: DataFrame,
    code: str,
    since,
    limit: int = 100,
) -> DataFrame:
    """Rows of one asset from ``since`` on, newest first, at most ``limit``.

    The parameters are bound as literal values, never spliced into query text.
    """
    return (
        target.where((F.col("asset_code") == F.lit(code)) & (F.col("market_time") >= wall_literal(since)))
        .orderBy(F.col("market_time").desc(), F.col("created_at").desc_nulls_last())
        .limit(limit)
    )


def update_rows(
    target: DataFrame, changes: DataFrame, set_columns: list[str], key: list[str] = BAR_KEY
) -> DataFrame:
    """Set ``set_columns`` from ``changes`` on matching keys (nulls included); flag ``updated``."""
    c = _tag(changes.select(*key, *set_columns), "_c_", key).withColumn("_c_hit", F.lit(True))
    joined = target.join(c, key, "left")
    hit = F.coalesce(F.col("_c_hit"), F.lit(False))
    out = [
        F.when(hit, F.col("_c_" + col)).otherwise(F.col(col)).alias(col) if col in set_columns else F.col(col)
        for col in target.columns
    ]
    return joined.select(*out, hit.alias("updated"))


def delete_rows(target: DataFrame, keys: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """Target rows whose key is not a delete key; rows with a null key part stay."""
    return target.join(keys.select(*key).distinct(), key, "left_anti")


def upsert_rows(
    target: DataFrame, changes: DataFrame, supplied: list[str], key: list[str] = BAR_KEY,
    columns: list[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """Insert new keys; for existing keys overwrite only the ``supplied`` columns."""
    c = _tag(changes.select(*key, *supplied), "_c_", key).withColumn("_c_hit", F.lit(True))
    joined = target.select(*columns).join(c, key, "left")
    hit = F.coalesce(F.col("_c_hit"), F.lit(False))
    out = [
        F.when(hit, F.col("_c_" + col)).otherwise(F.col(col)).alias(col) if col in supplied else F.col(col)
        for col in columns
    ]
    kept = joined.select(*out)
    new = changes.select(*key, *supplied).join(target.select(*key), key, "left_anti")
    for col in columns:
        if col not in new.columns:
            new = new.withColumn(col, F.lit(None).cast(target.schema[col].dataType))
    return kept.unionByName(new.select(*columns))
