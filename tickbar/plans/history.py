"""Bar history upkeep: staging, merging, replaying runs and streaming batches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.operators.bars import resample_ohlcv
from tickbar.operators.cleaning import with_partitions
from tickbar.operators.keyed import BAR_KEY, HISTORY_COLUMNS, OHLCV, merge_rows
from tickbar.operators.master import latest_listing_types
from tickbar.spec import DEFAULT_SPEC, MarketSpec
from tickbar.sources.lake import path_exists
from tickbar.store import day_values
from tickbar.functions.times import wall_literal

log = logging.getLogger(__name__)


def staged_quote_bars(quotes: DataFrame, pages: DataFrame, as_of, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Bars of the pushed quote feed ready to merge: type, audit time and partitions.

    The type is the code's latest listing record's, STOCK when never listed.
    """
    bars = resample_ohlcv(quotes, spec)
    types = latest_listing_types(pages)
    staged = bars.join(types, "asset_code", "left").withColumn(
        "asset_type", F.coalesce(F.col("asset_type"), F.lit("STOCK"))
    )
    staged = staged.withColumn("created_at", wall_literal(as_of))
    return with_partitions(staged).select(*HISTORY_COLUMNS)


def latest_staged(stage: DataFrame, order: list[str]) -> DataFrame:
    """Per bar key, the staged row that sorts last by ``order`` (the last writer)."""
    cols = [c for c in HISTORY_COLUMNS if c not in BAR_KEY and c not in ("partition_date", "partition_hour")]
    last = stage.groupBy(*BAR_KEY).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return with_partitions(last.select(*BAR_KEY, *[F.col(f"_r.{c}").alias(c) for c in cols])).select(*HISTORY_COLUMNS)


def replay(history: DataFrame, stage: DataFrame, order: list[str] = ["slot"]) -> DataFrame:
    """Fold every staged slot into the history: each key ends with its last writer's values."""
    return merge_rows(history, latest_staged(stage, order))


def replay_counts(history: DataFrame, stage: DataFrame, order: list[str] = ["slot"]) -> DataFrame:
    """Rows each merge of a sequential replay would affect, per merge step.

    Per bar key, each staged version is compared with the previous one (or with
    the history for the first): a first version of a key the history lacks is
    an insert, a differing version an update.  Counts are per step of ``order``.
    """
    hist = history.groupBy(*BAR_KEY).agg(F.collect_list(F.struct(*OHLCV)).alias("_h"))
    s = stage.select(*BAR_KEY, *OHLCV, *order).join(hist, BAR_KEY, "left")
    w = Window.partitionBy(*BAR_KEY).orderBy(*order)
    prev_same = F.lit(True)
    for c in OHLCV:
        prev_same = prev_same & F.col(c).eqNullSafe(F.lag(c).over(w))
    # A key may be stored more than once; only its rows that differ are updated.
    differing = F.size(F.filter("_h", lambda h: ~F.struct(*OHLCV).eqNullSafe(h)))
    first = F.row_number().over(w) == 1
    action = (
        F.when(first & F.col("_h").isNull(), F.lit("insert"))
        .when(first & (differing > 0), F.lit("update"))
        .when(~first & ~prev_same, F.lit("update"))
    )
    rows = F.when(first & (action == "update"), differing).when(action.isNotNull(), F.greatest(F.coalesce(F.size("_h"), F.lit(1)), F.lit(1)))
    marked = s.withColumn("_action", action).withColumn("_rows", rows)
    return marked.groupBy(*order).agg(
        F.count("*").alias("staged"),
        F.sum(F.when(F.col("_action") == "insert", F.col("_rows")).otherwise(0)).cast("long").alias("inserted"),
        F.sum(F.when(F.col("_action") == "update", F.col("_rows")).otherwise(0)).cast("long").alias("updated"),
    ).withColumn("affected", F.col("inserted") + 2 * F.col("updated"))


def stored_days(store, name: str, days: list) -> DataFrame:
    """The stored history of ``days`` alone; the other day partitions are not read.

    A bar's day follows from its label, so these are all rows that bars of the
    days can meet.
    """
    return store.read(name).where(F.col("partition_date").isin(days)).select(*HISTORY_COLUMNS)


def staged_days(stage: DataFrame) -> list:
    """Days of the staged bars, sorted."""
    return day_values(stage.select(F.to_date("market_time").alias("day")), "day")


def first_versions(store, name: str, stored: DataFrame, keys: DataFrame, days: list) -> DataFrame:
    """The rows that ``keys`` had before any batch of a stream changed them.

    They are kept by day beside the history when a key changes for the first
    time; a key that the history lacked is kept as such.  Rows already kept
    stay, so a repeated batch finds the same.  ``stored`` is the history of
    ``days``, which are the days of the keys.
    """
    path = store.path(f"{name}_first_versions")

    def kept() -> DataFrame:
        return store.spark.read.parquet(path).where(F.col("day").isin(days))

    new = keys.join(stored.withColumn("_stored", F.lit(True)), BAR_KEY, "left")
    if path_exists(store.spark, path):
        new = new.join(kept().select(*BAR_KEY), BAR_KEY, "left_anti")
    new = store.materialize(new.withColumn("day", F.to_date("market_time")))
    new.write.mode("append").partitionBy("day").parquet(path)
    if not path_exists(store.spark, path) or new.isEmpty() and not kept().take(1):
        return stored.limit(0)
    return kept().where("_stored").join(keys, BAR_KEY, "left_semi").select(*HISTORY_COLUMNS)


def apply_merge(
    store, name: str, staged: DataFrame, keep_first_created_at: bool = False, from_first_versions: bool = False
) -> dict:
    """Merge ``staged`` into the stored history, rewriting only the days that change.

    1. The day partitions of the staged bars are read and merged; no other
       partition is opened, so a merge of one slot costs one day of history.
    2. Counts come from the merged copy, before anything is written.
    3. Day partitions that the table lacks are created.
    4. Days with an insert or update are overwritten.

    With ``from_first_versions`` changed keys are merged with the rows they had
    before the first such merge, so several merges end as one merge of the last
    staged values would.
    """
    staged = store.materialize(staged)
    stored = stored_days(store, name, day_values(staged))
    merged = store.materialize(merge_rows(stored, staged, keep_first_created_at=keep_first_created_at))
    per_day = merged.groupBy("partition_date", "action").count().collect()
    counts = {"staged": staged.count()}
    for action, total in (("insert", "inserted"), ("update", "updated")):
        counts[total] = sum(r["count"] for r in per_day if r["action"] == action)
    counts["affected"] = counts["inserted"] + 2 * counts["updated"]
    touched = sorted({r["partition_date"] for r in per_day if r["action"] != "unchanged"})
    created = store.add_partitions(name, touched)
    log.info("merge into %s: %s; new day partitions %s; rewriting %d days", name, counts, created, len(touched))
    if touched:
        rows = merged.where(F.col("partition_date").isin(touched))
        if from_first_versions:
            keys = merged.where("action <> 'unchanged'").select(*BAR_KEY).distinct()
            first = first_versions(store, name, stored, keys, touched)
            others = stored_days(store, name, touched).join(keys, BAR_KEY, "left_anti").select(*HISTORY_COLUMNS)
            rows = merge_rows(
                others.unionByName(first), staged.join(keys, BAR_KEY, "left_semi"), keep_first_created_at=keep_first_created_at
            )
        store.overwrite_partitions(name, rows)
    return counts
