"""Dimension refreshes: the asset master and the trading calendar."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.functions.times import add_minutes
from tickbar.operators.gates import refresh_due_gate
from tickbar.operators.grid import build_calendar
from tickbar.operators.master import (
    analyze_listing_pages,
    duplicate_codes,
    flag_records,
    latest_pages,
    master_snapshot,
    refreshes,
    snapshot_summary,
)
from tickbar.spec import DEFAULT_SPEC, MarketSpec
from tickbar.store import EmptySnapshotError
from tickbar.functions.times import wall_literal

log = logging.getLogger(__name__)


def refresh_asset_master(store, pages: DataFrame, universe: DataFrame, as_of, name: str = "asset_master") -> DataFrame:
    """Build the master snapshot from landed listings and replace the stored master.

    Logs fetched, prepared, skipped and target counts and the codes listed
    more than once.  An empty snapshot raises and the stored master stays.
    """
    totals = snapshot_summary(pages, universe).agg(
        *[F.sum(c).alias(c) for c in ("fetched", "prepared", "skipped", "targets")]
    ).first()
    log.info("asset master counts: %s", totals.asDict() if totals else {})
    snapshot = master_snapshot(pages, universe, as_of)
    stored = store.replace(name, snapshot)
    duplicates = store.write_report(f"{name}_duplicates", duplicate_codes(stored))
    log.warning("asset codes listed more than once: %d; see %s_duplicates", duplicates, name)
    return stored


def schedule_master_snapshots(
    runs: DataFrame, calendar: DataFrame, pages: DataFrame, universe: DataFrame, spec: MarketSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Gate every scheduler run and build the snapshot each allowed run fetched.

    A run's listing is the pages fetched from its slot up to five minutes later.
    The window is matched by equi-joining on the two grid buckets a window can
    touch, then filtering the exact range, so no run-by-page product is formed.
    Returns (decisions, snapshots); runs with an empty snapshot give no rows.
    """
    decisions = refresh_due_gate(runs, calendar, refreshes(pages), spec)
    allowed = decisions.where("allowed").select("run_id", "slot")
    width = spec.step_minutes

    def bucket(c):
        epoch_min = F.floor(F.timestamp_diff("MINUTE", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c) / width)
        return epoch_min.cast("long")

    runs_b = allowed.select("run_id", "slot", F.explode(F.array(bucket(F.col("slot")), bucket(F.col("slot")) + 1)).alias("_b"))
    analyzed = analyze_listing_pages(pages).withColumn("_b", bucket(F.col("fetched_at")))
    in_window = analyzed.join(runs_b, "_b").where(
        (F.col("fetched_at") >= F.col("slot")) & (F.col("fetched_at") < add_minutes(F.col("slot"), width))
    )
    latest = latest_pages(in_window, ["run_id", "slot"])
    rows = latest.select("run_id", "slot", F.inline_outer("prepared")).where(F.col("pos").isNotNull())
    flagged = flag_records(rows, universe)
    snapshots = flagged.select(
        "run_id", "asset_type", "asset_code", "asset_name", "is_target", F.col("slot").alias("updated_at")
    )
    return decisions, snapshots


def run_asset_master_schedule(
    store, runs: DataFrame, calendar: DataFrame, pages: DataFrame, universe: DataFrame,
    spec: MarketSpec = DEFAULT_SPEC, name: str = "asset_master",
) -> DataFrame:
    """Replay the daily refresh: log every gate decision, keep each accepted snapshot.

    ``<name>_versions`` holds the master of every accepted run, one partition
    each, and the stored master shows the latest of them.
    """
    decisions, snapshots = schedule_master_snapshots(runs, calendar, pages, universe, spec)
    count = store.write_report(f"{name}_decisions", decisions)
    log.info("asset master gate: %d runs judged; see %s_decisions", count, name)
    kept = store.materialize(snapshots)
    last = kept.agg(F.max_by("run_id", F.struct("updated_at", "run_id")).alias("run_id"))
    masters = kept.select(
        "asset_type", "asset_code", "asset_name", F.lit(1).alias("is_tradable"), "is_target",
        F.col("updated_at").alias("created_at"), "updated_at", "run_id",
    )
    try:
        versions = store.replace(f"{name}_versions", masters, partition_by=["run_id"])
        store.replace(name, versions.join(last, "run_id", "left_semi").drop("run_id"))
    except EmptySnapshotError:
        log.warning("no accepted asset-master snapshot; the stored master stays")
    return kept


def load_market_calendar(
    spark: SparkSession, store, sessions: DataFrame, today: dt.date, as_of, spec: MarketSpec = DEFAULT_SPEC,
    name: str = "market_calendar",
) -> DataFrame:
    """Build the dense calendar, replace the stored one and report its span and counts."""
    stored = replace_calendar(spark, store, sessions, today, as_of, spec, name)
    summary = stored.agg(
        F.min("market_date").alias("start_date"),
        F.max("market_date").alias("end_date"),
        F.count("*").alias("rows"),
        F.count_if(F.col("is_market_open") == 1).alias("open_days"),
        F.count_if(F.col("is_market_open") != 1).alias("closed_days"),
    )
    log.info("calendar: %s", summary.first().asDict())
    return summary


def replace_calendar(
    spark: SparkSession, store, sessions: DataFrame, today: dt.date, as_of, spec: MarketSpec = DEFAULT_SPEC,
    name: str = "market_calendar",
) -> DataFrame:
    """Replace the stored calendar with a fresh snapshot; an empty one keeps the old rows."""
    stamp = wall_literal(as_of)
    snapshot = build_calendar(spark, sessions, today, spec).withColumn("created_at", stamp).withColumn("updated_at", stamp)
    if not store.replace_or_keep(name, snapshot):
        log.warning("calendar snapshot empty; stored calendar kept")
    return store.read(name)
