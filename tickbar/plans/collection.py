"""Bar collection from landed minute-chart responses, for any number of slots.

The plan: gate the distinct slots (calendar, session window, master
freshness), keep the responses of allowed slots, analyze each response inside
its row, choose one attempt per (slot, asset) in a partially aggregated
group-by, then keep target assets with their as-of listing type.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.text import strip
from tickbar.operators.bars import BAR_COLUMNS, chosen_outcomes
from tickbar.operators.cleaning import clean_universe
from tickbar.operators.gates import allowed_collection_slots
from tickbar.operators.master import listing_intervals, refreshes
from tickbar.operators.reports import collection_summary, error_samples
from tickbar.spec import DEFAULT_SPEC, MarketSpec
from tickbar.functions.times import wall_literal

log = logging.getLogger(__name__)

STAGE_COLUMNS = ["slot", "asset_type", "asset_code", "market_time", *BAR_COLUMNS, "created_at"]


def gated_responses(
    responses: DataFrame, calendar: DataFrame, pages: DataFrame, spec: MarketSpec = DEFAULT_SPEC
) -> DataFrame:
    """Responses of the slots both collection gates allow."""
    slots = allowed_collection_slots(responses.select("slot"), calendar, refreshes(pages), spec)
    return responses.join(slots, "slot", "left_semi")


def target_types(pages: DataFrame, universe: DataFrame) -> DataFrame:
    """Listing intervals of the target universe: small rows that say who is a target when, and its type."""
    intervals = listing_intervals(pages).join(clean_universe(universe), "asset_code", "left_semi")
    return intervals.withColumnRenamed("asset_code", "_code").where(F.col("asset_type").isNotNull())


def _valid_at_slot(code: Column) -> Column:
    return (code == F.col("_code")) & (F.col("slot") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("slot") < F.col("valid_to"))
    )


def target_responses(responses: DataFrame, types: DataFrame) -> DataFrame:
    """Responses of the assets that are targets at their slot; the others are dropped unparsed."""
    return responses.join(types, _valid_at_slot(strip(F.col("asset_code"))), "left_semi")


def target_outcomes(outcomes: DataFrame, types: DataFrame) -> DataFrame:
    """Outcomes of target assets, by trimmed code, with the ``asset_type`` they had at the slot."""
    outcomes = outcomes.withColumn("asset_code", strip(F.col("asset_code")))
    return outcomes.join(types, _valid_at_slot(F.col("asset_code"))).drop("_code", "valid_from", "valid_to")


def stage_rows(outcomes: DataFrame, as_of) -> DataFrame:
    """Stage rows (one per bar) of the target outcomes of ok assets."""
    bars = (
        outcomes.where(F.col("status") == "ok")
        .select("slot", "asset_type", "asset_code", F.inline_outer("bars"))
        .where(F.col("k").isNotNull())
    )
    return bars.where(F.col("status") == "bar").select(
        "slot",
        "asset_type",
        "asset_code",
        F.col("label").alias("market_time"),
        *BAR_COLUMNS,
        wall_literal(as_of).alias("created_at"),
    )


def collect_bars(
    responses: DataFrame,
    calendar: DataFrame,
    pages: DataFrame,
    universe: DataFrame,
    as_of,
    spec: MarketSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Up to seven trailing bars for every allowed slot and target asset."""
    types = target_types(pages, universe)
    wanted = target_responses(gated_responses(responses, calendar, pages, spec), types)
    return stage_rows(target_outcomes(chosen_outcomes(wanted, spec), types), as_of)


def bar_revisions(stage: DataFrame) -> DataFrame:
    """Each bar key's first staged version and every later slot that changed it.

    Ordered per bar key by slot; a version counts as a change when any OHLCV
    value differs, null-safe, from the previous slot that staged the key.
    """
    key = ["asset_type", "asset_code", "market_time"]
    w = Window.partitionBy(*key).orderBy("slot")
    df = stage.select(*key, *BAR_COLUMNS, "slot")
    same = F.lit(True)
    for c in BAR_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    df = df.withColumn("_keep", first | ~same)
    df = df.where("_keep").withColumn("revision", (F.row_number().over(w) - 1).cast("int"))
    return df.select(*key, *BAR_COLUMNS, "slot", "revision")


def run_collection(store, responses, calendar, pages, universe, as_of, spec: MarketSpec = DEFAULT_SPEC,
                   stage_name: str = "market_ohlcv_stage") -> DataFrame:
    """One collection job: gate, collect, log counts and samples, replace the stage.

    The chosen attempts are analyzed once and kept in the run's scratch
    folder; counters, error samples and the stage all read that copy.  An
    empty stage is refused and the stored stage kept.  Returns the stored
    stage as read back.
    """
    gated = gated_responses(responses, calendar, pages, spec)
    outcomes = store.materialize(chosen_outcomes(gated, spec))
    # Per-slot counters and error samples are kept as tables of the run (one
    # row per slot, a few per slot and kind); the log gets totals.
    store.replace_or_keep("collection_summary", collection_summary(outcomes, outcomes.select("slot"), spec))
    store.replace_or_keep("error_samples", error_samples(outcomes, spec))
    if store.exists("collection_summary"):
        totals = store.read("collection_summary").agg(
            *[F.sum(c).alias(c) for c in ("targets", "bars", "fetch_errors", "parse_errors", "missing_slots")]
        ).first()
        log.info("collection totals: %s", totals.asDict() if totals else {})
    if store.exists("error_samples"):
        log.info("error samples kept: %d", store.read("error_samples").count())
    stage = stage_rows(target_outcomes(outcomes, target_types(pages, universe)), as_of)
    if not store.replace_or_keep(stage_name, stage):
        log.warning("no bars collected; the stored stage is kept")
    return store.read(stage_name) if store.exists(stage_name) else stage.limit(0)
