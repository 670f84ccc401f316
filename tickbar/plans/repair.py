"""Repair of stored bars that keep history days from being exported."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbar.functions.text import strip
from tickbar.functions.times import add_minutes, wall_literal
from tickbar.operators.bars import resample_ohlcv
from tickbar.operators.cleaning import with_partitions
from tickbar.operators.keyed import BAR_KEY, HISTORY_COLUMNS, OHLCV
from tickbar.operators.reconcile import latest_collected
from tickbar.plans.collection import collect_bars
from tickbar.spec import DEFAULT_SPEC, MarketSpec

log = logging.getLogger(__name__)

#: A bar's values from the one that decides between versions to the last.
RANKED = ["close_price", "volume", "open_price", "high_price", "low_price"]


def sound(bar: str = "") -> Column:
    """Whether a bar has a close above 0 and no negative volume."""
    close, volume = F.col(f"{bar}close_price"), F.col(f"{bar}volume")
    return F.coalesce((close > 0) & (volume.isNull() | (volume >= 0)), F.lit(False))


def best_versions(history: DataFrame) -> DataFrame:
    """Each bar key once with ``best``, its latest sound version, or null if it has none.

    A key without a code or a time names no bar, so none of its versions is sound.
    """
    named = F.col("asset_code").isNotNull() & F.col("market_time").isNotNull()
    version = F.when(sound() & named, F.struct("created_at", *RANKED))
    return history.groupBy(*BAR_KEY).agg(F.max(version).alias("best"))


def responses_for(responses: DataFrame, bars: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Responses of the slots that recompute one of ``bars``."""
    steps = F.explode(F.sequence(F.lit(0), F.lit(spec.bars_per_run - 1))).alias("step")
    slots = bars.select("asset_code", "market_time", steps).select(
        F.col("asset_code").alias("_code"),
        add_minutes(F.col("market_time"), F.col("step") * spec.step_minutes).alias("_slot"),
    )
    return responses.join(slots, (strip(F.col("asset_code")) == F.col("_code")) & (F.col("slot") == F.col("_slot")), "left_semi")


def quotes_for(quotes: DataFrame, bars: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Quotes of the assets and days of ``bars``; a bar's first minutes may lie on the day before."""
    first = add_minutes(F.col("market_time"), 1 - spec.bucket_minutes)
    day = F.explode(F.array_distinct(F.array(*[F.date_format(t, "yyyyMMdd") for t in (F.col("market_time"), first)])))
    days = bars.select(F.col("asset_code").alias("_code"), day.alias("_day")).distinct()
    same = (strip(F.col("asset_code")) == F.col("_code")) & (F.substring(strip(F.col("cntr_tm")), 1, 8) == F.col("_day"))
    return quotes.join(days, same, "left_semi")


def repair_history(
    store, name: str, history: DataFrame, responses: DataFrame, calendar: DataFrame, pages: DataFrame,
    universe: DataFrame, quotes: DataFrame, as_of, spec: MarketSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Store ``history`` with one sound row per bar as table ``name``, and return it.

    A bar without a sound version takes the polled feed's, else the pushed
    feed's; ``source`` says where each row is from.  Bars that neither feed can
    fill are left out, and their rows go to table ``<name>_quarantine``.  Only
    responses and quotes that can hold a broken bar are parsed.
    """
    versions = store.materialize(best_versions(history))
    broken = versions.where("best is null").select(*BAR_KEY)
    bars = broken.where("asset_code is not null and market_time is not null")
    polled = latest_collected(collect_bars(responses_for(responses, bars, spec), calendar, pages, universe, as_of, spec))
    pushed = resample_ohlcv(quotes_for(quotes, bars, spec), spec)
    at = ["asset_code", "market_time"]
    filled = (
        broken.join(polled.where(sound()).select(*at, F.struct(*OHLCV).alias("polled")), at, "left")
        .join(pushed.where(sound()).select(*at, F.struct(*OHLCV).alias("pushed")), at, "left")
        .select(*BAR_KEY, F.coalesce("polled", "pushed").alias("bar"),
                F.when(F.col("polled").isNotNull(), "polled").otherwise("pushed").alias("source"))
    )
    filled = store.materialize(filled)
    kept = versions.where("best is not null").select(
        *BAR_KEY, *[F.col(f"best.{c}").alias(c) for c in [*OHLCV, "created_at"]], F.lit("history").alias("source")
    )
    new = filled.where("bar is not null").select(*BAR_KEY, "bar.*", wall_literal(as_of).alias("created_at"), "source")
    columns = [*HISTORY_COLUMNS, "source"]
    store.create_partitioned(name, with_partitions(kept.unionByName(new)).select(*columns))

    lost = filled.where("bar is null").select(*[F.col(c).alias(f"_{c}") for c in BAR_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BAR_KEY]
    count = store.write_report(f"{name}_quarantine", history.join(lost, same, "left_semi"))
    log.info("rows of bars that could not be repaired: %d", count)
    return store.read(name).select(*columns)
