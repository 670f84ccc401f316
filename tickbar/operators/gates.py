"""Schedule gates: trading day, session window, master refresh and freshness.

Each gate adds ``allowed`` and ``reason`` to a table of runs (or slots).  The
calendar is one row per date, so it is broadcast; refresh times reduce to a
per-day table before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbar.functions.times import midnight, minute_of_day
from tickbar.operators.asof import latest_at_or_before
from tickbar.spec import DEFAULT_SPEC, MarketSpec


def _calendar_lookup(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = calendar.select(
        F.col("market_date").alias("_cal_date"), F.col("is_market_open").alias("_cal_open"), F.lit(True).alias("_cal_row")
    )
    return slots.join(F.broadcast(cal), F.to_date(F.col("slot")) == F.col("_cal_date"), "left")


def _trading_day_reason() -> Column:
    return (
        F.when(F.col("slot").isNull(), F.lit("missing_schedule_slot"))
        .when(F.col("_cal_row").isNull(), F.lit("missing_calendar_row"))
        .when(~F.coalesce(F.col("_cal_open") == 1, F.lit(False)), F.lit("not_a_trading_day"))
    )


def _finish(df: DataFrame, reason: Column, allowed_reasons: tuple[str, ...], prefix: str = "") -> DataFrame:
    out = df.withColumn(f"{prefix}reason", reason)
    return out.withColumn(
        f"{prefix}allowed", F.coalesce(F.col(f"{prefix}reason").isin(*allowed_reasons), F.lit(False))
    )


def trading_day_gate(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open day, not a trading day, or missing from the calendar (rejected)."""
    df = _calendar_lookup(slots, calendar)
    reason = F.coalesce(_trading_day_reason(), F.lit("open"))
    return _finish(df, reason, ("open",)).drop("_cal_date", "_cal_open", "_cal_row")


def session_reason(spec: MarketSpec = DEFAULT_SPEC) -> Column:
    m = minute_of_day(F.col("slot"))
    return (
        F.when((m < spec.session_open) | (m > spec.session_close), F.lit("outside_market_window"))
        .when(m.between(spec.auction_start, spec.auction_end), F.lit("closing_duplicate_window_1521_1529"))
        .otherwise(F.lit("market_window"))
    )


def session_gate(slots: DataFrame, calendar: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """After the trading-day refusals: session window and closing-auction skip."""
    df = _calendar_lookup(slots, calendar)
    reason = F.coalesce(_trading_day_reason(), session_reason(spec))
    return _finish(df, reason, ("market_window",)).drop("_cal_date", "_cal_open", "_cal_row")


def with_last_refresh(slots: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Add ``last_refresh``: the latest refresh at or before each slot."""
    return latest_at_or_before(slots, "slot", refreshes, "refreshed_at", "last_refresh")


def _updated_today() -> Column:
    return F.coalesce(F.col("last_refresh") >= midnight(F.col("slot")), F.lit(False))


def refresh_due_reason(spec: MarketSpec = DEFAULT_SPEC) -> Column:
    m = minute_of_day(F.col("slot"))
    return (
        F.when(m == spec.master_refresh, F.lit("asset_master_schedule_0810"))
        .when(
            (m > spec.master_refresh) & (m <= spec.master_retry_until),
            F.when(_updated_today(), F.lit("asset_master_already_updated_today")).otherwise(
                F.lit("asset_master_retry_before_0900")
            ),
        )
        .otherwise(F.lit("outside_asset_master_window"))
    )


def refresh_due_gate(
    slots: DataFrame, calendar: DataFrame, refreshes: DataFrame, spec: MarketSpec = DEFAULT_SPEC
) -> DataFrame:
    """Whether the daily asset-master refresh should run in each slot."""
    df = with_last_refresh(_calendar_lookup(slots, calendar), refreshes)
    reason = F.coalesce(_trading_day_reason(), refresh_due_reason(spec))
    allowed = ("asset_master_schedule_0810", "asset_master_retry_before_0900")
    return _finish(df, reason, allowed).drop("_cal_date", "_cal_open", "_cal_row", "last_refresh")


def freshness_reason(spec: MarketSpec = DEFAULT_SPEC) -> Column:
    m = minute_of_day(F.col("slot"))
    return (
        F.when(F.col("slot").isNull(), F.lit("missing_schedule_slot"))
        .when(m < spec.session_open, F.lit("before_ohlcv_window_0900"))
        .when(F.col("last_refresh").isNull(), F.lit("no_asset_master_rows"))
        .when(_updated_today(), F.lit("asset_master_updated_today"))
        .otherwise(F.lit("asset_master_stale"))
    )


def freshness_gate(slots: DataFrame, refreshes: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether the master was refreshed on the slot's day at or before the slot."""
    df = with_last_refresh(slots, refreshes)
    return _finish(df, freshness_reason(spec), ("asset_master_updated_today",)).drop("last_refresh")


def schedule_decisions(
    slots: DataFrame, calendar: DataFrame, refreshes: DataFrame, spec: MarketSpec = DEFAULT_SPEC
) -> DataFrame:
    """Both branches of the intraday schedule for every run, each with its reason."""
    df = with_last_refresh(_calendar_lookup(slots, calendar), refreshes)
    day = _trading_day_reason()
    session = F.coalesce(day, session_reason(spec))
    fresh = freshness_reason(spec)
    ohlcv = F.when(session != "market_window", session).otherwise(fresh)
    master = F.coalesce(day, refresh_due_reason(spec))
    df = _finish(df, ohlcv, ("asset_master_updated_today",), "ohlcv_")
    df = _finish(df, master, ("asset_master_schedule_0810", "asset_master_retry_before_0900"), "master_")
    return df.drop("_cal_date", "_cal_open", "_cal_row", "last_refresh")


def allowed_collection_slots(
    slots: DataFrame, calendar: DataFrame, refreshes: DataFrame, spec: MarketSpec = DEFAULT_SPEC
) -> DataFrame:
    """Distinct slots that both the session gate and the freshness gate allow."""
    d = schedule_decisions(slots.select("slot").distinct(), calendar, refreshes, spec)
    return d.where("ohlcv_allowed").select("slot")
