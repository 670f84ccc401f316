"""Time grids: run slots, trailing bar labels and the dense trading calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbar.functions.times import add_minutes, floor_minute, hhmmss, instant_to_wall, minute_of_day
from tickbar.spec import DEFAULT_SPEC, MarketSpec


def slot_of(interval_start, spec: MarketSpec = DEFAULT_SPEC):
    """Slot of a scheduler interval start: market clock, one step later, seconds dropped."""
    local = instant_to_wall(interval_start, spec.time_zone)
    return floor_minute(add_minutes(local, spec.step_minutes))


def assign_slots(runs: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Each scheduler run's five-minute market-clock slot; null stays null."""
    return runs.select("run_id", slot_of(F.col("interval_start"), spec).alias("slot"))


def with_slot(runs: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    return runs.withColumn("slot", slot_of(F.col("interval_start"), spec))


def observed_slot(observed_at, spec: MarketSpec = DEFAULT_SPEC):
    """Slot in which an instant falls: market clock, floored to the step."""
    minute = floor_minute(instant_to_wall(observed_at, spec.time_zone))
    return add_minutes(minute, -F.pmod(minute_of_day(minute), F.lit(spec.step_minutes)))


def schedule_delays(runs: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """How late each run started, and whether a run of a later slot had started before it.

    Runs without an interval take the slot in which they started.  The
    earliest start of all later slots comes from the slots of the same day
    and from the days after it, so no window holds more than one row per slot
    of a day, or one row per day.
    """
    started = observed_slot(F.col("started_at"), spec)
    runs = runs.select(
        "run_id", "started_at", F.coalesce(slot_of(F.col("interval_start"), spec), started).alias("slot"),
        started.alias("started_slot"),
    )
    slots = runs.groupBy("slot").agg(F.min("started_at").alias("first")).withColumn("day", F.to_date("slot"))
    days = slots.groupBy("day").agg(F.min("first").alias("first"))
    days = days.select("day", F.min("first").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)).alias("next_days"))
    same_day = Window.partitionBy("day").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("next_slots", F.min("first").over(same_day)).join(days, "day")
    overtaken = F.least("next_slots", "next_days") < F.col("started_at")
    return runs.join(slots.select("slot", "next_slots", "next_days"), "slot").select(
        "run_id", "slot", "started_slot",
        F.timestamp_diff("MINUTE", F.col("slot"), F.col("started_slot")).alias("minutes_late"),
        F.coalesce(overtaken, F.lit(False)).alias("overtaken"),
    )


def trailing_labels(slots: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Each slot expanded to itself and the labels before it, one step apart."""
    k = F.sequence(F.lit(0), F.lit(spec.bars_per_run - 1))
    return (
        slots.select("slot")
        .distinct()
        .select("slot", F.explode(k).alias("k"))
        .select("slot", "k", add_minutes(F.col("slot"), -F.col("k") * spec.step_minutes).alias("label"))
    )


def calendar_span(today: dt.date, spec: MarketSpec = DEFAULT_SPEC) -> tuple[dt.date, dt.date]:
    """First and last date of the dense calendar around ``today``."""
    if spec.calendar_years_back < 0 or spec.calendar_years_forward < 0:
        raise ValueError("calendar span must not be negative")
    start = dt.date(today.year - spec.calendar_years_back, 1, 1)
    end = dt.date(today.year + spec.calendar_years_forward, 12, 31)
    if end < start:
        raise ValueError("calendar end precedes its start")
    return start, end


def build_calendar(
    spark: SparkSession, sessions: DataFrame, today: dt.date, spec: MarketSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per date of the span: open flag and the session's local open time.

    Dates come from a distributed range, not a driver-side list; the sessions
    table is joined by date (it holds at most one row per open day).
    """
    start, end = calendar_span(today, spec)
    days = (end - start).days + 1
    dates = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("market_date"))
    opens = sessions.select("market_date", "open_at").where(F.col("market_date").between(F.lit(start), F.lit(end)))
    joined = dates.join(opens, on="market_date", how="left")
    is_open = F.col("open_at").isNotNull()
    return joined.select(
        "market_date",
        F.when(is_open, 1).otherwise(0).cast("int").alias("is_market_open"),
        F.when(is_open, hhmmss(F.col("open_at"))).alias("market_open_time"),
    )
