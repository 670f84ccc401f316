"""Plans to refill missing bars with as few collection requests as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbar.functions.times import add_minutes, floor_minute, minute_of_day
from tickbar.spec import DEFAULT_SPEC, MarketSpec


def _requests(missing: Column, labels: Column, reach: int) -> Column:
    """Requests (minute of day, labels recovered) that cover the sorted ``missing`` minutes.

    A minute that the last request does not reach gets the latest request that
    still recovers it, which leaves the most room for the minutes after it.
    """

    def step(plan: Column, minute: Column) -> Column:
        last = F.get(plan, F.size(plan) - 1)
        latest = F.array_max(F.filter(labels, lambda x: x <= minute + reach))
        one_more = F.struct(last["at"].alias("at"), (last["recovers"] + 1).alias("recovers"))
        new = F.struct(latest.alias("at"), F.lit(1).alias("recovers"))
        return F.when(
            F.coalesce(minute <= last["at"], F.lit(False)),
            F.concat(F.slice(plan, 1, F.greatest(F.size(plan) - 1, F.lit(0))), F.array(one_more)),
        ).otherwise(F.concat(plan, F.array(new)))

    return F.aggregate(missing, F.array().cast("array<struct<at:int,recovers:int>>"), step)


def plan_backfill(history: DataFrame, calendar: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """The fewest requests that recover every label an asset misses on an open day.

    Days are the calendar's open days between the first and the last bar of
    ``history``.  A request for a slot recovers the slot's label and those of
    the trailing bars.  ``recovers`` counts labels that no earlier request of
    the plan recovers.  Complete days give no rows.
    """
    labels = F.array(*[F.lit(m) for m in spec.session_labels()])
    day = F.to_date("market_time")
    span = history.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    # One row that holds the open days: at most one date per calendar row.
    days = (
        calendar.where("is_market_open = 1").join(F.broadcast(span), F.col("market_date").between(F.col("first"), F.col("last")))
        .agg(F.sort_array(F.collect_set("market_date")).alias("days"))
    )
    assets = history.select("asset_code").where("asset_code is not null").distinct()
    wanted = assets.join(F.broadcast(days)).select("asset_code", F.explode("days").alias("day"))
    time = F.col("market_time")
    present = (
        history.where((time == floor_minute(time)) & minute_of_day(time).isin(*spec.session_labels()))
        .groupBy("asset_code", day.alias("day"))
        .agg(F.collect_set(minute_of_day(time)).alias("present"))
    )
    missing = F.array_except(labels, F.coalesce("present", F.array().cast("array<int>")))
    reach = (spec.bars_per_run - 1) * spec.step_minutes
    plan = (
        wanted.join(present, ["asset_code", "day"], "left")
        .select("asset_code", "day", F.inline(_requests(missing, labels, reach)))
    )
    slot = add_minutes(F.col("day").cast("timestamp_ntz"), F.col("at"))
    return plan.select("asset_code", slot.alias("slot"), "recovers")
