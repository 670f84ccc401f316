"""Ranges that prices will keep to, learned from the bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.times import add_minutes
from tickbar.operators.signals import latest_bars

#: Larger moves are errors in the data: the exchange stops an asset at 30% a day.
DAILY_LIMIT = 0.3
#: Weight of all assets' usual move in that of one asset, in observations.
POOLED_WEIGHT = 10
#: Usual move, and multiple of it that the range spans, while nothing is known.
FIRST_MOVE, FIRST_MULTIPLE = 0.01, 2.0
#: Moves are added up as whole millionths, so sums do not depend on their order.
UNIT = 1_000_000


def forecast_bands(history: DataFrame, minutes: int = 30, share: float = 0.9) -> DataFrame:
    """Per bar after the first day, the range that should hold the close ``minutes`` later.

    An asset's usual move is the mean size of its moves over ``minutes`` on
    earlier days, drawn towards that of all assets while it has few.  The range
    spans a multiple of it, which is learned as well: the one that held
    ``share`` of all moves on earlier days.  Only earlier days count, so later
    bars change no row, and what is learned is one row per asset and day.
    """
    bars = latest_bars(history).select("asset_code", "market_time", "close_price", F.to_date("market_time").alias("day"))
    later = bars.select("asset_code", add_minutes(F.col("market_time"), -minutes).alias("market_time"),
                        F.col("close_price").alias("later"), F.col("day").alias("later_day"))
    size = F.abs(F.col("later") / F.col("close_price") - 1)
    moves = (
        bars.join(later, ["asset_code", "market_time"]).where(F.col("day") == F.col("later_day"))
        .select("asset_code", "day", size.alias("size")).where(F.col("size") <= DAILY_LIMIT)
        .select("asset_code", "day", F.round(F.col("size") * UNIT).cast("long").alias("move"))
    )
    per_day = moves.groupBy("asset_code", "day").agg(F.count("*").alias("n"), F.sum("move").alias("total"))

    # Moves of each day as multiples of their asset's mean that day, counted in steps of 0.05.
    step = F.ceil(20 * F.col("move") * F.col("n") / F.greatest("total", F.lit(1)))
    steps = moves.join(per_day, ["asset_code", "day"]).groupBy("day", step.alias("step")).agg(F.count("*").alias("count"))
    up = Window.partitionBy("day").orderBy("step")
    reached = F.sum("count").over(up) >= share * F.sum("count").over(Window.partitionBy("day"))
    multiples = steps.withColumn("reached", reached).where("reached").groupBy("day").agg(F.min("step").alias("step"))

    # One row per day: what all assets did on the days before it.
    days = bars.select("day").distinct()
    pooled = per_day.groupBy("day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.join(pooled, "day", "left").join(multiples, "day", "left").select(
        "day",
        F.coalesce(F.sum("total").over(before) / F.sum("n").over(before) / UNIT, F.lit(FIRST_MOVE)).alias("all_move"),
        F.coalesce(F.avg("step").over(before) / 20, F.lit(FIRST_MULTIPLE)).alias("multiple"),
        F.row_number().over(Window.orderBy("day")).alias("nth"),
    ).where("nth > 1")
    asset_before = Window.partitionBy("asset_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    own = bars.select("asset_code", "day").distinct().join(per_day, ["asset_code", "day"], "left").select(
        "asset_code", "day",
        F.coalesce(F.sum("n").over(asset_before), F.lit(0)).alias("n"),
        F.coalesce(F.sum("total").over(asset_before), F.lit(0)).alias("total"),
    )
    usual = (F.col("total") / UNIT + POOLED_WEIGHT * F.col("all_move")) / (F.col("n") + POOLED_WEIGHT)
    spans = own.join(known, "day").select("asset_code", "day", (1 + F.col("multiple") * usual).alias("span"))
    return bars.join(spans, ["asset_code", "day"]).select(
        "asset_code", "market_time", "close_price",
        (F.col("close_price") / F.col("span")).alias("lower"), (F.col("close_price") * F.col("span")).alias("upper"),
    )
