"""Daily performance of assets and of the trades made in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.text import strip


def clean_trades(trades: DataFrame) -> DataFrame:
    """Each executed trade once, with a trimmed code and a signed quantity.

    Reports delivered twice count once.  Cancelled trades (quantity 0), trades
    without a price and sides other than buy and sell are left out.
    """
    side = F.upper(strip(F.col("side")))
    sign = F.when(side == "BUY", 1).when(side == "SELL", -1)
    return (
        trades.dropDuplicates(["trade_id"])
        .select(
            "trade_id",
            "traded_at",
            strip(F.col("asset_code")).alias("asset_code"),
            F.to_date("traded_at").alias("day"),
            (sign * F.col("quantity")).alias("shares"),
            "price",
        )
        .where("shares <> 0 and price is not null and asset_code is not null")
    )


def performance_mart(history: DataFrame, trades: DataFrame) -> DataFrame:
    """Per asset and day: last close, its return, the day's trades and the result to date.

    ``position`` is the sum of all shares bought less those sold so far; it is
    negative when more was sold than held.  ``result`` is all cash received less
    all cash paid so far plus the position at the last known close; it is null
    while no close is known.  Days without bars and without trades give no row.
    """
    closes = (
        history.where("close_price > 0 and market_time is not null and asset_code is not null")
        .groupBy("asset_code", F.to_date("market_time").alias("day"))
        .agg(F.max(F.struct("market_time", "created_at", "close_price"))["close_price"].alias("close_price"))
    )
    bought = F.col("shares") > 0
    value = F.col("shares") * F.col("price")
    daily = clean_trades(trades).groupBy("asset_code", "day").agg(
        F.count("*").alias("trades"),
        F.sum(F.when(bought, F.col("shares")).otherwise(0)).alias("bought"),
        F.sum(F.when(bought, 0).otherwise(-F.col("shares"))).alias("sold"),
        F.sum(value).alias("paid"),
    )
    # A window holds one row per day of one asset.
    by_day = Window.partitionBy("asset_code").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    rows = closes.join(daily, ["asset_code", "day"], "full").fillna(0, ["trades", "bought", "sold", "paid"])
    last_close = F.last("close_price", ignorenulls=True)
    position = F.sum(F.col("bought") - F.col("sold")).over(so_far)
    return rows.select(
        "asset_code",
        "day",
        "close_price",
        (F.col("close_price") / last_close.over(before) - 1).alias("day_return"),
        "trades",
        "bought",
        "sold",
        position.alias("position"),
        (position * last_close.over(so_far) - F.sum("paid").over(so_far)).alias("result"),
    )
