"""Backtest of the band strategy over the bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.operators.signals import latest_bars, signalled_bars


def backtest_signals(history: DataFrame, window: int = 20, width: float = 2.0) -> DataFrame:
    """One row per share bought on a band signal, with its sale and return.

    Each asset is traded alone and holds one share at most.  A signal comes at
    its bar's close and is traded on the asset's next bar, at the opening price
    or, where that is missing, at the close.  A share that is never sold has no
    sale, and its return is taken at the asset's last close.

    Whether a share is held follows from the last signal alone, so the trades
    are the signals that differ from the one before.
    """
    by_asset = Window.partitionBy("asset_code").orderBy("market_time")
    price = F.when(F.col("open_price") > 0, F.col("open_price")).otherwise(F.col("close_price"))
    whole = by_asset.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    signals = (
        signalled_bars(latest_bars(history), window, width)
        .select(
            "asset_code",
            "market_time",
            "signal",
            F.lead("market_time").over(by_asset).alias("at"),
            F.lead(price).over(by_asset).alias("price"),
            F.last("close_price").over(whole).alias("last_close"),
        )
        .where("signal is not null and at is not null")
    )
    before = F.coalesce(F.lag("signal").over(by_asset), F.lit("sell"))
    trades = signals.withColumn("before", before).where("signal <> before")
    sold_at, sell_price = (F.lead(c).over(by_asset) for c in ("at", "price"))
    trips = trades.withColumn("sold_at", sold_at).withColumn("sell_price", sell_price).where("signal = 'buy'")
    return trips.select(
        "asset_code",
        F.col("at").alias("bought_at"),
        F.col("price").alias("buy_price"),
        "sold_at",
        "sell_price",
        (F.coalesce("sell_price", "last_close") / F.col("price") - 1).alias("trip_return"),
    )
