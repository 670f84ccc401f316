"""Profit of closed positions and the positions still open, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.operators.performance import clean_trades

#: Shares of one asset that are matched in one group.
BLOCK_SHARES = 1 << 18


def numbered_trades(trades: DataFrame) -> DataFrame:
    """Trades with the range of share numbers they hold among their asset's purchases or sales.

    Running sums are taken per hour and then over the hours, so that no group
    holds all trades of a busy asset.
    """
    side = ["asset_code", "bought"]
    hour = F.date_trunc("hour", "traded_at")
    rows = clean_trades(trades).select(
        "asset_code", "trade_id", "traded_at", "price", F.abs("shares").alias("quantity"),
        (F.col("shares") > 0).alias("bought"), hour.alias("hour"),
    )
    earlier = Window.partitionBy(*side).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*side, "hour").agg(F.sum("quantity").alias("n")).select(
        *side, "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy(*side, "hour").orderBy("traded_at", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(hours, [*side, "hour"])
        .withColumn("end", F.col("offset") + F.sum("quantity").over(within))
        .withColumn("start", F.col("end") - F.col("quantity"))
        .drop("offset", "hour")
    )


def match_trades(trades: DataFrame, block: int = BLOCK_SHARES) -> DataFrame:
    """One row per purchase and sale that share matched shares, and per trade's unmatched rest.

    The nth share of an asset that was bought is matched to the nth that was
    sold, whichever came first: a sale before its purchase is a short position.

    Share numbers are cut into blocks that are matched apart from each other.
    In a block the ends of all purchases and sales cut the numbers into pieces,
    and each piece belongs to the next purchase and the next sale that end there
    or later.
    """
    cut = F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))
    trade = F.struct("traded_at", "trade_id", "price")
    ends = (
        numbered_trades(trades)
        .select("asset_code", "bought", "end", trade.alias("trade"), cut.alias("block"))
        .withColumn("end", F.least("end", (F.col("block") + 1) * block))
        .groupBy("asset_code", "block", "end")
        .agg(F.max(F.when(F.col("bought"), F.col("trade"))).alias("buy"),
             F.max(F.when(~F.col("bought"), F.col("trade"))).alias("sell"))
    )
    down = Window.partitionBy("asset_code", "block").orderBy(F.desc("end"))
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        "asset_code",
        F.last("buy", ignorenulls=True).over(so_far).alias("buy"),
        F.last("sell", ignorenulls=True).over(so_far).alias("sell"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.col("block") * block)).alias("n"),
    )
    buy_first = F.struct("buy.traded_at", "buy.trade_id") < F.struct("sell.traded_at", "sell.trade_id")
    long = F.when(F.col("sell").isNull(), True).when(F.col("buy").isNull(), False).otherwise(buy_first)
    both = F.col("buy").isNotNull() & F.col("sell").isNotNull()
    return pieces.groupBy("asset_code", "buy", "sell").agg(F.sum("n").alias("quantity")).select(
        "asset_code",
        F.col("buy.trade_id").alias("buy_trade_id"),
        F.col("sell.trade_id").alias("sell_trade_id"),
        F.when(long, "long").otherwise("short").alias("direction"),
        "quantity",
        (F.col("quantity") * (F.col("sell.price") - F.col("buy.price"))).alias("profit"),
        F.when(both, F.greatest("buy.traded_at", "sell.traded_at")).alias("closed_at"),
    )
