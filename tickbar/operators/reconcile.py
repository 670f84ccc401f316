"""Comparison of the bars that two feeds give for the same minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbar.operators.keyed import OHLCV


def latest_collected(stage: DataFrame) -> DataFrame:
    """Of each staged bar, the version of the greatest slot."""
    version = F.max(F.struct("slot", *OHLCV)).alias("v")
    return stage.groupBy("asset_code", "market_time").agg(version).select(
        "asset_code", "market_time", *[F.col(f"v.{c}").alias(c) for c in OHLCV]
    )


def reconcile_feeds(polled: DataFrame, pushed: DataFrame) -> DataFrame:
    """One row per bar of either feed, with ``status`` and the pushed minus the polled values.

    ``status`` is ``polled_only``, ``pushed_only``, ``equal`` or ``different``.
    Both inputs hold one row per ``asset_code`` and ``market_time``.
    """
    key = ["asset_code", "market_time"]
    a = polled.select(*key, F.struct(*OHLCV).alias("a"))
    b = pushed.select(*key, F.struct(*OHLCV).alias("b"))
    status = (
        F.when(F.col("b").isNull(), "polled_only")
        .when(F.col("a").isNull(), "pushed_only")
        .when(F.col("a").eqNullSafe(F.col("b")), "equal")
        .otherwise("different")
    )
    return a.join(b, key, "full").select(
        *key,
        status.alias("status"),
        (F.col("b.close_price") - F.col("a.close_price")).alias("close_diff"),
        (F.col("b.volume") - F.col("a.volume")).alias("volume_diff"),
    )
