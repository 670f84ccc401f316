"""Band analysis of bars and buy or sell signals.

Bollinger bands over each asset's bar history: the moving mean of the close
over the last ``window`` bars, plus and minus ``width`` population standard
deviations.  A bar whose close crosses below the lower band (the previous bar
closed at or above its lower band) is a ``buy``; crossing above the upper band
is a ``sell``.  Bands are reported once a full window of bars is available.

The window is per asset ordered by bar time.  The history holds one row per
asset and five-minute label, so a partition's size is bounded by the span of
time, not by how many quotes an asset trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.operators.keyed import BAR_KEY


def latest_bars(history: DataFrame) -> DataFrame:
    """One row per asset code and label with a close above 0: the most recently created version."""
    usable = history.where("close_price > 0 and market_time is not null and asset_code is not null")
    version = F.max(F.struct("created_at", "close_price", "open_price", "asset_type")).alias("v")
    return usable.groupBy("asset_code", "market_time").agg(version).select(
        "v.asset_type", "asset_code", "market_time", "v.open_price", "v.close_price"
    )


def band_signals(history: DataFrame, window: int = 20, width: float = 2.0) -> DataFrame:
    """Middle, upper and lower bands per bar and the crossing signal."""
    return signalled_bars(latest_bars(history), window, width).drop("open_price")


def signalled_bars(bars: DataFrame, window: int = 20, width: float = 2.0) -> DataFrame:
    """``band_signals`` of ``latest_bars``, with the bars' opening prices."""
    by_asset = Window.partitionBy("asset_code").orderBy("market_time")
    frame = by_asset.rowsBetween(-(window - 1), 0)
    close = F.col("close_price")
    banded = bars.select(
        *BAR_KEY,
        "open_price",
        "close_price",
        F.count(close).over(frame).alias("_n"),
        F.avg(close).over(frame).alias("_mid"),
        F.stddev_pop(close).over(frame).alias("_sd"),
    )
    full = F.col("_n") == window
    banded = banded.select(
        *BAR_KEY,
        "open_price",
        "close_price",
        F.when(full, F.col("_mid")).alias("middle_band"),
        F.when(full, F.col("_mid") + width * F.col("_sd")).alias("upper_band"),
        F.when(full, F.col("_mid") - width * F.col("_sd")).alias("lower_band"),
    )
    prev_close = F.lag("close_price").over(by_asset)
    prev_lower = F.lag("lower_band").over(by_asset)
    prev_upper = F.lag("upper_band").over(by_asset)
    signal = (
        F.when((close < F.col("lower_band")) & (prev_close >= prev_lower), F.lit("buy"))
        .when((close > F.col("upper_band")) & (prev_close <= prev_upper), F.lit("sell"))
    )
    return banded.withColumn("signal", signal)
