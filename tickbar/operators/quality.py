"""Quality checks of the bar history per day, and the day's verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbar.functions.times import floor_minute, minute_of_day
from tickbar.operators.keyed import BAR_KEY
from tickbar.spec import DEFAULT_SPEC, MarketSpec

REQUIRED = ("asset_code", "market_time", "close_price")


def dq_nulls(history: DataFrame, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Null count of each required column per day; days without nulls listed with 0."""
    counts = history.groupBy("partition_date").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in required])
    )
    return counts.select("partition_date", stacked.alias("s")).select("partition_date", "s.column_name", "s.null_count")


def dq_duplicates(history: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """Bar keys held by more than one row; null parts compare equal."""
    return history.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def dq_ranges(history: DataFrame) -> DataFrame:
    """Rows per day with close price at most 0 or volume below 0; nulls are not errors."""
    bad_close = F.coalesce(F.col("close_price") <= 0, F.lit(False))
    bad_volume = F.coalesce(F.col("volume") < 0, F.lit(False))
    return history.groupBy("partition_date").agg(
        F.count_if(bad_close).alias("bad_close"),
        F.count_if(bad_volume).alias("bad_volume"),
        F.count_if(bad_close | bad_volume).alias("range_errors"),
    )


def dq_gaps(history: DataFrame, calendar: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of in-session labels an asset misses on each open history day.

    Present labels are counted from the distinct (code, label) rows that sit on
    the session grid, so no asset-by-grid product is materialized.
    """
    expected = spec.session_labels()
    n = len(expected)
    cal = calendar.where(F.col("is_market_open") == 1).select(F.col("market_date").alias("partition_date"))
    measured = history.select("partition_date", "asset_code").where(F.col("asset_code").isNotNull()).distinct().join(
        F.broadcast(cal.distinct()), "partition_date", "left_semi"
    )
    on_grid = (F.col("market_time") == floor_minute(F.col("market_time"))) & minute_of_day(F.col("market_time")).isin(*expected)
    present = (
        history.where(on_grid)
        .select(F.to_date("market_time").alias("partition_date"), "asset_code", "market_time")
        .distinct()
        .groupBy("partition_date", "asset_code")
        .agg(F.count("*").alias("present"))
    )
    joined = measured.join(present, ["partition_date", "asset_code"], "left")
    missing = (F.lit(n) - F.coalesce(F.col("present"), F.lit(0))).cast("long")
    return joined.select("partition_date", "asset_code", missing.alias("missing"), (missing / F.lit(float(n))).alias("gap_ratio"))


def dq_gate(
    history: DataFrame,
    calendar: DataFrame,
    max_gap_ratio: float | None = None,
    spec: MarketSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One verdict per history day: passes when nulls, duplicates and range errors are 0
    and, if a threshold is given, the worst gap ratio does not exceed it."""
    bad_close = F.coalesce(F.col("close_price") <= 0, F.lit(False))
    bad_volume = F.coalesce(F.col("volume") < 0, F.lit(False))
    # Nulls and range errors of a day come from one aggregation over the history.
    per_day = history.groupBy("partition_date").agg(
        sum(F.count_if(F.col(c).isNull()) for c in REQUIRED).alias("nulls"),
        F.count_if(bad_close | bad_volume).alias("range_errors"),
    )
    dups = (
        dq_duplicates(history)
        .where(F.col("market_time").isNotNull())
        .groupBy(F.to_date("market_time").alias("partition_date"))
        .agg(F.count("*").alias("duplicate_keys"))
    )
    gaps = dq_gaps(history, calendar, spec).groupBy("partition_date").agg(F.max("gap_ratio").alias("max_gap_ratio"))
    j = per_day.join(dups, "partition_date", "left").join(gaps, "partition_date", "left")
    zero = F.lit(0).cast("long")
    out = j.select(
        "partition_date",
        F.coalesce(F.col("nulls").cast("long"), zero).alias("nulls"),
        F.coalesce(F.col("duplicate_keys").cast("long"), zero).alias("duplicate_keys"),
        F.coalesce(F.col("range_errors").cast("long"), zero).alias("range_errors"),
        "max_gap_ratio",
    )
    clean = (F.col("nulls") == 0) & (F.col("duplicate_keys") == 0) & (F.col("range_errors") == 0)
    if max_gap_ratio is not None:
        clean = clean & F.coalesce(F.col("max_gap_ratio") <= F.lit(float(max_gap_ratio)), F.lit(True))
    return out.withColumn("passed", clean)
