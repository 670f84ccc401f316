"""Five-minute bars from the pushed quote feed as a stream.

Event time is the quote's market time.  The watermark trails the latest event
time by the late allowance (35 minutes by default); a bar's state is dropped
once the watermark passes its window, so state never spans more than the
allowance plus one bar.  A bar is emitted as provisional on every trigger that
changes it, and once more as final when the watermark has passed it: from then
on the stream ignores quotes that could change it.  The per-minute
rule (latest snapshot wins) is an idempotent maximum, so a redelivered copy
cannot count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickbar.functions.times import epoch_ntz, add_minutes, minute_of_day
from tickbar.operators.bars import (
    BAR_COLUMNS,
    SNAPSHOT_FIELDS,
    bar_of_minutes,
    minutes_from_winners,
    timed_quotes,
    with_snapshot_fields,
)
from tickbar.spec import DEFAULT_SPEC, MarketSpec

KEY = ["asset_code", "market_time"]


def bar_updates(
    quotes: DataFrame, allowance_minutes: int = 35, spec: MarketSpec = DEFAULT_SPEC
) -> DataFrame:
    """Streaming aggregation of a quote stream into bar updates (update output mode).

    Each row is a bar's current version with ``rejected`` marking a bar whose
    inputs are incomplete; a later version can replace either.  ``last_quote``
    is the latest event time that the bar has seen.
    Redelivered quotes are harmless, because the per-minute rule is a maximum
    over equal values.
    """
    width = spec.bucket_minutes
    tq = timed_quotes(quotes, spec).where(F.col("quote_time").isNotNull())
    # Wall-clock time read as if it were UTC: monotone, zone-free event time.
    event = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("quote_time")))
    tq = tq.withColumn("_event", event).withWatermark("_event", f"{allowance_minutes} minutes")
    offset = F.pmod(minute_of_day(F.col("label")) - minute_of_day(F.col("minute")), F.lit(1440))
    snap = F.struct(
        F.second("quote_time").alias("sec"),
        F.bitwise_not(F.col("quote_id")).alias("rid"),
        *[F.col(f"_{n}").alias(n) for n in SNAPSHOT_FIELDS],
    )
    prepared = with_snapshot_fields(tq).select("asset_code", "_event", offset.alias("_offset"), snap.alias("_snap"))
    # Windows [T-4, T+1) minutes hold exactly the minutes bar T owns.
    window = F.window("_event", f"{width} minutes", f"{width} minutes", "1 minute")
    aggs = [F.max(F.when(F.col("_offset") == j, F.col("_snap"))).alias(f"_w{j}") for j in range(width)]
    grouped = prepared.groupBy("asset_code", window.alias("_win")).agg(*aggs, F.max("_event").alias("last_quote"))
    bar = bar_of_minutes(minutes_from_winners(width))
    label_utc = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("_win.end")), epoch_ntz())
    return grouped.select(
        "asset_code",
        add_minutes(label_utc, -1).alias("market_time"),
        *[bar[c].alias(c) for c in BAR_COLUMNS],
        bar["rejected"].alias("rejected"),
        F.col("_win.end").alias("ends"),
        "last_quote",
    )


def settle(updates: DataFrame, open_bars: DataFrame | None, allowance_minutes: int) -> DataFrame:
    """The bars still open after a batch or finished by it, with ``final``.

    ``open_bars`` is what the batch before left open; its latest quote, less
    the allowance, is the watermark of this batch.  The stream refuses later
    quotes for bars that end at or before it, so their version here is final.
    """
    if open_bars is None:
        return updates.withColumn("final", F.lit(False))
    latest = open_bars.agg(F.max("last_quote").alias("t")).select(F.col("t") - F.make_dt_interval(mins=F.lit(allowance_minutes)))
    new = updates.select(*[F.col(k).alias(f"_{k}") for k in KEY])
    same = F.col("asset_code").eqNullSafe(F.col("_asset_code")) & (F.col("market_time") == F.col("_market_time"))
    bars = open_bars.join(new, same, "left_anti").unionByName(updates)
    return bars.withColumn("final", F.coalesce(F.col("ends") <= F.lit(latest.first()[0]), F.lit(False)))


def start_bar_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    changelog: str,
    checkpoint: str,
    allowance_minutes: int = 35,
    files_per_trigger: int | None = None,
    spread_partitions: int | None = None,
    spec: MarketSpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Run the bar stream from Parquet files under ``source`` until caught up.

    Every micro-batch's versions land in ``changelog/batch=<id>/state=provisional``
    and those that became final in ``state=final``; the open bars are carried in
    ``<changelog>-open``.  A batch replayed after a restart overwrites its own
    folders, so replays never double count.  ``spread_partitions`` spreads each
    micro-batch round-robin before parsing, for sources that land few large files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    quotes = reader.parquet(source)
    if spread_partitions:
        quotes = quotes.repartition(spread_partitions)
    updates = bar_updates(quotes, allowance_minutes, spec)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions = f"{changelog}/batch={batch_id}/state=provisional"
        batch.write.mode("overwrite").parquet(versions)
        before = spark.read.parquet(f"{changelog}-open/batch={batch_id - 1}").where("not final").drop("final") if batch_id else None
        settled = f"{changelog}-open/batch={batch_id}"
        settle(spark.read.schema(batch.schema).parquet(versions), before, allowance_minutes).write.mode("overwrite").parquet(settled)
        final = spark.read.parquet(settled).where("final").drop("final")
        final.write.mode("overwrite").parquet(f"{changelog}/batch={batch_id}/state=final")

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def emitted_bars(spark: SparkSession, changelog: str) -> DataFrame:
    """Every version that the stream emitted, with its ``batch`` and ``state``: provisional or final."""
    return spark.read.parquet(changelog)


def final_bars(spark: SparkSession, changelog: str, feed_ended: bool = False) -> DataFrame:
    """The final version of every bar, rejected bars left out.

    A feed that has ended can change nothing more; its last provisional
    versions then count as final too.
    """
    last = emitted_bars(spark, changelog).groupBy(*KEY).agg(
        F.max_by(F.struct(*BAR_COLUMNS, "rejected"), F.col("batch")).alias("_v"), F.bool_or(F.col("state") == "final").alias("_final")
    )
    return last.where(~F.col("_v.rejected") & (F.col("_final") | F.lit(feed_ended))).select(
        *KEY, *[F.col(f"_v.{c}").alias(c) for c in BAR_COLUMNS]
    )
