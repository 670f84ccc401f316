"""The bar history kept current as minute-chart responses land.

The stream keeps its responses by day.  A micro-batch adds its own and says which
days have new ones.  The bars of these days are collected from all their
responses so far, exactly as the batch job does, and merged with the history as
it was before the stream.  Other days are not opened, so a batch costs the same
however long the stream has run.  The result therefore does
not depend on how files fall into batches, and a batch that runs again after a
restart changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickbar.plans.collection import collect_bars
from tickbar.plans.history import apply_merge, latest_staged
from tickbar.spec import DEFAULT_SPEC, MarketSpec
from tickbar.store import day_values

log = logging.getLogger(__name__)


def keep_responses(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add a batch's responses to ``folder``, by day of their slot; a repeated batch replaces itself."""
    (
        batch.withColumn("day", F.to_date("slot")).withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(folder)
    )


def kept_responses(spark: SparkSession, folder: str, schema: StructType, days: list) -> DataFrame:
    """All responses kept so far for ``days``; files of other days are not opened."""
    return spark.read.parquet(folder).where(F.col("day").isin(days)).select(*schema.names)


def start_history_stream(
    spark: SparkSession,
    store,
    history_name: str,
    source: str,
    schema: StructType,
    calendar: DataFrame,
    pages: DataFrame,
    universe: DataFrame,
    as_of,
    checkpoint: str,
    files_per_trigger: int | None = None,
    spread_partitions: int | None = None,
    spec: MarketSpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Stream landed responses under ``source`` into the stored history until caught up.

    All attempts of a slot should land together.  The responses of the stream
    are kept by day in ``<checkpoint>-responses``.

    ``spread_partitions`` spreads the responses of a batch's days round-robin before parsing,
    for sources that land few large files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    responses = reader.parquet(source)

    responses_kept = f"{checkpoint}-responses"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        keep_responses(batch, batch_id, responses_kept)
        days = day_values(spark.read.parquet(responses_kept).where(F.col("batch") == batch_id), "day")
        landed = kept_responses(spark, responses_kept, schema, days)
        if spread_partitions:
            landed = landed.repartition(spread_partitions)
        stage = collect_bars(landed, calendar, pages, universe, as_of, spec)
        counts = apply_merge(store, history_name, latest_staged(stage, ["slot"]), from_first_versions=True)
        log.info("batch %d merged: %s", batch_id, counts)

    return (
        responses.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch)
        .trigger(availableNow=True)
        .start()
    )
