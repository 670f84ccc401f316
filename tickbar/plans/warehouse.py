"""Daily warehouse job: quality verdicts, bronze lake export and retention purge."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.operators.quality import dq_gate
from tickbar.spec import DEFAULT_SPEC, MarketSpec
from tickbar.store import day_values
from tickbar.functions.times import wall_literal

log = logging.getLogger(__name__)


def export_bronze(
    spark: SparkSession, history: DataFrame, verdicts: DataFrame, lake_path: str
) -> DataFrame:
    """Write the days that passed to daily lake partitions and return the confirmed manifest.

    Passing days replace their partition (dynamic overwrite), other dates stay.
    The manifest counts the rows read back from each written partition.
    """
    passed = verdicts.where("passed").select("partition_date")
    rows = history.join(passed, "partition_date", "left_semi")
    days = day_values(passed)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("partition_date")
        .parquet(lake_path)
    )
    if not days:
        return spark.createDataFrame([], "partition_date date, row_count bigint")
    back = spark.read.parquet(lake_path).where(F.col("partition_date").isin(days))
    manifest = back.groupBy("partition_date").agg(F.count("*").alias("row_count"))
    expected = history.join(passed, "partition_date", "left_semi").groupBy("partition_date").agg(F.count("*").alias("_n"))
    checked = manifest.join(expected, "partition_date", "full")
    bad = checked.where(~F.coalesce(F.col("row_count") == F.col("_n"), F.lit(False))).limit(1).collect()
    if bad:
        raise RuntimeError(f"bronze export count mismatch for {bad[0]['partition_date']}")
    return manifest


def purge_plan(history: DataFrame, manifest: DataFrame, as_of: dt.datetime, hours: int) -> DataFrame:
    """Per history day, whether it may be dropped: past retention and exported completely."""
    cutoff = wall_literal(as_of - dt.timedelta(hours=hours))
    counts = history.groupBy("partition_date").agg(F.count("*").alias("_rows"))
    j = counts.join(manifest, "partition_date", "left")
    upper = F.date_add(F.col("partition_date"), 1).cast("timestamp_ntz")
    dropped = (upper <= cutoff) & F.coalesce(F.col("row_count") == F.col("_rows"), F.lit(False))
    return j.select("partition_date", dropped.alias("dropped"))


def purge_history(store, name: str, manifest: DataFrame, as_of: dt.datetime, hours: int = 48) -> DataFrame:
    """Drop history days older than the retention whose export was confirmed complete."""
    plan = store.materialize(purge_plan(store.read(name), manifest, as_of, hours))
    days = day_values(plan.where("dropped"))
    log.info("purging %d history days from %s", len(days), name)
    store.drop_partitions(name, days)
    return plan


def archive_history(
    spark: SparkSession, store, name: str, calendar: DataFrame, lake_path: str, as_of: dt.datetime,
    spec: MarketSpec = DEFAULT_SPEC, max_gap_ratio: float | None = None,
) -> DataFrame:
    """Quality gate, export of passing days, then purge of exported days past retention."""
    history = store.read(name)
    verdicts = store.materialize(dq_gate(history, calendar, max_gap_ratio, spec))
    manifest = store.materialize(export_bronze(spark, history, verdicts, lake_path))
    plan = purge_history(store, name, manifest, as_of, spec.retention_hours)
    return (
        verdicts.select("partition_date", "passed")
        .join(manifest.withColumnRenamed("row_count", "exported_rows"), "partition_date", "left")
        .join(plan.withColumnRenamed("dropped", "purged"), "partition_date", "left")
        .select("partition_date", "passed", "exported_rows", F.coalesce(F.col("purged"), F.lit(False)).alias("purged"))
    )
