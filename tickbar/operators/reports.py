"""Per-slot counters and error samples of a collection run, as data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.times import hhmm
from tickbar.spec import DEFAULT_SPEC, MarketSpec


def _count_status(status: str):
    return F.size(F.filter("bars", lambda b: b["status"] == status))


def collection_summary(outcomes: DataFrame, slots: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """Targets, assets with bars, bars, empty assets, failures, rejects and missing labels per slot.

    ``outcomes`` is one row per (slot, asset) with the chosen attempt's status,
    ``has_timed`` and trailing ``bars``; ``slots`` lists every slot to report.
    """
    ok = F.col("status") == "ok"
    timed = ok & F.col("has_timed")
    nb = F.when(timed, _count_status("bar")).otherwise(0)
    per_slot = outcomes.groupBy("slot").agg(
        F.count("*").alias("targets"),
        F.count_if(timed & (nb > 0)).alias("assets_with_rows"),
        F.sum(nb).cast("long").alias("bars"),
        F.count_if(ok & (~F.col("has_timed") | (nb == 0))).alias("no_row"),
        F.count_if(~ok).alias("fetch_errors"),
        F.sum(F.when(timed, _count_status("rejected")).otherwise(0)).cast("long").alias("parse_errors"),
        F.sum(F.when(timed, _count_status("missing")).otherwise(0)).cast("long").alias("missing_slots"),
    )
    counts = ["targets", "assets_with_rows", "bars", "no_row", "fetch_errors", "parse_errors", "missing_slots"]
    return (
        slots.select("slot").distinct()
        .join(per_slot, "slot", "left")
        .select(
            "slot",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[:3]],
            F.lit(spec.bars_per_run).alias("bars_per_asset"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[3:]],
        )
    )


def error_samples(outcomes: DataFrame, spec: MarketSpec = DEFAULT_SPEC) -> DataFrame:
    """The first few fetch errors, rejected bars and assets with missing labels per slot."""
    rejected = F.filter("bars", lambda b: b["status"] == "rejected")
    missing = F.filter("bars", lambda b: b["status"] == "missing")
    code = F.col("asset_code")

    def sample(kind: str, text: Column, label: Column | None = None) -> Column:
        label = F.lit(None).cast("timestamp_ntz") if label is None else label
        return F.struct(F.lit(kind).alias("kind"), label.alias("label"), text.alias("text"))

    late = F.array_join(F.transform(missing, lambda b: hhmm(b["label"])), ",")
    # One array per outcome: a union of three selections would analyze every response anew for each.
    samples = F.when(F.col("status") != "ok", F.array(sample("fetch_error", F.concat(code, F.lit(": "), F.col("error"))))).when(
        F.col("has_timed"),
        F.concat(
            F.transform(rejected, lambda b: sample("parse_error", F.concat(code, F.lit("@"), hhmm(b["label"])), b["label"])),
            F.when(F.size(missing) > 0, F.array(sample("missing", F.concat(code, F.lit("="), late)))).otherwise(F.array()),
        ),
    )
    w = Window.partitionBy("slot", "kind").orderBy("asset_code", "label")
    return (
        outcomes.select("slot", "asset_code", F.inline_outer(samples))
        .where(F.col("kind").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= spec.error_samples)
        .select("slot", "kind", "rank", "text")
    )
