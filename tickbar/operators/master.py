"""Listing pages to cleaned records, refresh times and asset-master snapshots.

A landed listing page is one row; its records stay in an array, so cleaning,
classification and per-page counts need no shuffle.  Only the universe
membership test joins, against the distinct universe codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.text import strip
from tickbar.operators.cleaning import asset_type, clean_universe
from tickbar.sources.landed import with_listing_records
from tickbar.functions.times import wall_literal

MASTER_COLUMNS = ["asset_type", "asset_code", "asset_name", "is_tradable", "is_target", "created_at", "updated_at"]


def _pick(record: Column, first: str, second: str) -> Column:
    a = record.getItem(first)
    return F.when(a.isNotNull() & (a != F.lit("")), a).otherwise(record.getItem(second))


def analyze_listing_pages(pages: DataFrame) -> DataFrame:
    """Validated pages with ``records`` and ``prepared`` (cleaned records with a code and name)."""
    df = with_listing_records(pages)

    def cleaned(r: Column) -> Column:
        return F.struct(
            r["pos"].alias("pos"),
            strip(_pick(r["record"], "code", "stk_cd")).alias("asset_code"),
            strip(_pick(r["record"], "name", "stk_nm")).alias("asset_name"),
            asset_type(r["record"]).alias("asset_type"),
        )

    prepared = F.filter(
        F.transform("records", cleaned), lambda r: (r["asset_code"] != "") & (r["asset_name"] != "")
    )
    return df.withColumn("prepared", prepared).drop("_json")


def refreshes(pages: DataFrame) -> DataFrame:
    """Asset-master refresh times: usable pages with at least one prepared record."""
    a = analyze_listing_pages(pages)
    return a.where(F.col("ok") & (F.size("prepared") > 0)).select(F.col("fetched_at").alias("refreshed_at"))


def listing_records(pages: DataFrame) -> DataFrame:
    """One row per prepared record of every usable page: code, name, type, time, position."""
    a = analyze_listing_pages(pages).where("ok")
    return a.select("page_id", "fetched_at", F.inline_outer("prepared")).where(F.col("pos").isNotNull())


def listing_intervals(pages: DataFrame) -> DataFrame:
    """When each listed code had which type: ``asset_code``, ``asset_type``, ``valid_from``, ``valid_to``.

    The last record of a fetch counts.  Fetches that repeat the type extend its
    interval, so a code has one row until it changes.  The end is exclusive and
    null for the latest type.
    """
    fetched = listing_records(pages).groupBy("asset_code", "fetched_at").agg(F.max_by("asset_type", F.struct("pos", "page_id")).alias("asset_type"))
    by_time = Window.partitionBy("asset_code").orderBy("fetched_at")
    changes = fetched.where(F.col("asset_code").isNotNull()).withColumn("_before", F.struct(F.lag("asset_type").over(by_time).alias("t"), F.row_number().over(by_time).alias("k")))
    changes = changes.where((F.col("_before.k") == 1) | ~F.col("asset_type").eqNullSafe(F.col("_before.t")))
    return changes.select("asset_code", "asset_type", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"))


def latest_listing_types(pages: DataFrame) -> DataFrame:
    """Per code, the type of its latest listing record (latest fetch, then highest position)."""
    rec = listing_records(pages)
    return rec.groupBy("asset_code").agg(
        F.max_by("asset_type", F.struct("fetched_at", "pos")).alias("asset_type")
    )


def flag_records(records: DataFrame, universe: DataFrame) -> DataFrame:
    """``is_target`` 1 for records whose code is in the cleaned universe."""
    u = clean_universe(universe).withColumn("_hit", F.lit(1))
    return records.join(u, "asset_code", "left").withColumn(
        "is_target", F.coalesce(F.col("_hit"), F.lit(0))
    ).drop("_hit")


def latest_pages(analyzed: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group and page number, the latest usable page with prepared records."""
    usable = analyzed.where(F.col("ok") & (F.size("prepared") > 0))
    return (
        usable.groupBy(*by, "page")
        .agg(F.max_by(F.struct("page_id", "fetched_at", "prepared"), F.struct("fetched_at", "page_id")).alias("_p"))
        .select(*by, "page", F.col("_p.page_id").alias("page_id"), F.col("_p.prepared").alias("prepared"))
    )


def master_snapshot(pages: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Asset-master rows from the latest usable page of each page number.

    Duplicated codes are kept; every row is tradable and stamped ``as_of``.
    """
    latest = latest_pages(analyze_listing_pages(pages), [])
    rows = latest.select("page_id", F.inline_outer("prepared")).where(F.col("pos").isNotNull())
    flagged = flag_records(rows, universe)
    stamp = wall_literal(as_of)
    return flagged.select(
        "asset_type",
        "asset_code",
        "asset_name",
        F.lit(1).alias("is_tradable"),
        "is_target",
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def duplicate_codes(master: DataFrame) -> DataFrame:
    """Asset codes listed more than once in a master snapshot, with their count."""
    return master.groupBy("asset_code").count().where("count > 1")


def snapshot_summary(pages: DataFrame, universe: DataFrame) -> DataFrame:
    """Per usable page: records fetched, prepared, skipped and flagged as targets."""
    a = analyze_listing_pages(pages).where("ok")
    targets = (
        flag_records(a.select("page_id", F.inline_outer("prepared")).where(F.col("pos").isNotNull()), universe)
        .groupBy("page_id")
        .agg(F.sum("is_target").alias("targets"))
    )
    counts = a.select(
        "page_id",
        "fetched_at",
        F.size("records").cast("long").alias("fetched"),
        F.size("prepared").cast("long").alias("prepared"),
    )
    return counts.join(targets, "page_id", "left").select(
        "page_id",
        "fetched_at",
        "fetched",
        "prepared",
        (F.col("fetched") - F.col("prepared")).alias("skipped"),
        F.coalesce(F.col("targets"), F.lit(0)).cast("long").alias("targets"),
    )
