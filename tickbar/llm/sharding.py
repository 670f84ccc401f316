"""Shards that all hold the same mixture of sources.

Within each source the rows stand in a seeded random order, and a row's place
in it, as a fraction, says where the row stands in the whole.  Sorting by these
fractions interleaves the sources in proportion, and equal cuts of that order
are the shards: their row counts differ by one at most.

Places are counted within buckets of bounded size and added up over the
buckets, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbar.llm.tables import read_table, saved

#: Rows whose places one task counts, about.
BUCKET_ROWS = 50_000


def _places(rows: DataFrame, groups: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their 0-based place among their group, and the group's size.

    ``bucket`` must not decrease along ``order``.
    """
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*groups, "bucket").agg(F.count("*").alias("n"))
    along = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("bucket")
    before = F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(
        *[F.col(g).alias(f"_{g}") for g in groups], F.col("bucket").alias("_bucket"), before.alias("_before"),
        F.sum("n").over(Window.partitionBy(*(groups or [F.lit(0)]))).alias(f"{name}_of"),
    )
    within = F.row_number().over(Window.partitionBy(*groups, "bucket").orderBy(*order)) - 1
    same = F.expr(" and ".join(f"{g} <=> _{g}" for g in [*groups, "bucket"]))
    return (
        rows.withColumn("_place", within).join(offsets, same)
        .withColumn(name, F.col("_place") + F.col("_before"))
        .drop("bucket", "_place", "_before", "_bucket", *[f"_{g}" for g in groups])
    )


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """The shard of each row of ``docs(doc_id, text, source)`` and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` (``rows``: shards differ by one row at most), ``shard`` from 0,
    ``slot`` (without gaps, from 0), ``grown_shard`` (null: another number of
    shards moves rows freely) and ``source``.  Each shard holds each source in
    its share of the whole, to within a row or two.  A null text counts as
    empty, a null source as a source; repeated rows are rows of their own.
    With fewer rows than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = saved(
        docs.select(
            "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(F.lit(seed), "doc_id", F.crc32(text)).alias("draw"),
        ),
        "rows-to-shard",
    )
    buckets = rows.count() // BUCKET_ROWS + 1
    span = 2.0**64 / buckets
    ties = [F.col(c).asc_nulls_last() for c in ("doc_id", "text_crc32", "size")]
    ranked = saved(
        _places(rows, ["source"], F.floor(F.col("draw") / span), [F.col("draw"), *ties], "rank")
        .withColumn("fraction", (F.col("rank") + 0.5) / F.col("rank_of")),
        "ranks",
    )
    order = [F.col("fraction"), F.col("source").asc_nulls_last(), F.col("draw"), *ties]
    whole = _places(ranked, [], F.floor(F.col("fraction") * buckets), order, "position")
    shard = F.expr(f"position * {shards} div position_of")
    first = F.expr(f"(shard * position_of + {shards - 1}) div {shards}")
    return whole.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("position") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def sharded_documents(docs: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """``docs`` with the ``shard`` and ``slot`` of each row; see ``shard_documents``.

    Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.struct(*docs.columns).alias("row"), F.lit(None).cast("struct<shard:int,slot:long>").alias("place"),
    )
    places = shard_documents(docs, shards, seed).select(
        "doc_id", "text_crc32", "size", F.lit(None).cast(rows.schema["row"].dataType).alias("row"),
        F.struct("shard", "slot").alias("place"),
    )
    # Rows and places meet in one shuffle by id and text, which serves both windows:
    # the n-th row of a text gets its n-th place.
    key = ["doc_id", "text_crc32"]
    number = F.row_number().over(Window.partitionBy(*key, F.col("row").isNull()).orderBy("size"))
    place = F.max("place").over(Window.partitionBy(*key, "copy"))
    both = rows.union(places).repartition(*key).withColumn("copy", number).withColumn("place", place)
    return both.where("row is not null").select("row.*", "place.shard", "place.slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``shard_documents`` of the landed documents."""
    return shard_documents(read_table(spark, folder, "documents"))
