"""Finding benchmark items inside long documents, by MinHash containment.

An item is contained in a document when the document has at least 80% of the
item's five-word shingles.  An item keeps its smallest shingle hashes, as many
as make sure that a document which contains it has one of them; the number
follows from the item's size, so each size class has its own signature length.
A document looks up all its shingles among these hashes, whatever its own size,
and is then verified on the exact shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbar.llm.tables import keyed_rows, read_table, saved

#: Share of an item's shingles, in percent, that a document must have.
CONTAINED_FROM = 80
#: Rows that may be broadcast, at most (16 bytes each).
BROADCAST_ROWS = 500_000


def exploded_shingles(texts: DataFrame, key: str, width: int = 5) -> DataFrame:
    """``key`` and ``shingle``, a row for each run of ``width`` lower-case words of ``text``.

    A shorter text is one run; a null text, or one without words, has none.
    """
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D]++")
    hashed = texts.select(key, F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)).alias("h"))
    runs = F.transform(
        F.slice("h", 1, F.greatest(F.size("h") - width + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("h", i + k) for k in range(1, width)]),
    )
    short = F.when(F.size("h") > 0, F.array(F.xxhash64("h")))
    return hashed.select(key, F.explode(F.when(F.size("h") >= width, runs).otherwise(short)).alias("shingle"))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs(doc_id, text)`` and ``items(item_id, text)`` give ``doc_id``,
    ``item_id``, ``item_shingles`` (different ones of the item), ``found`` (of
    these, in the document) and ``containment`` (their ratio, 0.8 at least).
    Items and documents of under ``width`` words are one shingle, so such an
    item is found only in a document with the same words.  Items and documents
    without words match nothing.  Repeated rows of one id count as one text.
    """
    known = saved(
        exploded_shingles(items, "item_id", width).distinct(),
        "item-shingles",
    )
    by_hash = Window.partitionBy("item_id").orderBy("shingle")
    sized = known.withColumn("place", F.row_number().over(by_hash)).withColumn(
        "item_shingles", F.count("*").over(Window.partitionBy("item_id"))
    )
    needed = F.ceil(F.col("item_shingles") * CONTAINED_FROM / 100)
    signatures = saved(sized.where(F.col("place") <= F.col("item_shingles") - needed + 1), "item-signatures")
    lookup = signatures.select("shingle").distinct()
    suspects = saved(
        exploded_shingles(docs, "doc_id", width).join(_small(lookup), "shingle", "left_semi").distinct()
        .join(_small(signatures.select("shingle", "item_id")), "shingle").select("doc_id", "item_id").distinct(),
        "suspect-pairs",
    )
    texts = docs.join(_small(suspects.select("doc_id").distinct()), "doc_id", "left_semi")
    sizes = known.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    return (
        exploded_shingles(texts, "doc_id", width)
        .join(_small(known), "shingle").distinct()
        .groupBy("doc_id", "item_id").agg(F.count("*").alias("found"))
        .join(suspects, ["doc_id", "item_id"], "left_semi")
        .join(_small(sizes), "item_id")
        .where(F.col("found") * 100 >= F.col("item_shingles") * CONTAINED_FROM)
        .select("doc_id", "item_id", "item_shingles", "found", (F.col("found") / F.col("item_shingles")).alias("containment"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``contained_items`` of the landed documents and benchmark."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item.

    Rows without an id are searched too and go like any other; columns besides
    ``doc_id`` and ``text`` may have any name.
    """
    rows = keyed_rows(docs)
    leaks = contained_items(rows.select("doc_id", "text"), items).select("doc_id").distinct()
    return rows.join(_small(saved(leaks, "leaks")), "doc_id", "left_anti").select("row.*")
