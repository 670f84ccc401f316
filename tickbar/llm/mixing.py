"""Mixing sources to target weights with Sainte-Lague apportionment.

The mix is made of blocks of equally many words.  Sources are cut into shards
of bounded size, and blocks go to the shards with the highest quotients
target / (2 * blocks so far + 1), which gives every shard a whole number of
blocks.  Within a shard the documents stand in a seeded random order and the
blocks are taken from its beginning, round after round when the quota exceeds
the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbar.llm.tables import read_table, saved

#: Words of one block.
BLOCK_WORDS = 16
#: Words of one shard of a source, about.
SHARD_WORDS = 1 << 22


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Target words of each source from ``sizes(source, source_size)``.

    The sources, ordered by code point with null last, weigh ``weights``, over
    and over.  Together they get ``share`` of all words.  No target exceeds
    ``most`` times its source's size; what is above is shared again by weight.
    """
    everywhere = Window.partitionBy(F.lit(0))
    number = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * most
    rows = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int")).alias("w"),
        limit.cast("double").alias("limit"),
        (F.sum("source_size").over(everywhere) * share).alias("all"),
    )
    # Sources reach their limits in the order of limit / weight; the rest share what remains.
    by_limit = everywhere.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(
        "level",
        (F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / (F.sum("w").over(everywhere) - F.coalesce(F.sum("w").over(before), F.lit(0.0))),
    )
    free = F.min(F.when(F.col("level") * F.col("w") < F.col("limit"), F.struct(F.col("limit") / F.col("w"), "level")))
    rows = rows.withColumn("common", free.over(everywhere)["level"])
    return rows.select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("w"), "limit")).alias("target")
    )


def apportion(shares: DataFrame, blocks: int) -> DataFrame:
    """``shares(key..., share)`` with ``quota``: ``blocks`` blocks by the highest quotients.

    Each row first gets what every apportionment gives it; only the last few
    blocks, about one per row, are ranked.
    """
    total, rows = shares.agg(F.sum("share"), F.count("*")).first()
    if not total or blocks <= 0:
        return shares.withColumn("quota", F.lit(0).cast("long"))
    seats = lambda quotient: F.floor((F.col("share") / quotient + 1) / 2)
    high = total / max(2 * blocks - rows - 1, 1)
    low = total / (2 * blocks + rows + 1)
    sure = shares.withColumn("sure", seats(high) if 2 * blocks > rows + 1 else F.lit(0).cast("long"))
    left = blocks - sure.agg(F.sum("sure")).first()[0]
    keys = [c for c in shares.columns if c != "share"]
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("quotient"), *[F.col(k).asc_nulls_last() for k in keys])
    extra = (
        sure.where(seats(low) > F.col("sure"))
        .select(*keys, "share", F.explode(F.sequence("sure", seats(low) - 1)).alias("k"))
        .select(*keys, (F.col("share") / (2 * F.col("k") + 1)).alias("quotient"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= left)
        .groupBy(*keys).agg(F.count("*").alias("extra"))
    )
    same = F.expr(" and ".join(f"s.{k} <=> e.{k}" for k in keys))
    return sure.alias("s").join(extra.alias("e"), same, "left").select(
        *[f"s.{k}" for k in keys], "share", (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("quota")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs(doc_id, text, source)``: ``doc_id``,
    ``size`` (words of the text; null: 0), ``source_size``, ``target`` (words
    wanted of its source) and ``taken`` (words the mix takes, repeats counted,
    at most ``most`` times the size).  See ``source_targets`` for the targets.
    Repeated rows count as rows of their own; documents without words take
    nothing; the null source is a source.  An empty table gives no rows.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    sizes = saved(docs.select("doc_id", "source", words.alias("size")), "sizes")
    totals = saved(
        source_targets(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
        ),
        "targets",
    )
    small = totals.withColumn("shards", (F.col("source_size") / SHARD_WORDS).cast("int") + 1)
    rows = sizes.alias("d").join(small.alias("t"), F.expr("d.source <=> t.source")).select(
        "doc_id", "d.source", "size", "source_size", "target",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards").alias("shard"),
    )
    shards = saved(
        rows.groupBy("source", "shard").agg(
            F.sum("size").alias("shard_size"), (F.first("target") * F.sum("size") / F.first("source_size")).alias("share")
        ).where("shard_size > 0"),
        "shares",
    )
    wanted = shards.agg(F.sum("share")).first()[0] or 0
    quotas = apportion(shares=shards.drop("shard_size"), blocks=round(wanted / BLOCK_WORDS)).drop("share")
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = rows.where("size > 0").withColumn(
        "start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    ).withColumn("shard_size", F.sum("size").over(Window.partitionBy("source", "shard")))
    # A shard is bounded by its words, so texts without any, which take nothing, stay out of it.
    words_due = F.least(F.coalesce("quota", F.lit(0)) * BLOCK_WORDS, F.col("shard_size") * most)
    rounds = F.expr("if(shard_size > 0, due div shard_size, 0)")
    return (
        placed.alias("p").join(quotas.alias("q"), F.expr("p.source <=> q.source and p.shard = q.shard"), "left")
        .withColumn("due", words_due)
        .withColumn("rounds", rounds)
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("rounds") * F.col("size")
             + F.greatest(F.lit(0), F.least("size", F.expr("due - rounds * shard_size - start")))).alias("taken"),
        )
        .unionByName(rows.where("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken")))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each as often as ``taken / size`` says, rounded.

    Documents that the mix leaves out go; those it takes twice come twice.
    ``doc_id`` must name one text; rows without it are told apart by their text
    and source.  Documents without words go.
    """
    key = F.coalesce("doc_id", F.xxhash64("text", "source"))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    plan = mix_sources(docs.select(key.alias("doc_id"), "text", "source"), **options).where("size > 0")
    plan = plan.groupBy(F.col("doc_id").alias("key")).agg(F.max(copies).alias("copies")).where("copies > 0")
    # Whole rows in one column: columns of any name pass through.
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    return rows.join(plan, "key").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """``mix_sources`` of the landed documents."""
    return mix_sources(read_table(spark, folder, "documents"))
