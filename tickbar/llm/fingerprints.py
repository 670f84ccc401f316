"""Near copies by SimHash: fingerprints of whole texts that differ in few bits.

Each bit of a fingerprint is the majority vote of a text's word shingles.  Two
texts are near when their fingerprints differ in at most two bits.  The 64 bits
are cut into five blocks; two changed bits leave three blocks equal, so near
fingerprints meet in a join on one of the ten choices of three blocks, and are
then compared bit by bit.

Fingerprints that crowd together on the same blocks are not compared in pairs.
Each is listed under all values that differ from it in one bit at most.  Two
fingerprints meet under such a value exactly when they are near, and everything
listed under one value is near each other, so a link to the first is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickbar.llm.components import connected_components
from tickbar.llm.joins import join_spread
from tickbar.llm.tables import read_table, saved

SEED = 42
#: Bits of the blocks, and how many of these stay equal when two bits change.
BLOCKS = (13, 13, 13, 13, 12)
EQUAL_BLOCKS = len(BLOCKS) - 2
#: Fingerprints on the same blocks that are compared in pairs, at most.
CROWD = 50
_CHUNK = 1 << 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the ``width``-word shingles of a text, repeats included.

    A-Z count as a-z, and words are runs without ASCII white space.  Fewer
    words make one shingle; a text without words has the fingerprint 0.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(joined))[width - 1 :]
    if not len(ends):
        return xxh64_intdigest(joined, SEED)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        places = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in places], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends), bitorder="little").tobytes(), "little")


def _marked(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_buffer().to_pybytes(), width) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))], ["doc_id", "mark"]
            )

    return run


def near_links(marks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the nodes whose fingerprints are near.

    ``marks(node, mark)`` holds each fingerprint once.  Every near pair is
    connected by the links, directly or through a common third.
    """
    edges = np.cumsum((0, *BLOCKS)).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, EQUAL_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("choice"), F.col("mark").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    )
    keyed = saved(marks.select("node", "mark", keys.alias("key")), "fingerprint-blocks")
    sizes = saved(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "block-sizes")
    met = saved(
        join_spread(keyed, sizes.select("key", "size", F.col("size").alias("rows")), "key", "rows").where("size > 1"),
        "met-on-blocks",
    )

    few = met.where(F.col("size") <= CROWD)
    pairs = (
        few.alias("x").join(few.alias("y"), "key")
        .where("x.node < y.node and bit_count(x.mark ^ y.mark) <= 2")
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)])
    listed = (
        met.where(F.col("size") > CROWD).select("node", "mark").distinct()
        .select("node", F.explode(F.transform(flips, lambda bit: F.col("mark").bitwiseXOR(bit))).alias("value"))
    )
    # At most 65 different fingerprints stand under one value.
    stars = listed.select("node", F.min("node").over(Window.partitionBy("value")).alias("first")).where("node <> first")
    return pairs.union(stars.select(F.col("first").alias("a"), F.col("node").alias("b"))).distinct()


def fingerprint_components(docs: DataFrame, width: int = 3) -> DataFrame:
    """Groups of documents that near fingerprints connect.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per row:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``
    (smallest doc_id that links reach, itself included).  Null and empty texts
    have the fingerprint zero, which links like any other.  Rows with a null
    ``doc_id`` connect nothing; they carry the component of their fingerprint,
    or null where no other row has it.
    """
    rows = saved(docs.select("doc_id", "text").mapInArrow(_marked(width), "doc_id long, mark long"), "fingerprints")
    marks = saved(rows.groupBy("mark").agg(F.min("doc_id").alias("node"), F.count("*").alias("rows")), "different-fingerprints")
    groups = connected_components(near_links(marks.where("node is not null").select("node", "mark")))
    table = saved(
        marks.join(groups, "node", "left").select("mark", "rows", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return join_spread(rows, table, "mark", "rows").select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """``fingerprint_components`` of the landed documents."""
    return fingerprint_components(read_table(spark, folder, "documents"))
