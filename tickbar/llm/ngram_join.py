"""Similarity join of documents on their word shingles, by token combinations.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join is exact and never compares all pairs:

1. All shingles have one order: rare ones first, then those that many
   documents share.  A document indexes only the beginning of its set in that
   order.  Similar sets must meet there.
2. Rare shingles are indexed one by one.  Frequent ones fall into small
   classes and are indexed as pairs within their class; the indexed part is
   extended until similar sets must share one rare shingle or one such pair.
3. Documents that share an index entry are compared by what the entry says of
   their possible overlap, first each with the entry's most typical document.
   If the entry is the first that two sets share, they have nothing in common
   before it, and the intersection must reach 4/9 of the sum of both sizes.
   Members of a group that is already connected need no further comparison;
   the others meet every document of the entry that is not yet connected.
   Where they are many, as on pages made from one template, all documents of
   the entry are indexed anew by their least common shingles, which leaves
   aside what the template repeats, and compared in the same way.
4. The remaining pairs are compared by small bitmaps of their sets.  A bitmap
   holds the parity of the shingles that fall on each bit, so two bitmaps
   differ in no more bits than the sets differ in shingles.
5. What that leaves is verified on the whole shingle sets.

Documents with equal sets are joined as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.components import connected_components
from tickbar.llm.tables import read_table, saved
from tickbar.llm.text import Words, mix, slices

#: Entries of the broadcast table of frequent shingles, at most (8 bytes each).
FREQUENT_SLOTS = 1 << 19
#: Documents that must hold a shingle, at least, for it to be frequent.
FREQUENT_FROM = 16
#: Sets smaller than this index frequent shingles one by one; those near it, as pairs too.
SMALL_SET = 16
#: Documents outside the main group of an index entry that may meet all others of it, at most.
CROWD = 16
#: Rows of a table that may be broadcast, at most (8 to 40 bytes each).
BROADCAST_ROWS = 500_000


def _repeated_shingles(width: int):
    """Shingles found twice or more within some 4 million, with their count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            many = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(values[many].view(np.int64)), pa.array(counts[many].astype(np.int64))], ["shingle", "n"]
            )

        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                held.append(Words(data, offsets).shingles(width)[0])
                size += len(held[-1])
                if size > 4_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return run


def frequent_shingles(docs: DataFrame, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles that take the largest shares of ``docs``, and the logarithms of their counts.

    All texts are counted.  A shingle counts as frequent from 16 occurrences
    or from one in 2**19 of all repeated ones, whichever is more, so the
    result has at most 2**19 entries for any input.
    """
    counts = saved(
        docs.select("text")
        .mapInArrow(_repeated_shingles(width), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT_FROM),
        "shingle-counts",
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") > total // FREQUENT_SLOTS).select("shingle", F.log2("n").cast("tinyint")).toArrow()
    hashes = rows.column(0).to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows.column(1).to_numpy()[order]


def index_entries(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of one sorted set, and what stands before each of them.

    At most ``n // 5`` shingles of a set of n can be absent from a similar set.
    So n // 5 + 1 rare shingles do, and a class of c frequent ones, indexed as
    pairs, stands for c - 1 of them.  If an entry is the first that two sets
    share, as many shingles as the second array says are absent from the other.
    """
    n = len(shingles)
    need = n // 5 + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    rare = shingles[~often][:need]
    entries, places = [rare], [np.arange(len(rare))]
    if len(rare) < need:
        rest = shingles[often]
        if n < SMALL_SET:
            entries.append(rest[: need - len(rare)])
            places.append(np.arange(len(rare), need))
        # A partner has up to 1.25 times the size: both then use the classes of the larger one's octave.
        for octave in sorted({m.bit_length() - 1 for m in (n, n * 5 // 4) if m >= SMALL_SET}):
            kind = rest >> np.uint64(65 - octave)
            begins = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
            sizes = np.diff(np.append(begins, len(rest)))
            credit = np.cumsum(sizes - 1)
            used = int(np.searchsorted(credit, need - len(rare))) + 1
            before = np.repeat(len(rare) + credit - sizes + 1, sizes)
            end = begins[used] if used < len(begins) else len(rest)
            kind, part = kind[:end], rest[:end]
            for gap in range(1, end):
                same = kind[gap:] == kind[:-gap]
                if not same.any():
                    break
                entries.append(mix(part[:-gap][same] * np.uint64(31) + part[gap:][same] + np.uint64(octave)))
                places.append(before[gap:end][same])
    return np.concatenate(entries), np.concatenate(places)


def rarest_entries(shingles: np.ndarray, frequent: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n // 5 + 1 least common shingles of one sorted set, and how many stand before each of them."""
    log = np.zeros(len(shingles), np.int8)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        log = np.where(frequent[at] == shingles, logs[at], log)
    first = np.argsort(log, kind="stable")[: len(shingles) // 5 + 1]
    return shingles[first], np.arange(len(first))


def parity_bits(shingles: np.ndarray) -> bytes:
    """Parity of the shingles on each bit of a bitmap, two to four bits a shingle."""
    size = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=size).astype(np.uint8) & 1).tobytes()


def differing_bits(x: bytes, y: bytes) -> int:
    """Bits in which two bitmaps differ, the longer one folded to the other's size."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())


INDEX = "doc_id long, n long, key1 long, key2 long, entries array<long>, places array<int>, bits binary"


def _indexed(width: int, frequent: Broadcast, entries_of: Callable):
    """Per document: set size, a key of the set, its entries by ``entries_of`` and its bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in slices(batch.column(1)):
                hashes, bounds = Words(data, offsets).shingles(width)
                sizes, keys, entries, places, bits = [], [], [], [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own = np.unique(hashes[a:b])
                    found, before = entries_of(own, *table) if len(own) else (own, own)
                    sizes.append(len(own))
                    keys.append((int(own.sum()), int(mix(own).sum())))
                    entries.append(found)
                    places.append(before.astype(np.int32))
                    bits.append(parity_bits(own))
                ends = np.concatenate(([0], np.cumsum([len(e) for e in entries]))).astype(np.int32)
                key = np.array(keys, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(sizes)),
                        pa.array(np.array(sizes, np.int64)),
                        pa.array(key[:, 0]),
                        pa.array(key[:, 1]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(entries).view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(places))),
                        pa.array(bits, pa.binary()),
                    ],
                    ["doc_id", "n", "key1", "key2", "entries", "places", "bits"],
                )

    return run


def _sets(width: int):
    """Sorted shingle sets as binary columns, eight bytes a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in slices(batch.column(1)):
                hashes, bounds = Words(data, offsets).shingles(width)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sets)), pa.array(sets, pa.binary())], ["node", "shingles"]
                )

    return run


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both sets, those with 100 * intersection >= 80 * union."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            both = np.concatenate((np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)))
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= 80 * (len(both) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both bitmaps, those that may be similar.

    Similar sets differ in at most a ninth of the sum of their sizes.
    """
    for batch in batches:
        total, x, y = (batch.column(i).to_pylist() for i in (2, 3, 4))
        keep = [9 * differing_bits(a, b) <= n for n, a, b in zip(total, x, y)]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, rows: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar: by bitmap, then by their whole shingle sets."""
    left = rows.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("x"))
    right = rows.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("y"))
    pairs = saved(
        pairs.join(left, "a").join(right, "b").select("a", "b", F.expr("n_a + n_b"), "x", "y")
        .mapInArrow(_close, "a long, b long"),
        "close-pairs",
    )
    wanted = _small(saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared"))
    sets = saved(
        docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(width), "node long, shingles binary"), "shingle-sets"
    )
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long")


def _small(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast when it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _shared_entries(index: DataFrame) -> DataFrame:
    """``entry``, ``node``, ``n``, ``rest`` of the entries that several sets have, and the entry's ``size``."""
    entry = (
        index.select(F.col("doc_id").alias("node"), F.col("n").cast("int").alias("n"), F.inline(F.arrays_zip("entries", "places")))
        .select(F.col("entries").alias("entry"), "node", "n", (F.col("n") - F.col("places")).alias("rest"))
    )
    shared = entry.groupBy("entry").count().where("count > 1").select("entry", F.col("count").alias("size"))
    return saved(entry.join(shared, "entry"), "shared-entries")


def _grouped(entry: DataFrame, links: DataFrame) -> DataFrame:
    """``entry`` with the groups of its node and its hub: ``component`` and ``main``."""
    known = _small(saved(connected_components(links), "components"))
    return (
        entry.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
        .join(known.toDF("hub", "main"), "hub", "left").withColumn("main", F.coalesce("main", "hub"))
    )


def _links_within(
    entry: DataFrame, links: DataFrame | None, compare: Callable[[DataFrame], DataFrame], crowd: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """``links`` and those that connect the similar members of each entry.

    With ``crowd``, entries with more members than that outside their hub's
    group are left open, and the second result names all members of these.
    """
    # First each member with the one that has the fewest shingles of its own.
    hub = entry.groupBy("entry").agg(F.min(F.struct(F.expr("-rest / n").alias("own"), "node", "n", "rest")).alias("hub"))
    entry = saved(entry.join(hub.select("entry", "hub.node", "hub.n", "hub.rest").toDF("entry", "hub", "hub_n", "hub_rest"), "entry"), "entries")
    apart = entry if links is None else _grouped(entry, links).where("component <> main")
    first = saved(
        apart.where("node <> hub and 4 * (n + hub_n) <= 9 * least(rest, hub_rest)")
        .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(),
        "first-pairs",
    )
    found = compare(first)
    links = saved(found if links is None else links.union(found), "first-links")

    # Then those that are not in that one's group with all others of the entry.
    # An entry of two documents has no other pair than the one already compared.
    placed = _grouped(entry.where("size > 2"), links).select("entry", "node", "n", "rest", "component", "main")
    strays = saved(placed.where("component <> main"), "strays")
    crowded = None
    if crowd is not None:
        full = _small(saved(strays.groupBy("entry").count().where(F.col("count") > crowd).select("entry"), "crowded-entries"))
        crowded = saved(entry.join(full, "entry", "left_semi").select("node").distinct(), "crowded")
        strays = strays.join(full, "entry", "left_anti")
    second = saved(
        placed.alias("y").join(_small(strays).alias("x"), "entry")
        .where("x.component <> y.component and 4 * (x.n + y.n) <= 9 * least(x.rest, y.rest)")
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti"),
        "second-pairs",
    )
    return saved(links.union(compare(second)), "links-of-texts"), crowded


def similarity_components(docs: DataFrame, width: int = 5) -> DataFrame:
    """Groups of documents that links of similar texts connect.

    ``docs`` needs ``doc_id`` (unique) and ``text``.  Returns one row per
    document: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest doc_id that links reach, itself included), ``n_verified_links``
    (links of its set that were verified to connect the group; not all of its
    similar texts, as a group needs no comparison of all its pairs).  Null and
    empty texts have no shingles and no links.  Rows with a null ``doc_id``
    keep null components.  Texts of under ``width`` words count as one
    shingle.  Sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    hashes, logs = frequent_shingles(docs, width)
    frequent = spark.sparkContext.broadcast((hashes,))
    rows = saved(docs.mapInArrow(_indexed(width, frequent, index_entries), INDEX), "shingle-index")
    owners = rows.where("n > 0 and doc_id is not null").groupBy("n", "key1", "key2").agg(F.min("doc_id").alias("node"))
    members = saved(rows.select("doc_id", "n", "key1", "key2").join(owners, ["n", "key1", "key2"], "left"), "members")

    copies = _small(saved(members.where("doc_id <> node").select("doc_id"), "copies"))
    compare = lambda pairs: _verified(pairs, rows, docs, width)
    different = rows.join(copies, "doc_id", "left_anti").where("n > 0 and doc_id is not null")
    links, crowded = _links_within(_shared_entries(different), None, compare, CROWD)
    if not crowded.isEmpty():
        again = docs.join(_small(crowded), F.col("doc_id") == F.col("node"), "left_semi")
        ranked = spark.sparkContext.broadcast((hashes, logs))
        index = again.mapInArrow(_indexed(width, ranked, rarest_entries), INDEX)
        links, _ = _links_within(_shared_entries(saved(index, "rarest-shingles")), links, compare)
    groups = connected_components(links)
    degree = (
        links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_verified_links"))
    )
    return (
        members.join(groups.join(degree, "node", "left"), "node", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "node", "doc_id").alias("component_id"),
            F.coalesce("n_verified_links", F.lit(0)).alias("n_verified_links"),
        )
    )


def keep_one_per_group(docs: DataFrame, width: int = 5) -> DataFrame:
    """``docs`` without all but the first document (smallest id) of each group of similar texts.

    Of rows that repeat an id and its text, one stays.  Documents without words
    all stay: they are linked with nothing.  Rows with a null id stay too.
    """
    groups = saved(similarity_components(docs, width), "groups")
    copies = groups.where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(
        groups.where("n_shingles > 0 and doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if repeated.isEmpty():
        return kept
    repeated = _small(repeated)
    one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(one_each)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``similarity_components`` of the landed documents."""
    return similarity_components(read_table(spark, folder, "documents"))
