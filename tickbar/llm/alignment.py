"""How the tokens of two tokenizers line up, over the whole collection.

Equal texts are brought together by a shuffle of the full texts, and each
different text is encoded and aligned once.  Its pairs of linked tokens count as
often as documents have the text; the measures then go back to all of them.

Neither tokenizer joins letters across a single space between two words.  A text
is therefore cut there, and a task encodes and aligns each different piece once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.joins import join_spread
from tickbar.llm.tables import read_table, saved

#: Token pairs whose counts are broadcast, at most (17 bytes each).
FREQUENT_PAIRS = 1 << 19
#: Pieces that a task remembers, at most, and characters of texts it works on at a time.
REMEMBERED = 500_000
SLICE_CHARS = 1 << 20
_SPACE = "▁"
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


class TokenizerPair:
    """A byte-level tokenizer A and a word-piece tokenizer B, from the contents of their files."""

    def __init__(self, byte_model: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_model)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        self.bytes_a = {i: bytes(letters.get(c, 63) for c in entry) for entry, i in self._a.get_vocab().items()}
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        split = json.loads(byte_model).get("pre_tokenizer") or {}
        apart = split.get("type") == "ByteLevel" and split.get("use_regex", True)
        apart = apart and not any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)
        self._cut = re.compile(r" (?<=\S )(?=\S)") if apart else None

    def cut(self, text: str) -> list[str]:
        """Pieces that both tokenizers encode on their own; a space stood between them."""
        return self._cut.split(text) if self._cut else [text]

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of A and of B of each piece with a space before it; none where they do not spell it."""
        spelled = [" " + p for p in pieces]
        a = [e.ids for e in self._a.encode_batch_fast(spelled, add_special_tokens=False)]
        b = self._b.encode(pieces, num_threads=1)
        for k, text in enumerate(spelled):
            text = text.encode()
            if not b"".join(map(self.bytes_a.__getitem__, a[k])) == text == b"".join(map(self.bytes_b.__getitem__, b[k])):
                a[k], b[k] = [], []
        return a, b


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Pieces:
    """Aligned pieces that a task remembers, by number.

    ``spelled`` writes the groups of a piece as ``a1,a2|b1;`` and so on.
    """

    def __init__(self, pair: TokenizerPair):
        self._pair = pair
        self._sizes = [np.array([len(t[i]) if i in known else 0 for i in range(max(known) + 1)]) for t, known in (
            (pair.bytes_a, pair.bytes_a.keys()), (pair.bytes_b, range(len(pair.bytes_b))))]
        # Each token number with the sign that follows it: in a run, at the end of A's, at the end of B's.
        self._names = [f"{i}{sign}" for i in range(max(map(len, self._sizes))) for sign in ",|;"]
        self.numbers: dict[str, int] = {}
        self.spelled: list[str] = []
        self._measures = array("q")
        self._links, self._ends = array("q"), array("q", [0])

    def add(self, pieces: list[str]) -> None:
        """Encode and align new pieces, all at once: end to end, tokens of both end wherever a piece does."""
        if not pieces:
            return
        lists = self._pair.encode(pieces)
        counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in lists]
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip(lists, counts))
        ends = [np.cumsum(size[t]) for size, t in zip(self._sizes, (a, b))]
        both = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(both, e) for e in ends)
        in_a, in_b = (np.bincount(g, minlength=len(both)) for g in (group_a, group_b))

        last_of_b = np.concatenate(([0], np.cumsum(in_b)))
        partners, width = _gather(b, last_of_b, group_a)
        links = np.repeat(a << 32, width) | partners

        # Where the groups, tokens and links of each piece end.
        tokens = [np.concatenate(([0], np.cumsum(n))) for n in counts]
        groups = np.concatenate(([0], np.cumsum(in_a)))
        groups = np.searchsorted(groups, tokens[0])
        link_ends = np.concatenate(([0], np.cumsum(width)))[tokens[0]]

        side = np.concatenate((2 * group_a, 2 * group_b + 1))
        order = np.argsort(side, kind="stable")
        side = side[order]
        final = np.append(side[1:] != side[:-1], True)[: len(side)]
        names = list(map(self._names.__getitem__, (3 * np.concatenate((a, b))[order] + final * (1 + side % 2)).tolist()))
        where = (tokens[0] + tokens[1]).tolist()

        self.numbers.update(zip(pieces, range(len(self.spelled), len(self.spelled) + len(pieces))))
        self.spelled += ["".join(names[i:j]) for i, j in zip(where, where[1:])]
        self._measures.frombytes(np.stack((*counts, np.diff(groups), np.diff(link_ends)), axis=1).astype(np.int64).tobytes())
        self._ends.frombytes((link_ends[1:] + len(self._links)).astype(np.int64).tobytes())
        self._links.frombytes(links.tobytes())

    def measures(self) -> np.ndarray:
        return np.array(self._measures, np.int64).reshape(-1, 4)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs of all pieces end to end, and where each piece's begin."""
        return np.array(self._links, np.int64), np.array(self._ends, np.int64)


def _gather(values: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``wanted`` of ``values`` end to end, and their lengths."""
    sizes = ends[wanted + 1] - ends[wanted]
    shift = np.repeat(ends[wanted] - np.cumsum(sizes) + sizes, sizes)
    return values[shift + np.arange(len(shift))], sizes


def _aligned(models):
    """Per text: its measures, the digest of its groups, its different links and how often it has each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*models.value)
        pieces = _Pieces(pair)
        for batch in batches:
            texts, first = batch.column(2), 0
            sizes = np.cumsum([len(t.as_buffer()) for t in texts])
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_CHARS, "right")))
                cut = [pair.cut(t.as_py()) for t in texts.slice(first, last - first)]
                if len(pieces.numbers) > REMEMBERED:
                    pieces = _Pieces(pair)
                pieces.add(list({p: None for c in cut for p in c if p not in pieces.numbers}))
                numbers = [list(map(pieces.numbers.__getitem__, c)) for c in cut]
                every = pieces.measures()
                measures = [every[n].sum(axis=0) if every[n, 0].all() else np.zeros(4, np.int64) for n in numbers]
                digests = [
                    sha256("".join(map(pieces.spelled.__getitem__, n))[:-1].encode()).hexdigest() if m[0] else ""
                    for n, m in zip(numbers, measures)
                ]
                values, ends = pieces.links()
                links, times = [], []
                for n, m in zip(numbers, measures):
                    once, often = np.unique(np.array(n if m[0] else [], np.int64), return_counts=True)
                    found, width = _gather(values, ends, once)
                    found, which = np.unique(found, return_inverse=True)
                    links.append(found)
                    times.append(np.bincount(which, np.repeat(often, width), len(found)).astype(np.int32))
                where = np.concatenate(([0], np.cumsum([len(x) for x in links]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first)]
                    + [pa.array(c) for c in np.array(measures).T.copy()]
                    + [pa.array(digests, pa.string())]
                    + [pa.ListArray.from_arrays(pa.array(where), pa.array(np.concatenate(x))) for x in (links, times)],
                    ["mark", "copies", *_MEASURES, "groups_sha256", "links", "times"],
                )
                first = last

    return run


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that have each link, summed over a few texts at a time."""
    for batch in batches:
        links = batch.column(1)
        sizes = np.diff(links.offsets.to_numpy())
        keys, which = np.unique(links.flatten().to_numpy(), return_inverse=True)
        n = np.bincount(which, np.repeat(batch.column(0).to_numpy(), sizes), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["link", "n"])


def _summed(frequent):
    """Per text: sums over its frequent links, and its other links with how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = frequent.value
        for batch in batches:
            lists = batch.column(1)
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            links, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
            known = keys[at] == links if len(keys) else np.zeros(len(links), bool)
            sums = np.zeros((2, len(lists)), np.int64)
            np.add.at(sums[0], text[known], times[known] * best[at[known]])
            np.add.at(sums[1], text[known], times[known] * counts[at[known]])
            ends = np.concatenate(([0], np.cumsum(np.bincount(text[~known], minlength=len(lists))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums[0]), pa.array(sums[1])]
                + [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[~known])) for x in (links, times)],
                ["mark", "n_best", "count_sum", "links", "times"],
            )

    return run


def align_tokenizers(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """Alignment measures of every whole text of ``docs(doc_id, text)``.

    ``byte_model`` is the path of a byte-level tokenizer file (A),
    ``piece_model`` that of a sentence-piece model (B); the session's main
    process reads them.  A encodes the text with a space before it, B adds one.
    Where tokens of both end at the same byte, a group ends.  Returns
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of an A and a B
    token of one group), ``n_best`` (links no less common than any other link
    of their A token), ``count_sum`` (over the links, documents that have the
    pair) and ``groups_sha256`` (digest of the groups as text).  Null and empty
    texts, and texts that a tokenizer does not spell byte by byte, have zeros
    and an empty digest.  Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    with open(byte_model, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = saved(
        texts.select(F.sha2("text", 256).alias("mark"), "copies", "text").mapInArrow(
            _aligned(models),
            f"mark string, copies long, {', '.join(f'{m} long' for m in _MEASURES)}, groups_sha256 string, "
            "links array<long>, times array<int>",
        ),
        "aligned-texts",
    )
    counts = saved(
        aligned.select("copies", "links").mapInArrow(_pair_counts, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")),
        "link-counts",
    )
    # One row per token of A, so its vocabulary bounds the table.
    most = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("n").alias("most"))
    counts = saved(
        counts.withColumn("a", F.shiftright("link", 32)).join(F.broadcast(most), "a")
        .select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best")),
        "ranked-links",
    )
    often = F.col("n") > (counts.agg(F.sum("n")).first()[0] or 0) // FREQUENT_PAIRS
    table = counts.where(often).toArrow().sort_by("link")
    frequent = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("link", "n", "best")))
    sums = saved(
        aligned.select("mark", "links", "times").mapInArrow(
            _summed(frequent), "mark string, n_best long, count_sum long, links array<long>, times array<long>"
        ),
        "summed-links",
    )
    rare = (
        sums.select("mark", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times"))))
        .join(counts.where(~often), "link")
        .select("mark", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    )
    sums = sums.select("mark", "n_best", "count_sum").union(rare).groupBy("mark").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    measures = saved(aligned.drop("links", "times").join(sums, "mark"), "text-measures")
    rows = saved(docs.select("doc_id", F.sha2("text", 256).alias("mark")), "text-marks")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (*_MEASURES, "n_best", "count_sum")]
    return join_spread(rows, measures, "mark", "copies").select(
        "doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``align_tokenizers`` of the landed documents; the models' folder defaults to ``TOKENIZER_DIR``."""
    models = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        read_table(spark, folder, "documents"),
        os.path.join(models, "byte_bpe_50k.json"), os.path.join(models, "piece_bpe_32k.model"),
    )
