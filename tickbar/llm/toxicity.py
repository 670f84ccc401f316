"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words; a factorization machine also learns which
terms matter together, such as an insult next to the name of a group.  Terms
are the lower-case words of a text and their beginnings of four to six bytes,
hashed into slots.  The slots that tell the classes apart best become the
features; their values say how densely a text uses them, so length does not
count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.tables import keyed_rows, read_table
from tickbar.llm.text import LETTERS, Words, mix, slices

#: Hash slots for terms, and how many of them the model uses.
SLOTS, FEATURES = 1 << 16, 256
#: Labelled rows the model is fitted on, at most.
FIT_ROWS = 20_000
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7
_PREFIXES = (4, 5, 6)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and slot of each term, and the number of words of each text."""
    words = Words(data, offsets, spaces=~LETTERS)
    text = np.repeat(np.arange(len(offsets) - 1), words.counts)
    terms = [words.hashes]
    texts = [text]
    for k in _PREFIXES:
        longer = words.ends - words.starts >= k
        terms.append(words.prefixes(k)[longer] + np.uint64(k))
        texts.append(text[longer])
    slot = (mix(np.concatenate(terms)) % np.uint64(SLOTS)).astype(np.int64)
    return np.concatenate(texts), slot, words.counts


def _densities(texts: np.ndarray, slots: np.ndarray, counts: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Feature matrix: 1 for a slot that takes half a percent of the words or more."""
    at = columns[slots]
    used = at >= 0
    width = int(columns.max()) + 1
    cells = np.bincount(texts[used] * width + at[used], minlength=len(counts) * width).reshape(len(counts), width)
    return np.minimum(1.0, 200.0 * cells / np.maximum(counts, 100)[:, None]).astype(np.float32)


def _slot_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot: toxic and clean documents that use it."""
    seen = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, offsets in slices(batch.column(0)):
            texts, slots, _ = _terms(data, offsets)
            once = np.unique(texts * SLOTS + slots)
            kind = toxic[first + once // SLOTS]
            for k in (0, 1):
                seen[k] += np.bincount(once[kind == k] % SLOTS, minlength=SLOTS)
    used = np.flatnonzero(seen.sum(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(seen[1][used]), pa.array(seen[0][used])], ["slot", "toxic", "clean"]
    )


@dataclass
class FactorizationMachine:
    """bias + w.x + sum over pairs of <v_i, v_j> x_i x_j, through a logistic function."""

    columns: np.ndarray
    bias: float
    w: np.ndarray
    v: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        pairs = 0.5 * ((x @ self.v) ** 2 - (x**2) @ (self.v**2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.w + pairs, -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, columns: np.ndarray, factors: int = 4, seed: int = 3):
    """Fit by Adam on mini-batches, with weight decay; the rarer class weighs up to five times as much."""
    draw = np.random.default_rng(seed)
    share = min(max(y.mean(), 0.01), 0.99) if len(y) else 0.01
    theta = [
        np.array([np.log(share / (1 - share))], np.float32),
        np.zeros(x.shape[1], np.float32),
        draw.normal(0, 0.01, (x.shape[1], factors)).astype(np.float32),
    ]
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    weight = np.where(y == 1, min(5.0, (1 - share) / share), 1.0)
    batches = max(1, len(y) // 256)
    step = 0
    for _ in range(max(20, 800 // batches) if len(y) else 0):
        order = draw.permutation(len(y))
        for rows in np.array_split(order, batches):
            step += 1
            b, w, v = theta
            xb = x[rows]
            inner = xb @ v
            error = FactorizationMachine(columns, b[0], w, v).scores(xb) - y[rows]
            error = (error * weight[rows] / len(rows)).astype(np.float32)
            grads = [
                error.sum(keepdims=True),
                xb.T @ error + 1e-4 * w,
                xb.T @ (error[:, None] * inner) - v * ((xb**2).T @ error)[:, None] + 1e-3 * v,
            ]
            for k, g in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                theta[k] = theta[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                )
    return FactorizationMachine(columns, float(theta[0][0]), theta[1], theta[2])


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model from ``labels(doc_id, toxic)`` on the texts of ``docs``.

    It is fitted on at most ``FIT_ROWS`` labelled rows, drawn by a hash of
    their id.  Labels other than 0 and 1 are ignored.  Without usable labels
    every text gets the same low score.
    """
    spark = docs.sparkSession
    drawn = (
        labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    )
    rows = spark.createDataFrame(drawn.toArrow())
    known = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic")
    counts = known.mapInArrow(_slot_documents, "slot long, toxic long, clean long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (toxic or 0) + 1, (clean or 0) + 1
    p, q, both = F.col("toxic") / toxic, F.col("clean") / clean, (F.col("toxic") + F.col("clean") + 1) / (toxic + clean)
    # How much the classes differ in using a slot, in standard deviations of the pooled share.
    gap = F.abs(p - q) / F.sqrt(both * (1 - both) + 1e-9)
    best = [r[0] for r in counts.orderBy(F.desc(gap), "slot").limit(FEATURES).select("slot").collect()]
    columns = np.full(SLOTS, -1, np.int32)
    columns[best] = np.arange(len(best))
    if not best:
        columns[0] = 0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(0)):
                x = _densities(*_terms(data, offsets), columns)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(x)), pa.array([r.tobytes() for r in x], pa.binary())], ["toxic", "x"]
                )

    table = known.mapInArrow(features, "toxic long, x binary").toArrow()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, int(columns.max()) + 1)
    return fit_machine(x, table["toxic"].to_numpy().astype(np.float32), columns)


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.columns, model.bias, model.w, model.v))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*shared.value)
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                x = _densities(*_terms(data, offsets), machine.columns)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(x)), pa.array(machine.scores(x).astype(np.float64))],
                    ["doc_id", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7).

    The model learns from labelled documents that are not held out, and sees
    nothing but texts.  One row per row of ``docs``; empty and null texts get
    the score of a text without any known term.
    """
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``score_toxicity`` of the landed documents and labels."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that ``score_toxicity`` predicts as toxic.

    Rows without an id are judged by their text and go like any other; columns
    besides ``doc_id`` and ``text`` may have any name.
    """
    rows = keyed_rows(docs)
    toxic = score_toxicity(rows.select("doc_id", "text"), labels).where("predicted = 1").select("doc_id").distinct()
    return rows.join(toxic, "doc_id", "left_anti").select("row.*")
