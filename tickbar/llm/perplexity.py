"""Quality rules: fixed text statistics, and perplexity bands per language.

A model of word pairs with modified Kneser-Ney smoothing is counted by Spark
over all documents, for each language its own.  It grows with the corpus: the
vocabulary takes in more words, and every pair of them that occurs is kept.  The
most frequent pairs are broadcast as sorted arrays of hashes; what a text needs
beyond them it gets by a join.  A document whose perplexity lies far outside the
usual band of its language, above or below, is rejected: above it reads like no
text of the corpus, below it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.tables import read_table, saved
from tickbar.llm.text import Words, mix, slices

#: A language of N words knows those that occur sqrt(N) / 8 times, so 8 * sqrt(N) at most.
RARE_WORD = 8
#: Word pairs that are broadcast, at most (16 bytes each).
FREQUENT_PAIRS = 1 << 21
#: Width of a band: multiples of the median distance from a language's median.
BAND = 6.0
MIN_WORDS = 50
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: Keys that a counting task holds, about, and rows of the batches it hands on.
_CHUNK = 1_000_000
_BATCH = 1 << 16


def _merged(keys: np.ndarray, langs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, with its language and the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[first], langs[order[first]], np.add.reduceat(n[order], first) if len(keys) else n


def _counted(keys_of):
    """A task that counts the keys of its texts, with their language, in tables of bounded size.

    Every slice of texts is counted before it is held, so a task never holds a
    row per word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows(keys, langs, n):
            for k in range(0, len(keys), _BATCH):
                part = [pa.array(x[k : k + _BATCH].view(np.int64)) for x in (langs, keys, n)]
                yield pa.RecordBatch.from_arrays(part, ["lang", "key", "n"])

        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                words = Words(data, offsets)
                langs = batch.column(0).slice(first, len(offsets) - 1).to_numpy()
                keys = keys_of(words, langs)
                held.append(_merged(keys, np.repeat(langs, words.counts), np.ones(len(keys), np.int64)))
                size += len(held[-1][0])
                if size > _CHUNK:
                    held = [_merged(*(np.concatenate(column) for column in zip(*held)))]
                    size = len(held[0][0])
                    if size > _CHUNK // 2:
                        yield from rows(*held[0])
                        held, size = [], 0
        if held:
            yield from rows(*_merged(*(np.concatenate(column) for column in zip(*held))))

    return run


def word_keys(words: Words, langs: np.ndarray) -> np.ndarray:
    """Keys of all words; the same word of another language has another one."""
    return mix(words.hashes + np.repeat(mix(langs.view(np.uint64)), words.counts))


def word_pairs(words: Words, langs: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Key of each word with the one before it: their places in the vocabulary, 32 bits each.

    All words that a language does not know count as one, and one of those stands
    before each text.
    """
    unknown = np.searchsorted(vocabulary, mix(langs.view(np.uint64)))
    every = np.repeat(unknown, words.counts)
    keys = word_keys(words, langs)
    at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
    number = np.where(vocabulary[at] == keys, at, every)
    before = np.roll(number, 1)
    first = words.bounds[:-1][words.counts > 0]
    before[first] = every[first]
    return before << 32 | number


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Kneser-Ney discounts of pairs seen once, twice and more often, from the numbers of pairs seen 1 to 4 times."""
    n1, n2, n3, n4 = (seen.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return np.array([0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return np.array([min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)])


class PairModel:
    """Smoothed probabilities of word pairs from their counts.

    Holds one row per word of the vocabulary: how often it comes first in a
    pair, the share it leaves to words not seen after it, and how likely a word
    is after unseen company.
    """

    def __init__(self, vocabulary, taken, total, left, company):
        self.vocabulary, self._taken, self._total, self._left, self._company = vocabulary, taken, total, left, company

    def logs(self, keys: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Natural logarithms of the probabilities of pairs that occur ``n`` times."""
        first, word = keys >> 32, keys & 0xFFFFFFFF
        own = (n - self._taken[np.minimum(n, 3) - 1]) / self._total[first]
        return np.log(own + self._left[first] * self._company[word])


def fit_model(docs: DataFrame) -> tuple[PairModel, DataFrame]:
    """The model of ``docs(text, lang)`` and the table of all word pairs: ``key``, ``n``.

    All words and all pairs are counted.  The main process holds a few numbers
    per word of the vocabulary, which grows with the square root of the corpus.
    """
    texts = docs.select(F.xxhash64("lang").alias("lang"), "text")
    schema = "lang long, key long, n long"
    words = saved(texts.mapInArrow(_counted(word_keys), schema).groupBy("lang", "key").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.join(totals, "lang").where(F.col("n") * RARE_WORD >= F.sqrt("total")).select("key", "lang").toArrow()
    langs = totals.select("lang").toArrow()["lang"].to_numpy()
    keys = np.concatenate((known["key"].to_numpy().view(np.uint64), mix(langs.view(np.uint64))))
    order = np.argsort(keys)
    vocabulary, lang_of = keys[order], np.concatenate((known["lang"].to_numpy(), langs))[order]

    pairs = saved(
        texts.mapInArrow(_counted(lambda w, l: word_pairs(w, l, vocabulary)), schema).groupBy("key").agg(F.sum("n").alias("n")),
        "word-pairs",
    )
    taken = discounts(dict(map(tuple, pairs.where("n <= 4").groupBy("n").count().collect())))
    size = len(vocabulary)

    def by_word(df: DataFrame, *columns: str) -> list[np.ndarray]:
        table = df.toArrow()
        out = [np.zeros(size) for _ in columns]
        for values, column in zip(out, columns):
            values[table["word"].to_numpy()] = table[column].to_numpy()
        return out

    d = F.when(F.col("n") == 1, float(taken[0])).when(F.col("n") == 2, float(taken[1])).otherwise(float(taken[2]))
    total, given = by_word(
        pairs.groupBy(F.shiftright("key", 32).alias("word")).agg(F.sum("n").alias("total"), F.sum(d).alias("given")), "total", "given"
    )
    (company,) = by_word(
        pairs.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("word")).agg(F.count("*").alias("before")), "before"
    )
    _, lang_of = np.unique(lang_of, return_inverse=True)
    company = (company + 1) / np.bincount(lang_of, company + 1)[lang_of] if size else company
    total = np.maximum(total, 1)
    return PairModel(vocabulary, taken, total, given / total, company), pairs


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def text_statistics(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[np.ndarray]:
    """word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    chars = _per_text(inside & ((data & 0xC0) != 0x80), offsets)
    symbols = _per_text(_SYMBOLS[data], offsets)

    text = np.repeat(np.arange(len(offsets) - 1), words.counts).astype(np.uint64)
    windows = mix(words.hashes[:-2] + mix(words.hashes[1:-1] + mix(words.hashes[2:] + text[2:])))
    windows = np.where(text[:-2] == text[2:], windows, mix(np.arange(len(windows), dtype=np.uint64) + np.uint64(1 << 62)))
    _, which, n = np.unique(windows, return_inverse=True, return_counts=True)
    again = (n[which] > 1) & (text[:-2] == text[2:])
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3 if len(again) else 0):
        covered[k : k + len(again)] |= again
    repeats = _per_text(covered, words.bounds)

    # Lines are runs between line breaks, white space included.
    breaks = np.zeros(256, bool)
    breaks[10] = True
    lines = Words(data, offsets, lower=False, spaces=breaks)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner = np.repeat(np.arange(len(offsets) - 1), lines.counts)[has_word]
    keys = mix(lines.hashes[has_word] + owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    duplicates = np.bincount(owner, minlength=len(offsets) - 1) - np.bincount(owner[first], minlength=len(offsets) - 1)
    return [chars, symbols, duplicates, repeats]


def _scored(shared):
    """Per text: its statistics, the sum of its pairs' logarithms, and the pairs that may have to be corrected.

    Pairs that were not broadcast are scored as if they occurred once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, logs = shared.value
        for batch in batches:
            for first, data, offsets in slices(batch.column(3)):
                rows = len(offsets) - 1
                exact = Words(data, offsets, lower=False)
                numbers = [exact.counts, *text_statistics(data, offsets, exact)]
                pairs = word_pairs(Words(data, offsets), batch.column(2).slice(first, rows).to_numpy(), model.vocabulary)
                once, which = np.unique(pairs, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, once), max(len(keys) - 1, 0))
                frequent = keys[at] == once if len(keys) else np.zeros(len(once), bool)
                values = model.logs(once, 1)
                values[frequent] = logs[at[frequent]]
                sums = np.diff(np.concatenate(([0.0], np.cumsum(values[which])))[exact.bounds])

                text = np.repeat(np.arange(rows), exact.counts)
                rare = ~frequent[which]
                found, times = np.unique(text[rare] * len(once) + which[rare], return_counts=True)
                ends = np.searchsorted(found, np.arange(rows + 1) * len(once)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), batch.column(1).slice(first, rows)]
                    + [pa.array(x.astype(np.int64)) for x in numbers]
                    + [pa.array(sums)]
                    + [
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(x))
                        for x in (once[found % max(len(once), 1)], times.astype(np.int32))
                    ],
                    ["doc_id", "lang", *STATISTICS, "logs", "pairs", "times"],
                )

    return run


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_perplexity(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, statistics and ``log_perplexity`` of every whole text.

    ``log_perplexity`` is the mean negative logarithm of the probabilities of a
    text's words, each after the word before it; null without words.
    """
    spark = docs.sparkSession
    model, pairs = fit_model(docs)
    often = F.col("n") > (pairs.agg(F.sum("n")).first()[0] or 0) // FREQUENT_PAIRS
    table = pairs.where(often).toArrow()
    keys, n = table["key"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((model, keys[order], model.logs(keys, n)[order]))

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How much likelier a pair is than one that occurs once."""
        for batch in batches:
            k, n = (c.to_numpy() for c in batch.columns)
            more = shared.value[0].logs(k, n) - shared.value[0].logs(k, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(more)], ["pair", "more"])

    numbers = ", ".join(f"{n} long" for n in STATISTICS)
    rows = saved(
        docs.select("doc_id", "lang", F.xxhash64("lang").alias("l"), "text")
        .mapInArrow(_scored(shared), f"doc_id long, lang string, {numbers}, logs double, pairs array<long>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()),
        "text-statistics",
    )
    repeated = pairs.where(~often & (F.col("n") > 1)).mapInArrow(corrections, "pair long, more double")
    more = (
        rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
        .join(repeated, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("more")).alias("more"))
    )
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    return rows.drop("pairs", "times").join(more, "row", "left").select(
        "doc_id", "lang", *STATISTICS, F.when(F.col("n_words") > 0, -logs / F.col("n_words")).alias("log_perplexity")
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every whole text of ``docs(doc_id, text, lang)``.

    ``base_failed``: under 50 words, or more than half of the words stand in
    repeated three-word windows.  ``kept`` is false for these, and for texts
    whose ``log_perplexity`` lies outside the band of their language: its
    median, plus and minus six times the median distance from it.  The null
    language is a language.  Texts without words have a null perplexity and
    fail.  Repeated rows are judged each.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = saved(text_perplexity(docs).withColumn("base_failed", failed), "text-perplexity")
    fair = rows.where("not base_failed")
    middle = fair.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    middle = middle.withColumnRenamed("lang", "l")
    spread = (
        fair.join(middle, F.expr("lang <=> l")).groupBy("l", "middle")
        .agg(F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10_000).alias("spread"))
    )
    usual = F.abs(F.col("log_perplexity") - F.col("middle")) <= BAND * F.greatest("spread", F.lit(0.01))
    return rows.join(spread, F.expr("lang <=> l"), "left").select(
        "doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
        "log_perplexity",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``judge_quality`` of the landed documents."""
    return judge_quality(read_table(spark, folder, "documents"))
