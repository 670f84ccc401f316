"""Smoothed probabilities and text statistics against plain versions, with texts made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tickbar.llm import perplexity

SCHEMA = "doc_id long, text string, lang string, row string, pairs string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    common = [f"w{i}" for i in range(12)]
    text = lambda k: " ".join(draw.choice(common) if draw.random() < 0.8 else f"r{draw.randrange(400)}" for _ in range(k))
    found = [(i, text(draw.randint(1, 300)), ("en", "fr", None)[i % 3]) for i in range(60)]
    return found + [(100, None, "en"), (101, "", None), (102, " \n ", "de"), (103, "Only ONE only one", "de"), (104, text(9000), "en")]


def plain_logs(rows, rare):
    """Mean negative logarithm per text, from dictionaries of counts."""
    words = {i: (lang, re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())) for i, text, lang in rows}
    counts = defaultdict(Counter)
    for lang, text in words.values():
        counts[lang].update(text)
    known = {l: {w for w, n in c.items() if n * rare >= math.sqrt(sum(c.values()))} for l, c in counts.items()}
    pairs = Counter()
    read = {}
    for i, (lang, text) in words.items():
        text = [(lang, w if w in known[lang] else None) for w in text]
        read[i] = list(zip([(lang, None), *text], text))
        pairs.update(read[i])
    d = perplexity.discounts(Counter(pairs.values()))
    total, given, before = Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        total[a] += n
        given[a] += d[min(n, 3) - 1]
        before[b] += 1
    of_lang = Counter()
    for lang in known:
        for w in known[lang] | {None}:
            of_lang[lang] += before[lang, w] + 1
    for i, found in read.items():
        logs = [
            math.log((pairs[a, b] - d[min(pairs[a, b], 3) - 1]) / total[a] + given[a] / total[a] * (before[b] + 1) / of_lang[b[0]])
            for a, b in found
        ]
        yield i, -sum(logs) / len(logs) if logs else None


@pytest.mark.parametrize("frequent, chunk", [(1 << 21, 3_000_000), (50, 100)])
def test_log_perplexity(spark, rows, monkeypatch, frequent, chunk):
    """Few broadcast pairs leave the others to a join, and small tables are merged, with the same result."""
    monkeypatch.setattr(perplexity, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(perplexity, "_CHUNK", chunk)
    monkeypatch.setattr(perplexity, "RARE_WORD", 2)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = {r.doc_id: r.log_perplexity for r in perplexity.text_perplexity(docs).collect()}
    assert got == {i: pytest.approx(x) if x is not None else None for i, x in plain_logs(rows, 2)}


def test_probabilities_sum_to_one(spark):
    """After any word, the seen and unseen words of its language share the whole probability."""
    import numpy as np

    docs = spark.createDataFrame([(1, "a b a c a b b a c c a b a d", "en")], "doc_id long, text string, lang string")
    model, pairs = perplexity.fit_model(docs)
    counts = dict(map(tuple, pairs.collect()))
    size = len(model.vocabulary)
    assert size == 5
    for first in {k >> 32 for k in counts}:
        seen = np.array([k for k in counts if k >> 32 == first])
        unseen = model._left[first] * sum(model._company[w] for w in range(size) if first << 32 | w not in counts)
        assert np.exp(model.logs(seen, np.array([counts[k] for k in seen]))).sum() + unseen == pytest.approx(1)


def test_symbols_and_lines(spark):
    text = "a # b\n\n a # b\na # b\n<x>|\n \n<x>|\nend%"
    docs = spark.createDataFrame([(1, text, "en"), (2, "a # b", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.n_symbols, r.n_dup_lines) for r in perplexity.judge_quality(docs).collect()}
    lines = [x for x in text.split("\n") if x.split()]
    assert got == {1: (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))), 2: (1, 0)}


def test_no_rows(spark):
    assert perplexity.judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_memory_of_counting():
    """A task counts three million words without holding a row for each."""
    import tracemalloc

    import pyarrow as pa

    text = " ".join(f"w{i % 5000}" for i in range(150_000))
    batches = [pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["lang", "text"])] * 20
    tracemalloc.start()
    try:
        found = list(perplexity._counted(perplexity.word_keys)(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(len(b) for b in found) == 5000
    assert {n for b in found for n in b.column(2).to_pylist()} == {600}
    assert peak < 100 << 20
