"""Steps that drop, mix and shard documents keep all columns and treat rows without an id like others.

The rude words and benchmark items are made up for the test.
"""

import random
import time

import numpy as np
import pytest

from tickbar.llm import decontamination, mixing, sharding, toxicity
from tickbar.llm.token_counts import build_automaton, count_pieces

EXTRA = ["copies", "again", "_copy", "key", "row", "shingle", "term", "size"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    rows = [" ".join(word() for _ in range(30)) for _ in range(80)]
    return [r + " blargh zonk blargh" if i % 4 == 0 else r for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i < 60 else None, t, ("a", None)[i % 2], *[f"{c}{i}" for c in EXTRA]) for i, t in enumerate(texts)]
    rows += [(200, None, "a", *EXTRA), (None, "", None, *EXTRA)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA))


def kept(df, columns=("text", *EXTRA)):
    return sorted(([r[c] for c in columns] for r in df.collect()), key=str)


def test_toxic_texts_go(spark):
    draw = random.Random(6)
    text = lambda bad: " ".join(draw.choice("ka lo mi ru te so na vi".split()) for _ in range(20)) + " blargh zonk grunf" * 3 * bad
    rows = [(i if i < 900 else None, text(i % 4 == 0), f"term{i}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(900)], "doc_id long, toxic int, quality int")
    left = toxicity.without_toxic(docs, labels)
    assert left.columns == docs.columns
    assert kept(left, docs.columns) == kept(docs.where("text not like '%zonk%'"), docs.columns)


def test_leaks_go(spark, docs, texts):
    items = spark.createDataFrame([(k, " ".join(texts[k].split()[3:20])) for k in (5, 70)], "item_id int, text string")
    left = decontamination.without_leaks(docs, items)
    assert left.columns == docs.columns
    assert kept(left) == kept(docs.where(~docs.text.isin([texts[5], texts[70]]) | docs.text.isNull()))


def test_mix_and_shards_keep_columns(docs):
    mixed = mixing.mixed_documents(docs, weights=(1,), share=1.0, most=1)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in kept(mixed)} <= {tuple(r) for r in kept(docs)}
    sharded = sharding.sharded_documents(docs, shards=3)
    assert sharded.columns == [*docs.columns, "shard", "slot"] and kept(sharded) == kept(docs)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.without_leaks(none, items).count() == 0 and decontamination.without_leaks(docs, items).count() == docs.count()
    assert mixing.mixed_documents(none).count() == 0 and sharding.sharded_documents(none).count() == 0


def test_pieces_of_long_words():
    pieces = [b" a", b"ab", b"abab", b"bba", b" q", b"ba"]
    automaton = build_automaton(pieces)
    whole = {*pieces, *(bytes([b]) for b in range(256))}

    def greedy(word):
        at = n = 0
        while at < len(word):
            at += max(k for k in range(1, 5) if word[at : at + k] in whole and len(word[at : at + k]) == k)
            n += 1
        return n

    draw = random.Random(1)
    words = [bytes(draw.choice(b"abq") for _ in range(n)) for n in (1, 5, 2500, 9000, 9001, 40)]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    got = count_pieces(data, ends - [len(w) for w in words], ends, automaton)
    assert got.tolist() == [greedy(b" " + w) for w in words]
    begin = time.process_time()
    count_pieces(np.resize(data, 1_000_000), np.array([0]), np.array([1_000_000]), automaton)
    assert time.process_time() - begin < 5


def test_shards_shuffle_texts_once(spark, docs):
    """Whole rows are dealt out by id and text one time, and each gets a place of its own."""
    sharded = sharding.sharded_documents(docs.union(docs), shards=3)
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "doc_id" in line]) == 1
    places = [(r.shard, r.slot) for r in sharded.select("shard", "slot").collect()]
    assert len(set(places)) == len(places) == 2 * docs.count()
