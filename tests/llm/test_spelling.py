"""Words and their variants against plain versions, with texts made up for the test."""

import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import pytest

from tickbar.llm import spelling


def near(x, y):
    """One letter inserted, deleted or replaced."""
    if len(x) < len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return len(x) == len(y) + 1 and any(x[:i] + x[i + 1 :] == y for i in range(len(x)))


def plain_forms(counts):
    rows = {}
    for word, n in counts.items():
        close = sorted((-counts[w], w) for w in counts if near(word, w))
        usual = close and -close[0][0] >= 2 * n
        rows[word] = [close[0][1] if usual else None, None, n, len(close), -close[0][0] if usual else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {(w, *r) for w, r in rows.items()}


def forms(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(r) for r in spelling.spelling_forms(rows).collect()}


@pytest.mark.parametrize("limit", [100_000, 20])
def test_forms(spark, monkeypatch, limit):
    """Small parts are halved until one letter is left, with the same result."""
    monkeypatch.setattr(spelling, "PART_LETTERS", limit)
    draw = random.Random(limit)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 8))) for _ in range(250)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "aaaaab", "x" * 3000, "x" * 2999, "x" * 2999 + "y"}
    counts = {w: draw.choice((3, 4, 6, 12, 25, 50, 100)) for w in sorted(words)}
    assert forms(spark, counts) == plain_forms(counts)


def test_all_short_words(spark):
    counts = {"".join(w): 3 + i for i, w in enumerate(p for n in (1, 2, 3, 4) for p in product("ab", repeat=n))}
    long = sorted(w for w in counts if len(w) == 4)
    short = sorted(w for w in counts if len(w) == 3)
    got = [(long[i], (short if s else long)[j]) for s, i, j in spelling.one_edit_apart(long, short)]
    want = {frozenset((x, y)) for x in long for y in long + short if near(x, y)}
    assert len(got) == len(want) and {frozenset(p) for p in got} == want


def test_vocabulary(spark):
    texts = ["Straße Être être ÊTRE, l'hôtel—hôtels", None, "", "hotels " * 300 + "x" * 2000, "ab×cde fghijĀklmno"] * 4
    texts += [" ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))] * 3
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i or ''}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert dict(map(tuple, spelling.vocabulary(docs).collect())) == want


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.vocabulary(docs)).count() == 0
