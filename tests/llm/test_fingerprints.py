"""Fingerprints and their groups against a plain version, with crowded and odd texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickbar.llm.fingerprints import fingerprint, fingerprint_components, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    group = list(range(len(marks)))
    near = [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    long = [word() for _ in range(4000)]
    rows = [" ".join(long)]
    for edits in (1, 1, 2, 3, 40):
        copy = list(long)
        for _ in range(edits):
            copy[draw.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    rows += [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 4, 50)]
    return rows + [None, "", " \n", "A b\tC d", "a B c\x0bD", "é x y z", rows[0], rows[0]]


def test_fingerprint(texts):
    for text in texts:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_components(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, mark string")
    marks = [plain_fingerprint(t) for t in texts]
    want = {(i, f"{m:016x}", c) for i, (m, c) in enumerate(zip(marks, plain_components(marks)))}
    got = fingerprint_components(docs.union(docs.limit(3))).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(texts) + 3
    assert len({r.component_id for r in got}) < len(texts)


def test_rows_without_id_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d"), (4, "a b c d"), (None, "only here without an id")]
    got = [tuple(r)[::2] for r in fingerprint_components(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == [(4, 4), (None, 4), (None, None)]
    assert fingerprint_components(spark.createDataFrame([], schema)).count() == 0


def test_crowded_fingerprints(spark):
    """Many fingerprints on the same blocks are linked as all their pairs would link them."""
    draw = random.Random(8)
    marks = {0, (1 << 64) - 1}
    while len(marks) < 400:
        marks.add(sum(1 << b for b in draw.sample(range(26), draw.randint(0, 9))) | draw.choice((0, 5 << 60)))
    marks = sorted(marks)
    rows = spark.createDataFrame([(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)], "node long, mark long")
    group = list(range(len(marks)))
    links = near_links(rows).collect()
    assert all((marks[a] ^ marks[b]).bit_count() <= 2 for a, b in links)
    for _ in marks:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert group == plain_components(marks)
