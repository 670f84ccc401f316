"""Spelling variants: words one edit apart, found by composing automata.

The vocabulary is a minimal acceptor, a graph that shares the common beginnings
and endings of its words.  Composed with a transducer that changes one letter,
and with the acceptor again, it accepts the pairs of words that are one edit
apart.  Spark composes it in parts.  Words that reach the same state after the
first half of their letters form a part for edits in the second half; words that
agree in the second half form one for edits in the first.  A part that is too
large is halved again, around the letters where the edit may still be.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.tables import read_table, saved

#: A run in one of so many is misspelled on purpose, by its checksum.
MISSPELLED = 97
MIN_LETTERS = 5
MIN_COUNT = 3
#: Letters in which the words of one part may differ, in total, before it is halved again.
PART_LETTERS = 100_000
#: Crowded parts that may be broadcast, at most.
BROADCAST_PARTS = 200_000
_HELD = 300_000
_RUN = re.compile("[a-zÀ-ÿ]+")


def words_of(doc_id: str, text: str) -> Counter:
    """Words of a text with their counts; A-Z count as a-z.

    One run of letters in 97, by the checksum of document and run, loses a letter.
    """
    seed = crc32(f"{doc_id}:".encode())
    words = Counter()
    for run, n in Counter(_RUN.findall(text.encode().lower().decode())).items():
        h = crc32(run.encode(), seed)
        if h % MISSPELLED == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1 :]
        if len(run) >= MIN_LETTERS:
            words[run] += n
    return words


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            held.update(words_of(doc_id.as_py(), text.as_py()))
            if len(held) > _HELD:
                yield rows()
                held.clear()
    yield rows()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word``, ``n``: words of at least five letters that occur three times or more in all texts."""
    texts = docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    counts = texts.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


class Acceptor:
    """Minimal acceptors of sorted word lists that share their states.

    State 0 accepts the empty rest.  ``arcs[state]`` maps a letter to the next
    state and to the number of words that the state accepts before that letter,
    so a path gives the place of its word in the list.  All words of one list
    have the same length.
    """

    def __init__(self):
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]
        self.sizes = [1]
        self._known: dict[tuple, int] = {}

    def _state(self, items: list[tuple[str, int]]) -> int:
        """The state with these letters and next states."""
        if not items:
            return 0
        key = tuple(items)
        if key not in self._known:
            self._known[key] = len(self.arcs)
            arcs, before = {}, 0
            for letter, target in items:
                arcs[letter] = (target, before)
                before += self.sizes[target]
            self.arcs.append(arcs)
            self.sizes.append(before)
        return self._known[key]

    def add(self, words: list[str]) -> int:
        """First state of the acceptor of ``words``, which are sorted, different and equally long."""
        path, last = [[]], ""
        for word in words:
            shared = 0
            while shared < len(last) and word[shared] == last[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = self._state(path.pop())
                path[-1].append((last[len(path) - 1], state))
            path += [[] for _ in range(len(word) - shared)]
            last = word
        while len(path) > 1:
            state = self._state(path.pop())
            path[-1].append((last[len(path) - 1], state))
        return self._state(path[0])

    def common(self, x: int, y: int, i: int, j: int) -> Iterator[tuple[int, int]]:
        """Places of the words that go on alike from two states, counted from ``i`` and ``j``."""
        stack = [(x, y, i, j)]
        while stack:
            x, y, i, j = stack.pop()
            if x == y:
                yield from zip(range(i, i + self.sizes[x]), range(j, j + self.sizes[x]))
                continue
            other = self.arcs[y]
            for letter, (target, before) in self.arcs[x].items():
                if letter in other:
                    stack.append((target, other[letter][0], i + before, j + other[letter][1]))


def one_edit_apart(long: list[str], short: list[str], follow: str = "") -> Iterator[tuple[bool, int, int]]:
    """Pairs of different words, one edit apart, each once, by their places in the lists.

    ``long`` holds words of one length, ``short`` words with one letter less;
    both are sorted.  The flag says whether the second word is a short one;
    pairs of two short words are left out.  ``follow`` is the letter that comes
    after all words.  Where one of several equal letters may be the one too
    many, it is taken to be the last, so that the words differ there first.
    """
    machine = Acceptor()
    stack = [(machine.add(long), machine.add(short) if short else None, 0, 0)] if long else []
    while stack:
        p, q, i, j = stack.pop()
        arcs = list(machine.arcs[p].items())
        rest = machine.arcs[q] if q is not None else {}
        for k, (letter, (target, before)) in enumerate(arcs):
            for _, (other, later) in arcs[k + 1 :]:
                for x, y in machine.common(target, other, i + before, i + later):
                    yield False, x, y
            if q == 0 and letter != follow:
                yield True, i + before, j
            onward = machine.arcs[target]
            for second, (end, skipped) in rest.items():
                if second != letter and second in onward:
                    for x, y in machine.common(onward[second][0], end, i + before + onward[second][1], j + skipped):
                        yield True, x, y
            stack.append((target, rest[letter][0] if letter in rest else None, i + before, j + (rest[letter][1] if letter in rest else 0)))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a part: how many near words it has there, and the most frequent one."""
    for batch in batches:
        out = []
        for size, head, tail, rows in zip(*(c.to_pylist() for c in batch.columns)):
            rows = sorted((r["word"], r["n"]) for r in rows)
            lists = [[r for r in rows if len(r[0]) == n] for n in (size, size - 1)]
            inner = [[w[head : len(w) - tail] for w, _ in part] for part in lists]
            follow = rows[0][0][len(rows[0][0]) - tail] if tail else ""
            found = {}
            for shorter, i, j in one_edit_apart(*inner, follow):
                x, y = lists[0][i], lists[shorter][j]
                for (word, _), (near, n) in ((x, y), (y, x)):
                    count, best = found.get(word, (0, (0, "")))
                    found[word] = (count + 1, min(best, (-n, near)) if count else (-n, near))
            out += [(word, count, -best[0], best[1]) for word, (count, best) in found.items()]
        columns = list(zip(*out)) or [(), (), (), ()]
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "near_n", "near"])


def _parts(words: DataFrame) -> DataFrame:
    """Parts of the vocabulary: words that agree in all letters but those where the edit may be.

    A pair is looked for under the length of its longer word, ``size``; its
    words share the first ``head`` and the last ``tail`` letters.  Every pair
    comes together in one part for each way to read its edit.
    """
    size = F.length("word")
    open_ = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size"), F.lit(0).alias("head"), F.lit(0).alias("tail"))
    done = []
    while True:
        middle = F.expr("head + (size - tail - head) div 2")
        halves = F.array(
            F.struct(middle.alias("head"), F.col("tail")), F.struct(F.col("head"), (F.col("size") - middle).alias("tail"))
        )
        place = F.concat_ws(":", "size", "head", "tail", F.expr("left(word, head) || right(word, tail)"))
        rows = saved(
            open_.select("word", "n", "size", F.explode(halves).alias("h")).select("word", "n", "size", "h.head", "h.tail")
            .withColumn("part", place),
            "word-parts",
        )
        letters = F.sum(F.col("size") - F.col("head") - F.col("tail"))
        crowded = saved(
            rows.where("size - head - tail > 1").groupBy("part").agg(letters.alias("letters"))
            .where(F.col("letters") > PART_LETTERS).select("part"),
            "crowded-parts",
        )
        n = crowded.count()
        crowded = F.broadcast(crowded) if n <= BROADCAST_PARTS else crowded
        grouped = (rows.join(crowded, "part", "left_anti") if n else rows).groupBy("part", "size", "head", "tail")
        done.append(
            grouped.agg(F.collect_list(F.struct("word", "n")).alias("words"))
            .where("size(words) > 1").select("size", "head", "tail", "words")
        )
        if not n:
            break
        open_ = rows.join(crowded, "part", "left_semi")
    parts = done[0]
    for more in done[1:]:
        parts = parts.union(more)
    return parts


def spelling_forms(words: DataFrame) -> DataFrame:
    """Near words, usual form and root of each word of ``words(word, n)``.

    Two words are near when one inserted, deleted or replaced letter makes
    them equal.  ``form`` is the most frequent near word (of equals the first
    in code-point order) if it is at least twice as frequent, else null, and
    ``form_n`` its count.  ``root`` is where the forms lead in the end, the
    word itself if it has none.  ``n_near`` counts the near words.  Words are
    unique, not null and not empty.
    """
    words = saved(words.select("word", "n"), "words")
    near = (
        _parts(words).mapInArrow(_near, "word string, n_near long, near_n long, near string")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    )
    usual = F.col("best.n") * -1 >= 2 * F.col("n")
    rows = saved(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step doubles how far the roots reach.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left"), "word-roots")
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """``spelling_forms`` of the words of the landed documents."""
    return spelling_forms(vocabulary(read_table(spark, folder, "documents")))
