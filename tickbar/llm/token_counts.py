"""Word-piece token counts without building pieces.

Greedy longest-match splits a word from the left into the longest pieces of a
vocabulary.  An automaton does it in one pass over the bytes: a trie of the
vocabulary, where each state also knows how many whole pieces are complete when
the next byte does not continue it (popped pieces), and at which state to go on
(failure link).  Counts of popped pieces are all that is kept.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickbar.llm.tables import read_table
from tickbar.llm.text import Words, slices


#: Words that are walked one by one, at most, when the longest has more bytes left than ``LONG_REST``.
FEW_WORDS = 16
LONG_REST = 2000


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file: a base64 piece and its number on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build_automaton(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted edges (state * 256 + byte), their targets, failure links, popped pieces.

    State 0 is the root.  Every single byte becomes a piece, so any text can be
    split.
    """
    pieces = sorted({*pieces, *(bytes([b]) for b in range(256))} - {b""}, key=len)
    whole = set(pieces)
    states, edges = {b"": 0}, {}
    for piece in pieces:
        for n in range(1, len(piece) + 1):
            if piece[:n] not in states:
                states[piece[:n]] = len(states)
                edges[states[piece[: n - 1]] * 256 + piece[n - 1]] = states[piece[:n]]
    fail, popped = [0] * len(states), [0] * len(states)
    for prefix, state in sorted(states.items(), key=lambda x: len(x[0])):
        if prefix in whole:
            popped[state] = 1
        elif prefix:
            parent = states[prefix[:-1]]
            at, count = fail[parent], popped[parent]
            while at * 256 + prefix[-1] not in edges:
                at, count = fail[at], count + popped[at]
            fail[state], popped[state] = edges[at * 256 + prefix[-1]], count
    keys = np.array(sorted(edges), np.int64)
    return keys, np.array([edges[k] for k in keys.tolist()], np.int32), np.array(fail, np.int32), np.array(popped, np.int32)


def _walk(rest: bytes, state: int, count: int, edges: dict[int, int], fail: list[int], popped: list[int]) -> tuple[int, int]:
    """State and count of one word after more of its bytes."""
    for byte in rest:
        while (key := state * 256 + byte) not in edges:
            count += popped[state]
            state = fail[state]
        state = edges[key]
    return state, count


def count_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton) -> np.ndarray:
    """Pieces of each word ``data[start:end]`` with a space before it, all words at once."""
    keys, targets, fail, popped = automaton
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    state = np.zeros(len(starts), np.int64)
    count = np.zeros(len(starts), np.int64)
    for k in range(int(sizes[0]) + 1 if len(sizes) else 0):
        active = int(np.searchsorted(-sizes, -k, "right"))
        if 0 < k and active <= FEW_WORDS and sizes[0] - k > LONG_REST:
            edges = dict(zip(keys.tolist(), targets.tolist()))
            for w in range(active):
                rest = data[starts[w] + k - 1 : starts[w] + sizes[w]].tobytes()
                state[w], count[w] = _walk(rest, int(state[w]), int(count[w]), edges, fail.tolist(), popped.tolist())
            break
        byte = data[starts[:active] + k - 1].astype(np.int64) if k else np.full(active, 32, np.int64)
        open_ = np.arange(active)
        while len(open_):
            key = state[open_] * 256 + byte[open_]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[at] == key
            state[open_[known]] = targets[at[known]]
            open_ = open_[~known]
            count[open_] += popped[state[open_]]
            state[open_] = fail[state[open_]]
    while state.any():
        count += popped[state]
        state = fail[state].astype(np.int64)
    result = np.empty(len(order), np.int64)
    result[order] = count
    return result


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text of ``docs``.

    ``ranks`` is the path of a rank file whose pieces begin a word with a
    space.  White space between words adds no tokens.  Null and empty texts
    have none; repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(read_ranks(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                words = Words(data, offsets, lower=False)
                _, once, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                tokens = count_pieces(data, words.starts[once], words.ends[once], shared.value)[which]
                sums = np.concatenate(([0], np.cumsum(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(offsets) - 1),
                        pa.array(words.counts.astype(np.int64)),
                        pa.array(np.diff(sums[words.bounds]).astype(np.int64)),
                    ],
                    ["doc_id", "n_words", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """``count_tokens`` of the landed documents; the rank file defaults to one in ``TOKENIZER_DIR``."""
    return count_tokens(
        read_table(spark, folder, "documents"),
        ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
    )
