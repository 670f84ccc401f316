"""Token alignment against a plain version that encodes whole texts."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from tickbar.llm.alignment import align_tokenizers

FOLDER = os.environ.get("TOKENIZER_DIR", "")
MODELS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, MODELS)), reason="TOKENIZER_DIR holds no models")

#: Made up for the test: white space, symbols, other scripts, markers of special tokens, an unbroken run.
TEXTS = [
    "The quick brown fox doesn't jump.", "The quick brown fox doesn't jump.", " leading  and   many spaces \n\n here \n ",
    "a \n b\n c\t d \n\n\n e  ", "naïve café — 漢字 かな 🙂🙂 ok", "<|endoftext|> <s> </s> <unk> text", "a ▁ b▁c", "x", " ", "\n",
    None, "", "q" * 3000, "a b 　c d", "The quick brown fox", "unbelievable antidisestablishmentarianism 1234567 3.14",
    "tab\tand\x00nul \x85 next", "We'll they've I'm 'tis 'S 's",
]


def plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(MODELS[0])
    a.encode_special_tokens = True
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in seen)}
    b = SentencePieceProcessor(model_file=MODELS[1])
    all_groups = []
    for text in texts:
        x = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in (a.encode(" " + text, add_special_tokens=False).ids if text else [])]
        y = [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in (b.encode(text) if text else [])]
        same = b"".join(p for _, p in x) == (" " + (text or "")).encode() == b"".join(p for _, p in y)
        ends = [{len(b"".join(p for _, p in t[: k + 1])): k + 1 for k in range(len(t))} for t in (x, y)]
        cuts = [(0, 0)] + [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        all_groups.append(
            [([i for i, _ in x[p:r]], [i for i, _ in y[q:s]]) for (p, q), (r, s) in zip(cuts, cuts[1:])] if text and same else []
        )
    linked = [[(i, j) for g, h in groups for i in g for j in h] for groups in all_groups]
    counts = Counter(pair for links in linked for pair in set(links))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    for k, (groups, links) in enumerate(zip(all_groups, linked)):
        shown = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        yield (
            k, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(links),
            sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
            sha256(shown.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("frequent", [1 << 19, 4])
def test_alignment(spark, monkeypatch, frequent):
    """Few broadcast pairs leave the others to a join, with the same result."""
    monkeypatch.setattr("tickbar.llm.alignment.FREQUENT_PAIRS", frequent)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, mark string")
    got = {tuple(r) for r in align_tokenizers(docs, *MODELS).collect()}
    want = set(plain(TEXTS))
    assert got == want
    assert sum(1 for r in want if r[1]) > 10


def test_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *MODELS).count() == 0
    rows = [(None, "one text"), (None, None)]
    assert sorted(r.n_groups > 0 for r in align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *MODELS).collect()) == [False, True]
