"""Two tokenizers aligned over made-up texts, against whole-text encodings by the libraries themselves."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pulsegrid.llm.alignment import PerfectHash, align_tokenizers

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(texts):
    """Groups and counts of every text from one encoding of the whole text by each tokenizer."""
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B)
    rows = []
    for t in texts:
        x = a.encode(" " + t, add_special_tokens=False).ids if t else []
        y = b.encode(t) if t else []
        joined = b"".join(bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in y for p in [b.id_to_piece(i)])
        if joined != (" " + t if t else "").encode():
            x, y = [], []
        end_a = np.cumsum([len(a.id_to_token(i)) for i in x])  # one character stands for one byte
        end_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in y])
        groups, i, j = [], 0, 0
        for end in sorted({*end_a} & {*end_b}):
            n, m = int(np.searchsorted(end_a, end)) + 1, int(np.searchsorted(end_b, end)) + 1
            groups.append((x[i:n], y[j:m]))
            i, j = n, m
        rows.append((x, y, groups, [(p, q) for g, h in groups for p in g for q in h]))
    held = Counter(link for *_, links in rows for link in set(links))
    top = defaultdict(int)
    for (p, _), n in held.items():
        top[p] = max(top[p], n)
    return [
        (len(x), len(y), len(g), len(links), sum(held[k] == top[k[0]] for k in links), sum(held[k] for k in links),
         ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in g))
        for x, y, g, links in rows
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    parts = ["the ", "Übermaß", " ", "  ", "\n", "\t", " \n ", "漢字", "don't", "<|endoftext|>", "</s>", "<0x41>", "12345", "…", "ﬁ", " ", "\x1c", "\x00",
             "é", "🎈", "aaaaaaaa", "co-operate", ".", "'ll", " ", "\x85"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    return [None, "", " ", "   ", "a", " a", "a ", "a\n", "one ▁ two", "x" * 3000, "ordinary words " * 2000, *made, made[3], made[3]]


@pytest.mark.parametrize("slice_pairs", [1 << 22, 400])
def test_alignment_equals_whole_text_encodings(spark, texts, slice_pairs):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id bigint, text string, pair string, n_a long").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, A, B, slice_pairs=slice_pairs).collect()}
    want = dict(enumerate(expected(texts)))
    assert got == want and sum(w[0] > 0 for w in want.values()) > 140


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), A, B).count() == 0


def test_perfect_hash_has_no_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 50_000))
    number = PerfectHash(keys)
    assert sorted(number(keys)) == list(range(len(keys)))
    assert sum(b.nbytes + r.nbytes for _, b, r in number.tables) < 2.2 * len(keys)
    assert len(PerfectHash(keys[:0])(keys)) == len(keys)
