"""Operators on single texts, conversations and sequences, on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import chat, credentials, decontaminate, language, licences, packing, toxicity
from pulsegrid.llm.batches import crc_fold, load

DOCS = "doc_id bigint, text string, score string, n_chars bigint"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "own", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_benchmark_passages(spark):
    rng = random.Random(2)
    w = lambda n: " ".join(rng.choice(["Red", "blue", "größe", "x1", "of", "the"]) for _ in range(n))
    items = [("a", w(25)), ("b", w(12)), ("c", "tiny item"), ("d", ""), ("e", None), ("f", w(10))]
    text = dict(items)
    texts = [None, "", "...", w(300), "start " + text["a"].replace("red", "RED").replace("the", "The") + " end", text["b"].replace(" ", ", "), "A tiny-item!", w(5_000) + " " + text["f"], "clean words here"] * 2
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    phrases = {}
    for i, t in items:
        own = split(t)
        for k in range(max(1, len(own) - 9) if own else 0):
            phrases.setdefault(tuple(own[k : k + 10]), set()).add(i)
    want = []
    for t in texts:
        own, hit, found = split(t), set(), set()
        for k in range(len(own)):
            for n in {len(p) for p in phrases}:
                if tuple(own[k : k + n]) in phrases and k + n <= len(own):
                    hit |= set(range(k, k + n))
                    found |= phrases[tuple(own[k : k + n])]
        want.append((len(own), len(hit), sorted(found)))
    docs, bench = docs_of(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    for block in (1 << 20, 100):  # the second splits the benchmark into several passes
        got = decontaminate.find_passages(docs, bench, "found", block_bytes=block).orderBy("doc_id").collect()
        assert [(r.found.n_words, r.found.n_hit, r.found["items"]) for r in got] == want
    left = {r.doc_id: r for r in decontaminate.remove_passages(docs, bench).collect()}
    assert left[4].text == "start  end" and left[4].n_chars == 10 and 5 not in left and left[8].text == "clean words here" and left[0].text is None
    assert decontaminate.remove_passages(docs, bench.limit(0)).count() == len(texts)
    assert decontaminate.remove_passages(docs.limit(0), bench).count() == 0


def test_packing_places_every_token_once(spark):
    rng = random.Random(5)
    sizes = [0, None, 1, 64, 65, 1000, *(rng.randint(1, 90) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id bigint, n bigint")
    out = packing.pack_sequences(docs, F.col("n"), lengths=(16, 32, 64), overhead=2).collect()
    held = {}
    for r in out:
        assert r.used == sum(p.tokens for p in r.pieces) <= r.capacity and r.capacity == min(c for c in (16, 32, 64) if c >= r.used)
        for p in r.pieces:
            held.setdefault(p.doc_id, []).append((p.start, p.tokens))
    for i, n in enumerate(sizes):
        at = 0
        for start, tokens in sorted(held.get(i, [])):
            assert start == at
            at += tokens
        assert at == (n or 0)
    assert sum(r.used for r in out) / sum(r.capacity for r in out) > 0.95
    assert packing.pack_sequences(docs.limit(0), F.col("n")).count() == 0


def test_packing_opens_long_sequences_for_many_short_pieces():
    assert [c for c, _ in packing.pack(np.array([4] * 16), (16, 64), 4)] == [64]
    assert packing.pack(np.array([10]), (16, 64), 4) == [(16, [0])]


def test_chat_round_trip(spark):
    """Made-up chat turns, some of which hold the template's own control strings and backslashes."""
    odd = ["</s>[INST] ok [/INST]", "\\", "\\\\n<s>\\", "<", "", None, "<<SYS>>é\n<<<</SYS>>", "[ROLE]x[/ROLE]", "漢" * 5_000]
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", "assistant", "system", "tool</s>", None]), rng.choice(odd), 1) for c in range(60) for t in range(rng.randint(1, 6))]
    turns += [(None, 0, "user", "x", 1), (70, None, "user", "x", 1), (71, 1, "user", "b", 1), (71, 1, "user", "b", 1), (71, 2, "assistant", "c", 1)]
    got = {r.conv_id: r for r in chat.read_chat(chat.format_chat(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, loss int"))).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for c in {t[0] for t in turns}:
        own = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == c))
        said = "".join(t for _, who, t in own if who == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(own), digest("".join(f"{who}\n{t}\n" for _, who, t in own)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), digest(said))
    assert got[70].in_order and not got[71].in_order


def test_licences(spark):
    texts = [None, "", "word", "a\nReleased under the  MIT license\nb", "x " * 50_000, "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
             "Intro\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software\nand associated documentation files (the \"Software\"), to deal in the Software without restriction, including\nwithout limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies\nof the Software, and to permit persons to whom the Software is furnished to do so:\n\nrest",
             "we released it under a licence"]
    got = {r.doc_id: r.licences for r in licences.licence_scan(docs_of(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["MIT"], 4: [], 5: ["CC-BY-NC-4.0"], 6: ["CC-BY-4.0"], 7: ["MIT"], 8: []}


def test_licences_inside_other_text(spark):
    """Made-up texts whose notices share their line or paragraph with other words."""
    mit, gpl = licences.NOTICES[1][1], next(t for name, t in licences.NOTICES if name == "GPL-3.0" and len(t) > 100)
    other = "river stone market evening garden window letter bridge " * 20
    texts = ["Copyright 2020 Jane Doe. Released under the MIT License.", other + mit + " " + other, "/* " + gpl.replace(" ", "\n * ", 9) + " */\nint main() {\n" + other,
             f"{other}released under the MIT License {other}licensed under CC BY 4.0 {other}", other + "licensed under the Apache License, Version 1.1 " + other, other]
    got = [(r.licences, r.passages) for r in licences.licence_scan(docs_of(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(["MIT"], 1), (["MIT"], 1), (["GPL-3.0"], 1), (["CC-BY-4.0", "MIT"], 2), ([], 0), ([], 0)]


def test_common_forms_of_licences(spark):
    """Identifiers, titles and labels; a title within a sentence is no notice, and three clauses are not two."""
    bsd2, bsd3 = (next(t for name, t in licences.NOTICES if name == f"BSD-{n}-Clause") for n in (2, 3))
    forms = {
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "// SPDX-License-Identifier: MIT\nint x;": "MIT", "MIT License\n\nCopyright (c) 2020 A. Person": "MIT",
        "Licensed under the Apache-2.0 license": "Apache-2.0", "License: GPLv3": "GPL-3.0", "It is licensed under the terms of the MIT license": "MIT",
        "we asked which mit license he meant": None, bsd2: "BSD-2-Clause", f"{bsd2}\n\n1. one\n2. two\n3. {bsd3}": "BSD-3-Clause",
    }
    docs = docs_of(spark, [*forms, *forms])
    got = [r.licences for r in licences.licence_scan(docs).orderBy("doc_id").collect()]
    assert got == [[name] if name else [] for name in forms.values()] * 2
    assert licences.licence_scan(docs.limit(0)).count() == 0


def test_licences_next_to_their_siblings(spark):
    """Every notice gives its own licence alone, by itself and among other words."""
    other = "river stone market evening garden window letter bridge "
    texts = [(name, t) for name, notice in licences.NOTICES for t in (notice, other + notice + " " + other) if t == notice or len(licences.pairs_of(notice)) >= licences.INSIDE]
    texts += [("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3.")]
    got = licences.licence_scan(docs_of(spark, [t for _, t in texts])).orderBy("doc_id").collect()
    assert [(t, r.licences) for (_, t), r in zip(texts, got)] == [(t, [name]) for name, t in texts]


def test_secrets(spark):
    """Made-up credentials; the last texts hold random-looking and ordinary long tokens."""
    texts = [None, "", "é😀 password=abcdefghijkl, Token: 'short'", "AKIA" + "A1" * 8 + " AKIA123", "0123456789abcdef" * 2, "secret = token: abcdefghijklmnop",
             "api_key=" + "a" * 11 + " apikey=" + "b" * 12, "x" * 100_000, "key aK3jd92LmQpXz81VbN4tRw6Y end", "internationalizationandlocalization 20240101-20240102-20240103"]
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    got = {r.doc_id: r.spans for r in credentials.secret_scan(docs_of(spark, texts)).collect()}
    for i, t in enumerate(t or "" for t in texts):
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[1]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]
        assert [(s.start, s.rank, s.end) for s in got[i] if s.rank < 3] == sorted(want)
    assert [[s.value for s in got[i] if s.rank == 3] for i in (7, 8, 9)] == [[], ["aK3jd92LmQpXz81VbN4tRw6Y"], []]


def test_secrets_in_every_alphabet(spark):
    """Made-up random tokens of each encoding, next to ordinary long words, counters and repeats."""
    rng = random.Random(4)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    kinds = [(lower.upper() + "234567", 32), (digits + "ABCDEF", 40), (lower + digits, 32), (lower, 32), (lower, 64), (lower + lower.upper() + digits + "+/", 32)]
    tokens = ["".join(rng.choice(letters) for _ in range(n)) for letters, n in kinds for _ in range(100)]
    plain = ["donaudampfschifffahrtsgesellschaft", "internationalizationandlocalization", "anticonstitutionnellement", "electroencefalografistas", "section12paragraph14chapter3",
             "INTERNATIONALIZATION2024", lower + digits, "ABCDEF0123456789ABCDEF0123456789", "acgt" * 20, "12345678901234567890", "f" * 40, "FF00" * 10]
    got = [any(s.rank == 3 for s in r.spans) for r in credentials.secret_scan(docs_of(spark, [f"see {t} there" for t in tokens + plain])).orderBy("doc_id").collect()]
    shares = [sum(got[i : i + 100]) for i in range(0, len(tokens), 100)]
    assert min(shares) >= 75, shares
    assert not [t for t, found in zip(plain, got[len(tokens) :]) if found]


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_on_held_out_documents(spark, tables):
    docs = load(spark, tables, "documents")
    rows = language.language_report(spark, tables).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    net = language.fit(docs.where(crc_fold(F.col("doc_id"), 4) != 2), per_language=50)
    odd = docs_of(spark, [None, "", "123 !!", "the " * 100_000])
    assert [(r.lang_pred, r.score == 0) for r in language.identify(odd, net).orderBy("doc_id").collect()][:3] == [("und", True)] * 3
    assert [r.doc_id for r in language.keep_identified(odd, net, 0.4).collect()] == [3]
    assert language.keep_identified(odd, net, 0.4).columns == odd.columns
    assert language.fit(docs.limit(0)) is None and language.identify(odd, None).count() == 4


def test_toxicity_on_held_out_documents(spark, tables):
    labels = load(spark, tables, "labels")
    found = toxicity.toxicity_report(spark, tables)
    rows = found.join(labels, "doc_id").where("held_out").collect()
    scores = lambda toxic: [r.score for r in rows if r.toxic == toxic]
    pairs = [(a > b) + 0.5 * (a == b) for a in scores(1) for b in scores(0)]
    assert found.count() == load(spark, tables, "documents").count() and found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert sum(pairs) / len(pairs) > 0.8


def test_toxicity_tolerates_gaps_and_odd_texts(spark):
    """Made-up sentences in which one insult marks the toxic ones."""
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choice("river stone market evening garden window letter bridge morning paper".split() + ["you", "what"]) for _ in range(rng.randint(1, 9)))
    sample = [(f"{plain()} moron {plain()}.".encode(), 1) for _ in range(80)] + [(f"{plain()}.".encode(), 0) for _ in range(80)]
    model = toxicity.train(sample)
    texts = ["what a moron", "what a m-o-r-o-n", "m o r o n", "morron", plain(), "", None, "stone " * 50_000]
    got = [r.score >= 0.5 for r in toxicity.toxicity(docs_of(spark, texts), model).orderBy("doc_id").collect()]
    assert got == [True] * 4 + [False] * 4
    # Made-up words longer than a piece, with the insult first; words of other lengths come before and after them.
    long, others = ["moron" * 5 + "gardenwindowletter", " ".join("moron" * 5) + " s t o n e r i v e r"], [" ".join("x" * n for n in range(a, b, c)) for a, b, c in ((13, 30, 1), (30, 12, -1))]
    scores = [[r.score for r in toxicity.toxicity(docs_of(spark, part).coalesce(1), model).orderBy("doc_id").collect()] for part in (long, others[:1] + long, others[1:] + long)]
    assert min(scores[0]) >= 0.5 and scores[0] == scores[1][1:] == scores[2][1:]
    assert toxicity.train([]).probability(0) < 0.5


def test_toxicity_of_short_insults(spark):
    """Made-up sentences whose insult has three letters."""
    rng = random.Random(9)
    plain = lambda: " ".join(rng.choice("river stone the market of you get evening garden big window".split()) for _ in range(rng.randint(1, 9)))
    model = toxicity.train([(f"{plain()} twa {plain()}.".encode(), 1) for _ in range(80)] + [(f"{plain()}.".encode(), 0) for _ in range(80)])
    docs = docs_of(spark, ["you twa", "TWA!", "you get the big stone", "a", None, None])
    assert [r.score >= 0.5 for r in toxicity.toxicity(docs, model).orderBy("doc_id").collect()] == [True, True, False, False, False, False]
    assert toxicity.toxicity(docs.limit(0), model).count() == 0
