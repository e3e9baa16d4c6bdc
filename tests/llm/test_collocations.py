"""Collocations of small made-up corpora against a count of everything."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.collocations import Portion, _score, collocations


def expected(rows, top, least, covered=50):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        phrases = []
        longer = defaultdict(int)
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for q in (p[:2], p[1:]):
                    longer[q] = max(longer[q], a)
        for p, a in f.items():
            if len(p) > 1 and a >= least and not 100 * longer[p] >= covered * a:
                score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                phrases.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(phrases)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    common = ["the", "Of", "naïve", "über", "x-ray", "漢字", "a", "\x1c"]
    rare = [f"w{i}" for i in range(60)]
    sets = [("new york city", "en"), ("Vis à vis", "fr"), ("a a a a", "en")]
    made = []
    for _ in range(300):
        words = [rng.choice(common + rare[: rng.choice([5, 60])]) + rng.choice(["", "", "", "", ".", ",", "\n", "\t"]) for _ in range(rng.randint(0, 60))]
        phrase, lang = rng.choice(sets)
        made.append((" ".join([*words[:5], phrase, *words[5:]]), rng.choice([lang, lang, None, "de"])))
    return [*made, made[0], made[0], (None, "en"), ("", "en"), ("   ", None), ("only once", "it"), ("spin " * 20_000, "en"), ("lone words", "und")]


@pytest.mark.parametrize("top, least", [(3, 2), (40, 3), (2000, 10)])
def test_collocations_equal_full_counts(spark, rows, top, least):
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], "doc_id bigint, text string, lang string, phrase string, n int")
    got = sorted(map(tuple, collocations(docs.repartition(4), top=top, least=least).collect()))
    assert got == expected(rows, top, least) and len(got) > 9


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123456789012345, 223456789012347, 323456789012349
    row = spark.range(1).select(*[F.lit(v).alias(c) for c, v in (("a", a), ("l", left), ("r", right))])
    assert row.select(_score("a", "l", "r")).first()[0] == 1000000 * a * a // (left * right)


def test_phrases_of_very_many_words():
    for far in (0, 1 << 40):
        p = Portion()
        p.texts = [np.array([1, 2, 3, 0, 2, 3, 1, 2, 3]) + far]
        (a, b, c), n = p.counted(3, lambda w: w[:-2] != far)
        got = {tuple(int(x) - far for x in row[:3]): row[3] for row in zip(a, b, c, n)}
        assert got == {(1, 2, 3): 2, (2, 3, 0): 1, (3, 0, 2): 1, (2, 3, 1): 1, (3, 1, 2): 1}
