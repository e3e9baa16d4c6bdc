"""Toxicity scores from a string-kernel support vector machine.

Two words are alike when they share many subsequences of four letters; every
letter a subsequence spans lowers its weight, so inflected insults and those with
letters put in stay close to the plain word.  Marks between letters are skipped, and words of two or
three letters get a mark at either end, so that they have subsequences too.  The kernel of two sentences is the
sum over their words.  A Nyström map over landmark words turns it into features for
a linear support vector machine, which is trained on sentences of labelled
documents: of a toxic document only its most suspicious sentence counts as toxic.

Kernel, map and machine are all linear in the subsequence weights, so a trained
model folds into one table with a weight per subsequence, and a word is scored by
looking up its own.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from pulsegrid.llm.batches import crc_fold, labelled_sample, load, with_text_columns

#: Weight lost per letter spanned, the most characters a subsequence spans, and the number of letter codes.
DECAY, SPAN, ALPHABET = 0.85, 7, 32
#: Longer words are scored in overlapping pieces of this many characters.
PIECE = 24
#: Bounds of the training sample: documents per label, and bytes of text in all.
PER_LABEL, SAMPLE_BYTES = 1_500, 24_000_000
LANDMARKS, SENTENCE = 160, 16
WORD_CACHE = 400_000
#: Clean documents for each toxic one that calibration assumes, as the sample holds both evenly.
CLEAN_WEIGHT = 4

def _subsequences(n: int) -> list[tuple[int, int, int, int, float]]:
    """Places and weight of every subsequence of four in a word of ``n`` characters."""
    return [(i, j, k, m, DECAY ** (m - i + 1)) for i in range(n) for j, k, m in combinations(range(i + 1, min(n, i + SPAN)), 3)]


#: Per number of characters: the subsequences, and the kernel's norm of a word of as many different letters.
PLACES = [_subsequences(n) for n in range(PIECE + 1)]
NORMS = np.array([max(1e-9, sum(p[-1] ** 2 for p in places)) ** 0.5 for places in PLACES], np.float32)

def _marked(word: str) -> str:
    """A short word with a mark at either end."""
    return f"`{word}`" if 1 < len(word) < 4 else word


def _codes(words: list[str]) -> np.ndarray:
    """Codes of the letters of words of one length, as rows: a to z are 1 to 26, marks 0, and all other letters share the rest."""
    c = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(len(words), -1)
    return np.where(c < 128, c - 96, 27 + c % (ALPHABET - 27))


def pieces(words: list[str]) -> dict[int, tuple[np.ndarray, list[str]]]:
    """The letters of words by their number; longer words in overlapping pieces of ``PIECE``."""
    held: dict[int, tuple[list[int], list[str]]] = {}
    for i, w in enumerate(words):
        w = w if w.isalpha() else "".join(filter(str.isalpha, w))
        for at in range(0, len(w) - PIECE // 2, PIECE // 2) if len(w) > PIECE else (0,):
            part = _marked(w[at : at + PIECE])
            if len(part) > 3:
                rows, parts = held.setdefault(len(part), ([], []))
                rows.append(i)
                parts.append(part)
    return {n: (np.array(rows), parts) for n, (rows, parts) in held.items()}


def score_words(words: list[str], tables: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
    """Kernel of every word with every column of ``tables`` (subsequences by columns); the best piece of a long word counts.

    ``place`` maps subsequence codes to rows of ``tables``, 0 for none; without it the code is the row.
    """
    out = np.full((len(words), tables.shape[1]), -np.inf, np.float32)
    for n, (rows, parts) in pieces(words).items():
        c = _codes(parts)
        value = np.zeros((len(parts), tables.shape[1]), np.float32)
        shifted = [c.T * ALPHABET**e for e in (3, 2, 1, 0)]
        for i, j, k, m, weight in PLACES[n]:
            code = shifted[0][i] + shifted[1][j] + shifted[2][k] + shifted[3][m]
            if place is None:
                value[:, 0] += weight * tables[code, 0]
            else:
                at = place[code]
                known = np.flatnonzero(at)
                value[known] += weight * tables[at[known]]
        np.maximum.at(out, rows, value / NORMS[n])
    out[np.isneginf(out)] = 0  # single letters and words without any
    return out


def landmark_tables(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence weights of landmark words, scaled to norm one: a column each, and the row of every code."""
    held: dict[tuple[int, int], float] = {}
    for col, w in enumerate(words):
        c = _codes([_marked(w)])[0]
        for i, j, k, m, weight in PLACES[len(c)]:
            code = int(((c[i] * ALPHABET + c[j]) * ALPHABET + c[k]) * ALPHABET + c[m])
            held[code, col] = held.get((code, col), 0.0) + weight / float(NORMS[len(c)])
    codes = np.unique([code for code, _ in held])
    place = np.zeros(ALPHABET**4, np.int32)
    place[codes] = np.arange(1, len(codes) + 1)
    tables = np.zeros((len(codes) + 1, len(words)), np.float32)
    for (code, col), weight in held.items():
        tables[place[code], col] = weight
    return tables, place


def _joined(words: list[str]) -> list[str]:
    """Words with runs of three or more single letters joined: somebody spelled a word out."""
    out: list[str] = []
    for single, run in groupby(words, lambda w: len(w) == 1 and w.isalpha()):
        run = list(run)
        out += ["".join(run)] if single and len(run) > 2 else run
    return out


def sentences(text: str) -> list[list[str]]:
    """Lower-case words by sentence, in pieces of at most ``SENTENCE`` words."""
    words = text.lower().split()
    if sum(len(w) == 1 for w in words) > 2:
        words = _joined(words)
    out, start = [], 0
    for i, w in enumerate(words, 1):
        if w[-1] in ".!?" or i - start == SENTENCE:
            out.append(words[start:i])
            start = i
    return [*out, words[start:]] if start < len(words) else out


@dataclass
class Model:
    """Weight per subsequence, sentence bias, and the line from a document's top sentence to log odds."""

    table: np.ndarray
    bias: float
    slope: float
    offset: float

    def tops(self, docs: list[list[list[str]]], known: dict[str, float]) -> list[tuple[float, int]]:
        """Highest sentence value of every document, and which sentence it is."""
        new = list({w for d in docs for s in d for w in s if w not in known})
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            known.update(zip(part, score_words(part, self.table)[:, 0].tolist()))
        get = known.__getitem__
        return [max(((sum(map(get, s)) + self.bias, i) for i, s in enumerate(d)), default=(self.bias, 0)) for d in docs]

    def probability(self, top: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * top + self.offset, -30, 30))))


def _machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss by Newton steps; classes weigh the same."""
    x = np.c_[x, np.ones(len(x))].astype(np.float64)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y) * cost / 100
    w = np.zeros(x.shape[1])
    ridge = np.r_[np.ones(x.shape[1] - 1), 1e-3]
    for _ in range(20):
        miss = y * (x @ w) < 1
        xs, s = x[miss], share[miss]
        new = np.linalg.solve((xs * s[:, None]).T @ xs + np.diag(ridge), (xs * s[:, None]).T @ y[miss])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w[:-1], float(w[-1])


def train(sample: list[tuple[bytes, int]], rounds: int = 3) -> Model:
    """Fit landmarks, machine and calibration on (text, toxic) pairs."""
    docs = [sentences(t.decode()) for t, _ in sample]
    y = np.array([1 if label == 1 else -1 for _, label in sample])
    held = {1: Counter(), -1: Counter()}
    clean = lambda w: w.strip(".,;:!?")
    for d, label in zip(docs, y):
        held[label].update({clean(w) for s in d for w in s})
    n = {c: max(1, int((y == c).sum())) for c in held}

    def lean(w):
        """How much more often a word stands in toxic documents, in standard errors."""
        a, b = held[1][w], held[-1][w]
        return (a / n[1] - b / n[-1]) / (((a + b + 1) / (n[1] + n[-1])) * (1 / n[1] + 1 / n[-1])) ** 0.5

    usual = [w for w in held[1] if held[1][w] > 1 and 2 <= len(w) <= PIECE and w.isalpha()]
    landmarks = sorted(usual, key=lambda w: (-lean(w), w))[: LANDMARKS * 3 // 4]
    common = [w for w, _ in held[-1].most_common(2_000) if len(w) > 3 and w.isalpha() and w not in landmarks and len(w) <= PIECE]
    landmarks += common[: LANDMARKS - len(landmarks)]
    if not landmarks or len(set(y.tolist())) < 2:
        return Model(np.zeros((ALPHABET**4, 1), np.float32), 0.0, 0.0, -1.0)
    tables, place = landmark_tables(landmarks)
    values, vectors = np.linalg.eigh(score_words(landmarks, tables, place).astype(np.float64) + 1e-3 * np.eye(len(landmarks)))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    cache: dict[str, np.ndarray] = {}

    def features(chosen):
        new = list({w for s in chosen for w in s if w not in cache})
        for i in range(0, len(new), 2_000):
            cache.update(zip(new[i : i + 2_000], score_words(new[i : i + 2_000], tables, place)))
        return np.stack([np.sum([cache[w] for w in s], axis=0) for s in chosen]) @ root

    weight = {w: max(0.0, lean(w)) for w in landmarks}
    tops = [max(((max(weight.get(clean(w), 0.0) for w in s), i) for i, s in enumerate(d)), default=(0.0, 0)) for d in docs]
    rng = np.random.default_rng(5)
    negatives = [d[rng.integers(len(d))] for d, c in zip(docs, y) if c < 0 and d]
    for _ in range(rounds):
        order = sorted((t for t, c, d in zip(tops, y, docs) if c > 0 and d), reverse=True)
        bar = order[int(len(order) * 0.9)][0] if order else 0.0
        positives = [d[i] for d, (t, i), c in zip(docs, tops, y) if c > 0 and d and t >= bar]
        chosen = positives + negatives
        w, bias = _machine(features(chosen), np.r_[np.ones(len(positives)), -np.ones(len(negatives))])
        model = Model((tables @ (root @ w)).astype(np.float32)[place][:, None], bias, 1.0, 0.0)
        tops = model.tops(docs, {})
        negatives += [d[i] for d, (t, i), c in zip(docs, tops, y) if c < 0 and d and t > -1]
    t = np.array([t for t, _ in tops])
    line, target = np.zeros(2), (y > 0).astype(float)
    x = np.c_[t, np.ones(len(t))]
    weight = np.where(y > 0, 1.0, CLEAN_WEIGHT)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (weight * (target - p)) - 1e-2 * line)
    return Model(model.table, bias, float(line[0]), float(line[1]))


def toxicity(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` per row: the chance that a text is toxic, by its worst sentence.

    Null and empty texts have no sentence and get the score of the bias alone.
    """

    def start():
        known: dict[str, float] = {}

        def compute(texts):
            scores = []
            for i in range(0, len(texts), 500):
                if len(known) > WORD_CACHE:
                    known.clear()
                part = [sentences((t or b"").decode()) for t in texts[i : i + 500]]
                scores += [model.probability(top) for top, _ in model.tops(part, known)]
            return [scores]

        return compute

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return with_text_columns(rows, "text", [StructField("score", DoubleType())], start).select(F.col("key").alias(key), "score")


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned on labels of four of five folds; ``held_out`` marks the fifth."""
    docs, labels = load(spark, base, "documents"), load(spark, base, "labels")
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    model = train(labelled_sample(docs, labels.where(~held_out), "doc_id", "text", "toxic", PER_LABEL, SAMPLE_BYTES))
    found = toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
