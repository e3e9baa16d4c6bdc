"""Language identification with a small convolutional network over bytes.

A text is cut into windows of 256 bytes.  Each byte has a learned vector; filters
two, three and four bytes wide slide over the window, their strongest responses
(max pooling) feed a softmax over the languages, and a text's probabilities are
the mean over all its windows.  The network is trained in numpy on a bounded
sample of labelled texts and then applied in batches inside the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from pulsegrid.llm.batches import crc_fold, fresh, labelled_sample, load, with_text_columns

WINDOW, WIDEST, DIM, FILTERS = 256, 4, 8, 16
#: Bounds of the training sample: documents per language, and bytes of text in all.
PER_LANGUAGE, SAMPLE_BYTES = 1_000, 32_000_000
UNKNOWN = "und"


def _widths() -> np.ndarray:
    """Mask that holds the first third of the filters to two bytes, the next to three."""
    reach = np.repeat([2, 3, 4], FILTERS)
    return (np.repeat(np.arange(WIDEST), DIM)[:, None] < reach[None, :]).astype(np.float32)


@dataclass
class ByteNet:
    """Weights: byte vectors, filters, filter bias, output matrix and output bias."""

    labels: list
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte columns under the widest filter, and every filter's response, per window and position."""
        x = self.vectors[np.pad(windows, ((0, 0), (0, WIDEST - 1)))]
        cols = np.concatenate([x[:, j : j + windows.shape[1]] for j in range(WIDEST)], axis=2)
        return cols, cols @ self.filters

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        z = np.empty((len(windows), len(self.labels)), np.float32)
        for i in range(0, len(windows), 64):
            top = self.responses(windows[i : i + 64])[1].max(axis=1)
            z[i : i + 64] = np.maximum(top + self.bias, 0) @ self.out + self.out_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``; the last row is padded with zeros."""
    raw = np.frombuffer(text, np.uint8)
    rows = max(1, -(-len(raw) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(raw)] = raw
    return out.reshape(rows, WINDOW)


def train(sample: list[tuple[bytes, object]], steps: int = 500, batch: int = 64, seed: int = 7) -> ByteNet:
    """Fit the network on (text, label) pairs with Adam.

    Every step draws texts evenly over the labels and a piece of 12 to ``WINDOW``
    bytes at a random place in each, so short texts are learned as well.
    """
    rng = np.random.default_rng(seed)
    labels = sorted({y for _, y in sample}, key=str)
    by = [[t for t, y in sample if y == label and t] for label in labels]
    by = [texts or [b" "] for texts in by]
    mask = _widths()
    f = lambda *s: rng.normal(0, (2 / s[0]) ** 0.5, s).astype(np.float32)
    net = ByteNet(labels, f(256, DIM) * 8, f(WIDEST * DIM, 3 * FILTERS) * mask, np.zeros(3 * FILTERS, np.float32),
                  f(3 * FILTERS, len(labels)), np.zeros(len(labels), np.float32))
    names = ("vectors", "filters", "bias", "out", "out_bias")
    m = {k: np.zeros_like(getattr(net, k)) for k in names}
    v = {k: np.zeros_like(getattr(net, k)) for k in names}
    for step in range(1, steps + 1):
        y = rng.integers(0, len(labels), batch)
        x = np.zeros((batch, WINDOW), np.uint8)
        for i, c in enumerate(y):
            text = by[c][rng.integers(len(by[c]))]
            n = min(len(text), WINDOW if rng.random() < 0.5 else int(rng.integers(12, WINDOW)))
            at = rng.integers(0, len(text) - n + 1)
            x[i, :n] = np.frombuffer(text[at : at + n], np.uint8)
        cols, resp = net.responses(x)
        best = resp.argmax(axis=1)
        top = np.take_along_axis(resp, best[:, None], axis=1)[:, 0] + net.bias
        act = np.maximum(top, 0)
        z = act @ net.out + net.out_bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(batch), y] -= 1
        p /= batch
        d = (p @ net.out.T) * (top > 0)
        at = cols[np.arange(batch)[:, None], best]
        back = (d[..., None] * net.filters.T[None]).reshape(-1, DIM)
        padded = np.pad(x, ((0, 0), (0, WIDEST - 1)))
        seen = padded[np.arange(batch)[:, None, None], best[..., None] + np.arange(WIDEST)].reshape(-1)
        vectors = np.stack([np.bincount(seen, back[:, j], 256) for j in range(DIM)], axis=1).astype(np.float32)
        grads = {"vectors": vectors, "filters": np.einsum("bfk,bf->kf", at, d) * mask, "bias": d.sum(0),
                 "out": act.T @ p, "out_bias": p.sum(0)}
        rate = 0.01 * (1 - 0.9 * step / steps)
        for k, g in grads.items():
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.99 * v[k] + 0.01 * g * g
            w = getattr(net, k)
            w -= (rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def predict(docs: DataFrame, net: ByteNet, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its probability.

    A null text or one without any letter gets ``und`` and score 0.
    """

    def start():
        letter = regex.compile(r"\p{L}")

        def compute(texts):
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            held, rows, size = [], [], 0

            def flush():
                p = net.probabilities(np.concatenate(rows))
                ends = np.cumsum([len(r) for r in rows])
                means = np.add.reduceat(p, np.r_[0, ends[:-1]], axis=0) / np.array([len(r) for r in rows])[:, None]
                for i, q in zip(held, means):
                    names[i], scores[i] = str(net.labels[q.argmax()]), float(min(1.0, q.max()))

            for i, t in enumerate(texts):
                if not t or not letter.search(t.decode()):
                    continue
                held.append(i)
                rows.append(windows_of(t))
                size += len(t)
                if size > 4_000_000:
                    flush()
                    held, rows, size = [], [], 0
            if held:
                flush()
            return [names, scores]

        return compute

    fields = [StructField(lang, StringType()), StructField(score, DoubleType())]
    return with_text_columns(docs, text, fields, start)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> ByteNet | None:
    """Train on at most ``per_language`` documents of each language and ``SAMPLE_BYTES`` of text; None without labels."""
    sample = labelled_sample(docs, docs, key, text, lang, per_language, SAMPLE_BYTES)
    return train(sample) if sample else None


def identify(docs: DataFrame, net: ByteNet | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``key, lang_pred, score`` per document; without a model all are ``und`` with score 0."""
    rows = docs.select(key, text)
    if net is None:
        return rows.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return predict(rows, net, text).drop(text)


def keep_identified(docs: DataFrame, net: ByteNet | None, min_score: float, text: str = "text") -> DataFrame:
    """Documents whose language is recognised with at least ``min_score``, with their own columns.

    Without a model nothing can be rejected and all documents stay.
    """
    if net is None:
        return docs
    lang, score = fresh(docs, "lang_pred"), fresh(docs, "lang_score")
    rated = predict(docs, net, text, lang, score)
    return rated.where((F.col(lang) != UNKNOWN) & (F.col(score) >= min_score)).drop(lang, score)


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned on three of four folds; ``held_out`` marks the fourth."""
    docs = load(spark, base, "documents")
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    net = fit(docs.where(~held_out))
    return identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
