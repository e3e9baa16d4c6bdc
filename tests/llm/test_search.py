"""Exact search against a full comparison of small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import search

SCHEMA = "vec_id bigint, embedding array<float>, id string, score int"


def expected(rows, k):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, q in kept:
        if i % 5 == 0:
            found = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in kept if j != i)[:k]
            out |= {(i, n, j, -s) for n, (s, j) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors, many copies of one, shorter and empty ones, and some that take no part."""
    rng = random.Random(2)
    near = lambda c, s: [round(rng.gauss(x, s) * 1024) / 1024 for x in c]
    centres = [near([0] * 12, 1) for _ in range(4)]
    vectors = [near(rng.choice(centres), 0.3) for _ in range(700)] + [centres[0]] * 60
    vectors += [[], [0.5], [-1.0] * 30, [0.0] * 12, None, [None] * 12, [float("nan")] * 12, [1.0, float("inf")], [3e4] * 12]
    return [(i - 9, v, "x", i) for i, v in enumerate(vectors)] + [(None, centres[1], None, None)]


@pytest.mark.parametrize("k, group", [(5, 16_384), (1, 40), (900, 16_384)])
def test_search_equals_full_comparison(spark, rows, k, group, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_ROWS", 10)
    monkeypatch.setattr(search, "BLOCK", 300)
    found = search.highest_products(spark.createDataFrame(rows, SCHEMA).repartition(2), F.col("vec_id") % 5 == 0, k, group=group)
    assert set(map(tuple, found.collect())) == expected(rows, k)


def test_index_leaves_most_vectors_out(rows, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_ROWS", 10)
    kept = [(i, v) for i, v, *_ in rows[:700]]
    block = search.Block(np.array([i for i, _ in kept]), np.floor(256 * np.array([v for _, v in kept])))
    assert len(block.possible(block.rows[0], 5, -np.inf)) < len(kept) / 4


def test_empty_table(spark):
    assert search.highest_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
