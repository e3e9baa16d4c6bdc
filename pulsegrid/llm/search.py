"""Exact search for the vectors with the highest inner products, over an index in order of impact.

Vectors are made of whole numbers.  Each block of them is indexed by dimension: the
vectors whose component falls into one range form a posting segment.  For a query, a
segment's impact is the most that its range can add to a score.  Segments are processed
by falling impact, a score at a time, which gives every vector of the block a bound on
its score.  That ends as soon as the bounds prove that only few vectors can still reach
the best scores known; these possible members are then scored exactly, so results are
those of a full comparison.

Queries go to the tasks in groups of fixed size, and every task passes on only its best
rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.batches import load

#: Queries in a group, all of which a task holds, and vectors in an indexed block.
QUERIES = 16_384
BLOCK = 16_384
#: Posting segments per dimension, at most, and vectors in a segment, on average at least.
SEGMENTS = 32
SEGMENT_ROWS = 256
#: Steps in which the segments of a query are processed; possible members are counted after each.
STEPS = 8


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, cut or filled with zeros to ``width`` components."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out = np.zeros((len(size), width))
    out[row[at < width], at[at < width]] = vectors.flatten().to_numpy(zero_copy_only=False)[at < width]
    return out


class Block:
    """Impact-ordered index of some vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        levels = min(SEGMENTS, max(1, len(ids) // SEGMENT_ROWS))
        width = max(1.0, np.ptp(rows) / levels) if rows.size else 1.0
        order = np.argsort(rows, axis=0, kind="stable")
        self.postings = order.T.ravel().astype(np.int32)
        values = np.take_along_axis(rows, order, axis=0).T
        level = values // width
        first = np.ones(values.shape, bool)
        first[:, 1:] = level[:, 1:] != level[:, :-1]
        self.start = np.flatnonzero(first)
        self.end = np.append(self.start[1:], values.size)
        self.low, self.high = values.ravel()[self.start], values.ravel()[self.end - 1]
        self.dimension = self.start // max(1, len(ids))

    def possible(self, query: np.ndarray, k: int, least: float) -> np.ndarray:
        """Numbers of all vectors that can be among the ``k`` best for ``query`` with a score of ``least`` or more."""
        weight = query[self.dimension]
        impact = np.maximum(weight * self.low, weight * self.high)
        lowest = np.full(len(query), np.inf)
        np.minimum.at(lowest, self.dimension, impact)
        gain = impact - lowest[self.dimension]
        order = np.argsort(-gain, kind="stable")
        order = order[: np.count_nonzero(gain)]
        length = (self.end - self.start)[order]
        steps = np.searchsorted(np.cumsum(length), np.linspace(0, length.sum(), STEPS + 1)[1:]) + 1
        bound, done = np.full(len(self.ids), lowest.sum()), 0
        for step in steps if len(order) else []:
            taken = order[done:step]
            if len(taken):
                members = np.concatenate([self.postings[a:b] for a, b in zip(self.start[taken], self.end[taken])])
                bound += np.bincount(members, np.repeat(gain[taken], length[done:step]), len(bound))
            done = step
            if 2 * step < len(order):
                continue
            if least == -np.inf and len(bound) > k:
                least = (self.rows[np.argpartition(-bound, k)[: k + 1]] @ query).min()  # one of them may be the query itself
            left = np.zeros(len(query))
            np.maximum.at(left, self.dimension[order[done:]], gain[order[done:]])
            found = np.flatnonzero(bound + left.sum() >= least)
            if len(found) <= max(4 * k, len(bound) // 16):
                return found
        return np.flatnonzero(bound >= least)


def _best(found: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal ones by id."""
    scores, ids = found
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best ``k`` rows of each task for each of ``queries``."""
    column = queries["vector"].combine_chunks()
    width = max(column.value_lengths().to_pylist(), default=0)
    shared = vectors.sparkSession.sparkContext.broadcast((queries["id"].to_numpy(), _matrix(column, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, wanted = shared.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(asked)

        def blocks() -> Iterator[Block]:
            held, size = [], 0
            for b in batches:
                for i in range(0, b.num_rows, BLOCK):
                    held.append(b.slice(i, BLOCK))
                    size += held[-1].num_rows
                    if size >= BLOCK:
                        yield Block(np.concatenate([h.column(0) for h in held]), np.concatenate([_matrix(h.column(1), width) for h in held]))
                        held, size = [], 0
            if size:
                yield Block(np.concatenate([h.column(0) for h in held]), np.concatenate([_matrix(h.column(1), width) for h in held]))

        for block in blocks():
            for i, query in enumerate(wanted):
                scores, ids = best[i]
                at = block.possible(query, k, scores[-1] if len(scores) == k else -np.inf)
                at = at[block.ids[at] != asked[i]]
                best[i] = _best((np.append(scores, block.rows[at] @ query), np.append(ids, block.ids[at])), k)
        for i in range(0, len(asked), 4096):
            part = best[i : i + 4096]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(asked[i : i + 4096], [len(s) for s, _ in part])), pa.array(np.concatenate([ids for _, ids in part])),
                 pa.array(np.concatenate([s for s, _ in part]).astype(np.int64))], names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def highest_products(
    vectors: DataFrame, asked: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256, group: int = QUERIES
) -> DataFrame:
    """For each row for which ``asked`` holds, the ``k`` other rows with the highest inner product: ``query_id, rank, vec_id, score``.

    Every component x becomes ``floor(scale * x)``, so scores are whole numbers, exact up to 2^53.  Equal
    scores rank by the smaller id, and fewer rows than ``k`` give fewer results.  Vectors that are null or
    hold a null, infinite or undefined component take no part, nor do rows without an id.  A shorter vector
    counts as filled up with zeros.  Rows that repeat an id are compared one by one, but never with a query of
    the same id.  Other columns are ignored; an empty table gives an empty result.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = vectors.where(F.col(key).isNotNull() & finite)
    queries = vectors.where(asked).select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"))
    vectors = vectors.select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"))
    groups = max(1, -(-queries.count() // group))
    found = [_search(vectors, queries.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == g).toArrow(), k) for g in range(groups)]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_report(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return highest_products(load(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
