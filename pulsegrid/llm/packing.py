"""Packing of documents into training sequences of several permitted lengths.

Pieces are placed longest first.  Each goes to the open sequence it fills best;
when it fits none, a new one is opened at the permitted length that costs least
per token, judged by the shorter pieces that are still to come.  When all pieces
are placed, every sequence shrinks to the shortest permitted length that holds
its contents.  Texts longer than the longest length are cut into pieces, so no
token is lost.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pulsegrid.llm.batches import load

#: Permitted lengths in tokens, and the fixed cost of one more sequence in the same unit.
LENGTHS, OVERHEAD = (2_048, 4_096, 8_192, 16_384), 64
#: Pieces that are packed together.
BLOCK = 50_000


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> list[tuple[int, list[int]]]:
    """Sequences as (length, piece numbers) for pieces of at most ``max(lengths)`` tokens."""
    order = np.argsort(-sizes, kind="stable")
    rising = sizes[order][::-1]
    below = np.r_[0, np.cumsum(rising)]  # tokens of the n smallest pieces
    room: list[tuple[int, int]] = []  # free tokens and number of every open sequence, ascending
    bins: list[list[int]] = []
    used: list[int] = []
    lengths = sorted(lengths)
    for done, piece in enumerate(order.tolist()):
        n = int(sizes[piece])
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            to_come = len(order) - done - 1
            cost = []
            for length in lengths:
                if length >= n:
                    fitting = min(to_come, int(np.searchsorted(rising, length - n, "right")))
                    cost.append(((length + overhead) / max(1, min(length, n + int(below[fitting]))), length))
            b, free = len(bins), min(cost)[1]
            bins.append([])
            used.append(0)
        bins[b].append(piece)
        used[b] += n
        if free > n:
            insort(room, (free - n, b))
    return [(next(c for c in lengths if c >= u), pieces) for u, pieces in zip(used, bins)]


def pack_sequences(docs: DataFrame, tokens: Column, key: str = "doc_id", lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> DataFrame:
    """One row per training sequence: ``sequence_id, capacity, used, pieces``.

    ``tokens`` is the length of a document in tokens.  ``pieces`` lists key, first
    token and token count in the order of the sequence.  Documents without tokens
    (or with a null length) are in no sequence.  Every task packs its own rows in
    blocks of ``BLOCK`` pieces: nothing is shuffled, a lost task is packed again the same way.
    """
    most = max(lengths)
    rows = docs.select(F.col(key).alias("key"), tokens.cast("long").alias("n"), F.spark_partition_id().alias("part")).where("n > 0")
    piece = StructType([StructField(key, docs.schema[key].dataType), StructField("start", LongType()), StructField("tokens", LongType())])
    schema = StructType([StructField("sequence_id", StringType()), StructField("capacity", LongType()), StructField("used", LongType()),
                         StructField("pieces", ArrayType(piece))])
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0

        def flush(pieces, part):
            nonlocal made
            packed = pack(np.array([n for *_, n in pieces], np.int64), lengths, overhead)
            cols = [[], [], [], []]
            for capacity, own in packed:
                held = [dict(zip((key, "start", "tokens"), pieces[i])) for i in own]
                for c, v in zip(cols, (f"{part}-{made}", capacity, sum(p["tokens"] for p in held), held)):
                    c.append(v)
                made += 1
            return pa.RecordBatch.from_arrays([*map(pa.array, cols, kinds)], names=schema.names)

        pieces, part = [], 0
        for b in batches:
            for k, n, part in zip(*(c.to_pylist() for c in b.columns)):
                for at in range(0, n, most):
                    pieces.append((k, at, min(most, n - at)))
                    if len(pieces) == BLOCK:
                        yield flush(pieces, part)
                        pieces = []
        if pieces:
            yield flush(pieces, part)

    return rows.mapInArrow(run, schema)


def byte_tokens(text: str = "text") -> Column:
    """Length of a text for a byte-level model: its UTF-8 bytes and one end mark; 0 for null and empty texts."""
    n = F.octet_length(text)
    return F.when(n > 0, n + 1).otherwise(0)


def sequences_report(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences for a byte-level model."""
    return pack_sequences(load(spark, base, "documents"), byte_tokens())
