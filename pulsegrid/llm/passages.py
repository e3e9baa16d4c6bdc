"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else,
in the same document or another, is removed.

The starts of all such strings are divided among anchors: within the string the
64-byte gram with the smallest hash (the leftmost of equals) is its anchor, so
equal strings have the same anchor at the same place.  Neighbouring starts with one
anchor form a run.  Then:

1. Runs whose anchor gram occurs once cannot repeat and go.
2. Runs that are equal as a whole, found by hash, repeat at every start.
3. What is left are runs with a common anchor and different surroundings.  Their
   texts are brought together by anchor and put in suffix order by a merge sort.
   Two suffixes are compared by binary search over their prefix hashes for the
   longest common extension, so a comparison takes a logarithmic number of steps;
   the bytes of neighbours are compared to rule out hash collisions.  A start
   repeats when some other text shares the bytes to the right of the anchor and
   those to its left.

Copies count once from step 2 on, however many there are.  An anchor with more than
``CROWD`` different surroundings is not brought together: its runs are cut into
pieces of neighbouring starts, which must share more than the anchor to be equal, and
the pieces go through the same steps by that longer core.  The last cut leaves single
starts, whose core is the whole string, so no group is ever too large for a task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pulsegrid.llm.batches import BROADCAST_ROWS, load
from pulsegrid.streaming.runner import shared_dir

LENGTH, GRAM = 200, 64
REACH = LENGTH - GRAM
#: Bytes hashed at once, and texts put in order together (whole anchor groups).
STEP, TOGETHER = 1 << 18, 20_000
#: Different runs around one anchor that a task compares, and the starts per piece where there are more.
CROWD, PIECES = 5_000, (16, 1)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
U = np.uint64


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[U(1), np.full(n, base, U)], dtype=U)


#: A number for every byte value, so that runs of small values do not cancel out.
VALUES = _mix(np.arange(1, 257, dtype=U) * U(BASES[1]))


class Runs:
    """Finds the runs of a text; holds the powers that every text needs."""

    def __init__(self):
        self.up = _powers(BASES[0], STEP + LENGTH)
        self.down = _powers(pow(BASES[0], -1, 1 << 64), STEP + LENGTH)

    def of(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Anchor hash, content hash, first start, number of starts and anchor offset of every run."""
        parts = [self._part(np.frombuffer(text[at : at + STEP + LENGTH - 1], np.uint8), at) for at in range(0, len(text) - LENGTH + 1, STEP)]
        return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 5

    def _part(self, b: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        n = len(b)
        prefix = np.r_[U(0), np.cumsum(VALUES[b] * self.up[:n], dtype=U)]
        grams = _mix((prefix[GRAM:] - prefix[:-GRAM]) * self.down[: n - GRAM + 1])
        low = (grams & ~U((1 << 20) - 1)) | np.arange(len(grams), dtype=U)
        width = 1
        while width * 2 <= REACH + 1:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        rest = REACH + 1 - width
        low = np.minimum(low[: len(low) - rest], low[rest:])
        anchor = (low & U((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        count = np.diff(np.r_[first, len(anchor)])
        anchor = anchor[first]
        whole = (prefix[first + count - 1 + LENGTH] - prefix[first]) * self.down[first]
        shape = ((anchor - first) * 1024 + count).astype(U)
        return grams[anchor].view(np.int64), _mix(whole + shape * U(BASES[2])).view(np.int64), first + at, count, anchor - first


def suffix_order(hashes: np.ndarray, raw: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Order of texts by bytes, then length, then number: a merge sort over all pairs of runs at once.

    ``hashes[i, j]`` is the hash of the first ``j`` bytes of text ``i``, ``raw`` its bytes.
    """
    n, order, width = len(raw), np.arange(len(raw)), 1

    def before(x, y):
        common = extension(hashes, size, x, y)
        short = np.minimum(size[x], size[y]) <= common
        at = np.minimum(common, raw.shape[1] - 1)
        a, b = raw[x, at].astype(np.int64), raw[y, at].astype(np.int64)
        a, b = np.where(short, size[x], a), np.where(short, size[y], b)
        return (a < b) | (a == b) & (x < y)

    place = np.arange(n)
    while width < n:
        run = place // width
        other = np.minimum((run ^ 1) * width, n)
        lo, hi = other.copy(), np.minimum(other + width, n)
        while len(open_ := np.flatnonzero(lo < hi)):
            mid = (lo[open_] + hi[open_]) // 2
            less = before(order[mid], order[open_])
            lo[open_[less]] = mid[less] + 1
            hi[open_[~less]] = mid[~less]
        merged = np.empty_like(order)
        merged[(run & ~1) * width + place - run * width + lo - other] = order
        order = merged
        width *= 2
    return order


def extension(hashes: np.ndarray, size: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Length of the longest common start of texts ``x`` and ``y``, by binary search over prefix hashes."""
    lo, hi = np.zeros(len(x), np.int64), np.minimum(size[x], size[y]).astype(np.int64)
    for _ in range(int(hashes.shape[1]).bit_length()):
        mid = (lo + hi + 1) // 2
        same = hashes[x, mid] == hashes[y, mid]
        lo, hi = np.where(same, mid, lo), np.where(same, hi, mid - 1)
    return lo


def _padded(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width), np.array([len(t) for t in texts])


def repeated_starts(left: list[bytes], right: list[bytes], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which starts repeat, as texts by distance from the anchor (0 to ``REACH``).

    ``right`` holds the bytes from the anchor on and ``left`` those before it, read
    backwards; ``first`` to ``last`` are the distances at which a text has starts.
    """
    ahead, ahead_size = _padded(right, LENGTH)
    behind, behind_size = _padded(left, REACH)
    for base in BASES:
        sums = lambda raw: np.c_[np.zeros(len(raw), U), np.cumsum(VALUES[raw] * _powers(base, raw.shape[1])[1:], axis=1, dtype=U)]
        hashes, back = sums(ahead), sums(behind)
        order = suffix_order(hashes, ahead, ahead_size)
        common = np.r_[0, extension(hashes, ahead_size, order[:-1], order[1:])]
        span = np.arange(LENGTH)[None] < common[1:, None]
        sound = not ((ahead[order[:-1]] != ahead[order[1:]]) & span).any()
        out = np.zeros((len(left), REACH + 1), bool)
        for d in range(REACH + 1):
            block = np.cumsum(common < LENGTH - d)
            own = np.flatnonzero((first[order] <= d) & (d <= last[order]))
            if len(own) < 2:
                continue
            text = order[own]
            key = _mix(back[text, d] + block[own].astype(U) * U(BASES[2]))
            by = np.argsort(key, kind="stable")
            same = key[by[1:]] == key[by[:-1]]
            a, b = text[by[:-1][same]], text[by[1:][same]]
            sound &= np.array_equal(behind[a, :d], behind[b, :d]) and np.array_equal(block[own[by[:-1][same]]], block[own[by[1:][same]]])
            out[a, d] = out[b, d] = True
        if sound:
            return out
    raise ValueError("texts collide under every hash")


RUN = StructType([StructField(c, LongType()) for c in ("h", "n", "gram", "whole", "start", "count", "back")])
SPAN = StructType([StructField(c, LongType()) for c in ("h", "n", "start", "count")])
KEPT = StructType([*(StructField(c, LongType()) for c in ("h", "n", "n_removed", "n_spans")), StructField("kept", BinaryType())])
SIDES = StructType([*RUN.fields, StructField("left", BinaryType()), StructField("right", BinaryType())])


def _record(columns: list, schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)], names=schema.names)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = Runs()
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            b = batch.slice(at, 1_000)
            h, n = b.column(0).to_numpy(), b.column(1).to_numpy()
            found = [runs.of(t) for t in b.column(2).cast(pa.binary()).to_pylist()]
            size = [len(f[0]) for f in found]
            yield _record([np.repeat(h, size), np.repeat(n, size), *map(np.concatenate, zip(*found))], RUN)


def _cut_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes on both sides of the anchor of every wanted run."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            b = batch.slice(at, 500)
            rows = []
            for h, n, text, wanted in zip(*(c.to_pylist() for c in (b.column(0), b.column(1), b.column(2).cast(pa.binary()), b.column(3)))):
                for w in wanted:
                    a, start = w["start"] + w["back"], w["start"]
                    rows.append((h, n, w["gram"], w["whole"], start, w["count"], w["back"], text[start:a][::-1], text[a : start + w["count"] - 1 + LENGTH]))
            if rows:
                yield _record(list(zip(*rows)), SIDES)


def _cut_pieces(width: int):
    """Runs cut into pieces of at most ``width`` starts; their ``gram`` is a hash of all that equal strings in them share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                b, rows = batch.slice(at, 500), []
                for h, n, text, wanted in zip(*(c.to_pylist() for c in (b.column(0), b.column(1), b.column(2).cast(pa.binary()), b.column(3)))):
                    for w in wanted:
                        a, last = w["start"] + w["back"], w["back"]
                        first = last - w["count"] + 1
                        for low in range(first - first % width, last + 1, width):
                            high = min(low + width - 1, REACH)
                            near, far = max(first, low), min(last, high)
                            core = xxhash.xxh64_intdigest(text[a - low : a + LENGTH - high], low)
                            whole = xxhash.xxh64_intdigest(text[a - far : a - near + LENGTH], near * 1024 + far)
                            rows.append((h, n, core - (1 << 63), whole - (1 << 63), a - far, far - near + 1, far))
                if rows:
                    yield _record(list(zip(*rows)), RUN)

    return run


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of runs that arrive in order of their anchor."""

    def spans(rows):
        h, n, _, _, start, count, back, left, right = zip(*rows)
        start, count, back = map(np.array, (start, count, back))
        hit = repeated_starts(left, right, back - count + 1, back)
        edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (i, a), (_, b) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return _record([np.array(h)[i], np.array(n)[i], (start + back)[i] - b + 1, b - a], SPAN)

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(held) >= TOGETHER and held[-1][2] != row[2]:
                yield spans(held)
                held = []
            held.append(row)
    if held:
        yield spans(held)


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(F.xxhash64(text).alias("h"), F.octet_length(text).cast("long").alias("n"), F.col(text).alias("text")).where(F.col("n") >= LENGTH)


def _texts_with(texts: DataFrame, found: DataFrame) -> DataFrame:
    """One row ``h, n, text`` and what ``found`` has for it; where few texts are meant, only those are shuffled."""
    if found.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(found.select("h", "n")), ["h", "n"], "left_semi")
    return texts.groupBy("h", "n").agg(F.min("text").alias("text")).join(found, ["h", "n"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            b, rows = batch.slice(at, 500), []
            for h, n, text, spans in zip(*(c.to_pylist() for c in (b.column(0), b.column(1), b.column(2).cast(pa.binary()), b.column(3)))):
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, [s["start"] for s in spans], 1)
                np.add.at(edges, [s["start"] + s["count"] - 1 + LENGTH for s in spans], -1)
                gone = np.cumsum(edges[:-1]) > 0
                stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((h, n, int(gone.sum()), stretches, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            yield _record(list(zip(*rows)), KEPT)


def remove_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """What is left of texts that hold repeated strings: ``h, n, n_removed, n_spans, kept``.

    One row per such text, known by its ``xxhash64`` and length in bytes, so all its
    copies share it; ``kept`` are the remaining bytes.  Texts without a row stay whole,
    among them null, empty and short ones.
    """
    spark, folder = docs.sparkSession, f"{shared_dir(docs.sparkSession)}/passages-{uuid.uuid4().hex[:12]}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = _keyed(docs, text)
    runs, found = texts.mapInArrow(_find_runs, RUN), []
    place, run = F.struct("h", "n", "start", "count", "back"), F.struct("gram", "whole", "one.start", "one.count", "one.back")
    for level, width in enumerate((*PIECES, None)):
        shared = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("gram")
        live = stored(runs.join(shared, "gram"), f"live-{level}")
        kinds = stored(live.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("k"), F.min(place).alias("one")), f"kinds-{level}")
        found.append(live.join(kinds.where("k > 1").select("gram", "whole"), ["gram", "whole"], "left_semi").select("h", "n", "start", "count").distinct())
        mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("k").alias("least")).where("kinds > 1 AND least = 1")
        crowded = F.col("kinds") > crowd if width else F.lit(False)
        wanted = kinds.join(mixed.select("gram", crowded.alias("crowded")), "gram").groupBy("one.h", "one.n", "crowded").agg(F.collect_list(run).alias("runs"))
        wanted = stored(wanted, f"wanted-{level}")
        sides = _texts_with(texts, wanted.where("NOT crowded")).select("h", "n", "text", "runs").mapInArrow(_cut_sides, SIDES)
        found.append(sides.repartition("gram").sortWithinPartitions("gram", "whole").mapInArrow(_resolve, SPAN))
        rest = wanted.where("crowded")
        if rest.isEmpty():
            break
        runs = _texts_with(texts, rest).select("h", "n", "text", "runs").mapInArrow(_cut_pieces(width), RUN)
    spans = stored(reduce(DataFrame.union, found).groupBy("h", "n").agg(F.collect_list(F.struct("start", "count")).alias("spans")), "spans")
    return _texts_with(texts, spans).select("h", "n", "text", "spans").mapInArrow(_kept, KEPT)


def repeats_report(spark: SparkSession, base: str) -> DataFrame:
    """Repeated passages in every document: bytes removed, stretches, and a digest of what is left."""
    docs = load(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    left = remove_repeats(docs).select("h", "n", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("h"), F.octet_length("text").cast("long").alias("n"), F.sha2("text", 256).alias("whole_sha256"))
    return rows.join(left, ["h", "n"], "left").select(
        "doc_id", F.col("n").alias("n_bytes"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
    )
