"""Exact deduplication of texts with an extendible-hash index on shared files.

A directory over the low bits of a 64-bit text hash starts with one bucket and
doubles: every bucket with more than ``capacity`` hashes splits on its next bit.
Each bucket has one owner task, which receives its texts, chains those whose hashes
collide as separate entries, and tells copies from collisions by comparing bytes.  It
writes its entries to its own folder of the index, and documents find their entry by
bucket, hash and SHA-256 digest.

Everything runs in DataFrame functions.  On the way to their owner, copies are merged
in as many shares as ``SHARES``, so a text held by a third of all documents is never
gathered in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.batches import load
from pulsegrid.streaming.runner import shared_dir

#: Hashes a bucket holds before it splits, and the most hash bits a directory uses.
CAPACITY = 5_000
MAX_DEPTH = 14
#: Shares in which the copies of one text are merged before they reach the owner of their bucket.
SHARES = 16


def directory(counts: dict[int, int], capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> list[int]:
    """Bucket of every slot of an extendible-hash directory.

    ``counts`` has the entries per value of the lowest ``max_depth`` hash bits.  The
    result has a power-of-two length; slot ``hash & (len - 1)`` names the bucket,
    which is the smallest slot that shares it.
    """
    slots, depth = [0], {0: 0}
    while True:
        size = dict.fromkeys(depth, 0)
        for low, n in counts.items():
            size[slots[low & (len(slots) - 1)]] += n
        full = [b for b, n in size.items() if n > capacity and depth[b] < max_depth]
        if not full:
            return slots
        if any(1 << depth[b] == len(slots) for b in full):
            slots = slots + slots
        for b in full:
            bit = 1 << depth[b]
            depth[b] += 1
            depth[b | bit] = depth[b]
            slots = [s | bit if s == b and i & bit else s for i, s in enumerate(slots)]


def _bucket(key: Column, slots: list[int]) -> Column:
    return F.element_at(F.lit(slots), (key.bitwiseAND(F.lit(len(slots) - 1)) + 1).cast("int"))


def _index(rows: DataFrame, best: Column, stored: Column, capacity: int, hashed: Callable[[Column], Column]) -> tuple[DataFrame, list[int]]:
    """The index of ``rows(text, ...)`` and its directory: ``bucket, h, best, group_size`` and ``stored``, one entry per distinct text.

    ``best`` is what copies are compared by, of which the entry keeps the greatest; ``stored`` is made from the text.
    """
    rows = rows.select(hashed(F.col("text")).alias("h"), "text", best.alias("best"))
    low = F.col("h").bitwiseAND(F.lit((1 << MAX_DEPTH) - 1)).alias("low")
    slots = directory({r[0]: r[1] for r in rows.select("h").distinct().groupBy(low).count().collect()}, capacity)
    merged = rows.groupBy(_bucket(F.col("h"), slots).alias("bucket"), "h", "text", F.pmod(F.xxhash64("best"), F.lit(SHARES)).alias("share")).agg(
        F.max("best").alias("best"), F.count(F.lit(1)).alias("n"))
    entries = merged.repartition("bucket").groupBy("bucket", "h", "text").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
    entries = entries.select("bucket", "h", "best", "group_size", stored)
    path = f"{shared_dir(rows.sparkSession)}/text-index-{uuid.uuid4().hex[:12]}"
    entries.write.partitionBy("bucket").parquet(path)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema if f.name != "bucket")
    return rows.sparkSession.read.schema(f"{kinds}, bucket int").parquet(path), slots


def duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, hashed: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """One row per document: ``key, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty.  Of equal
    texts the row with the largest key stays (null keys come last).  Rows that
    repeat the kept key with the same text are all marked kept.  An empty table
    gives an empty result; other columns are ignored.  ``hashed`` gives the 64-bit
    hash of a text column; a poor one costs time and changes no result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    index, slots = _index(rows, F.col("key"), F.sha2("text", 256).alias("sha"), capacity, hashed)
    index = index.withColumnRenamed("best", "keep_id")
    found = rows.select("key", hashed(F.col("text")).alias("h"), F.sha2("text", 256).alias("sha")).withColumn("bucket", _bucket(F.col("h"), slots))
    return found.join(index, ["bucket", "h", "sha"]).select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def distinct_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, hashed: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """The rows of ``docs`` that stay: of equal texts, the row with the largest key, with all its columns.

    Same equality and choice as ``duplicate_groups``, but of wholly repeated rows just one
    stays, and of a null and an empty text with the same key the empty one.  The rows come out of
    the index, whose entries carry them.
    """
    others = [c for c in docs.columns if c != text]
    place = {c: f"c{i}" for i, c in enumerate(others)}
    row = F.struct(F.col(f"`{key}`").isNotNull().alias("known"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").isNotNull().alias("whole"),
                   *[F.col(f"`{c}`").alias(n) for c, n in place.items()])
    rows = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), row.alias("row"))
    index, _ = _index(rows, F.col("row"), F.col("text"), capacity, hashed)
    return index.select(*[F.when(F.col("best.whole"), F.col("text")).alias(c) if c == text else F.col(f"best.{place[c]}").alias(c) for c in docs.columns])


#: The same result in SQL over the table ``documents``.
DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def duplicate_groups_report(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return duplicate_groups(load(spark, base, "documents"))
