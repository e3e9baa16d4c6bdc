"""Near-duplicate detection with SimHash fingerprints.

A text's fingerprint has bit *i* set when more than half of its word shingles
have hash bit *i* set, so similar texts differ in few bits.  Pairs within
``MAX_BITS`` bits are found by the pigeonhole principle: of four equal blocks of
the fingerprint, two differing bits leave at least two untouched, so the pair
shares one of the six pairs of blocks.  Equal fingerprints are one node from the
start; candidates that share a block pair are joined and their Hamming distance
is checked.  Where very many fingerprints share a block pair, the untouched bits
are split again in the same way, so no bucket is ever expanded into all of its
pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from pulsegrid.llm.batches import load, with_text_columns, without_ids
from pulsegrid.llm.components import components

SHINGLE, MAX_BITS, SEED = 3, 2, 42
#: Fingerprints in one bucket that are compared directly; larger buckets are split on further blocks.
BUCKET = 256
#: Upper-case ASCII letters to lower case, all other bytes unchanged.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a whole text as a signed 64-bit number; 0 without any word.

    Words are separated by ASCII white space; a text of fewer words than a shingle
    has its whole word sequence as the only shingle.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = words[at : at + 65_536 + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``key, fp`` for every row."""
    start = lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return with_text_columns(rows, "text", [StructField("fp", LongType())], start).select(F.col("key").alias(key), "fp")


def _masks() -> list[list[int]]:
    """Held bits of every choice of blocks, as signed masks, for three levels of splitting.

    Level 0 holds two of four 16-bit blocks; each further level holds, besides, two of
    four equal blocks of what was left free.  Choice ``p`` of one level continues as
    choices ``6 p .. 6 p + 5`` of the next.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    levels, held = [], [0]
    for _ in range(3):
        wider = []
        for m in held:
            free = [b for b in range(64) if not m >> b & 1]
            q = len(free) // 4
            for i, j in combinations(range(4), 2):
                wider.append(m | sum(1 << b for b in free[i * q : i * q + q] + free[j * q : j * q + q]))
        levels.append([signed(m) for m in wider])
        held = wider
    return levels


def close_pairs(nodes: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Pairs ``a, b`` of fingerprints in ``nodes(fp)``, all different, at most ``MAX_BITS`` bits apart.

    Every pair is found, possibly more than once.
    """
    found, crowded = None, nodes.select("fp", F.lit(0).alias("part"))
    for masks in _masks():
        choice = lambda j: F.col("part") * 6 + j
        keys = F.transform(F.sequence(F.lit(0), F.lit(5)), lambda j: F.struct(
            choice(j).alias("part"), F.col("fp").bitwiseAND(F.element_at(F.lit(masks), choice(j) + 1)).alias("held")))
        rows = crowded.select("fp", F.explode(keys).alias("k")).select("fp", "k.part", "k.held")
        shared = rows.groupBy("part", "held").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = rows.join(shared, ["part", "held"]).checkpoint()
        last = len(masks) == 216  # 56 held bits leave at most 256 fingerprints in a bucket
        few = rows if last else rows.where(F.col("n") <= bucket)
        a, b = few.select("part", "held", F.col("fp").alias("a")), few.select("part", "held", F.col("fp").alias("b"))
        pairs = a.join(b, ["part", "held"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
        found = pairs if found is None else found.union(pairs)
        crowded = rows.where(F.col("n") > bucket)
        if last or crowded.isEmpty():
            return found


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per document: ``key, fp, component_id``.

    Documents whose fingerprints are within ``MAX_BITS`` bits are linked, and the
    component is the smallest key reachable over links.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Rows without a key get the
    component of their fingerprint; it is null if no linked row has a key.
    """
    rows = fingerprints(docs, key, text, shingle).checkpoint()
    nodes = rows.groupBy("fp").agg(F.min(key).alias("least")).checkpoint()
    found = components(close_pairs(nodes.select("fp"))).withColumnsRenamed({"node": "fp"})
    linked = nodes.join(found, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = linked.join(least, "root").select("fp", "component_id")
    return rows.join(classes, "fp").select(key, "fp", "component_id")


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Documents with the smallest key of their component, with all their columns; rows without a key stay."""
    found = near_duplicates(docs, key, text, shingle)
    dropped = found.where(F.col(key) != F.col("component_id")).select(key).distinct().checkpoint()
    return without_ids(docs, dropped, key)


def near_duplicates_report(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class of every document; the fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(load(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
