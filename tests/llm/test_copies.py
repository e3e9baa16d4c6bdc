"""Exact copies, near copies and repeated passages against brute force on small made-up rows."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_same
from pulsegrid.llm import exact, passages, simhash
from pulsegrid.llm.components import components

SCHEMA = "doc_id bigint, text string, h string, n long"


def words(rng, n):
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, nulls, empty and very long texts, a repeated row, and columns whose names operators use."""
    rng = random.Random(3)
    base = [words(rng, rng.choice([1, 2, 5, 80, 300])) for _ in range(30)] + [words(rng, 20_000)]
    texts = [None, "", " \t", "Ü ß 漢字", *base, *base[:10], *(t + " more" for t in base), *(t.upper() for t in base[:5])]
    made = [(i * 7 % 1000, t, "x", i) for i, t in enumerate(texts)]
    return [*made, made[5], (None, base[0], None, None)]


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda text: F.length(text).cast("bigint") % 3])
def test_exact_groups(spark, rows, hashed):
    """With a hash of three values nearly all texts collide and only their bytes tell them apart."""
    unique = [r for r in dict.fromkeys(rows) if r[0] is not None]
    docs = spark.createDataFrame(unique, SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in exact.duplicate_groups(docs, capacity=4, hashed=hashed).collect()}
    assert {r.doc_id for r in exact.distinct_texts(docs, capacity=4, hashed=hashed).collect()} == {r[0] for r in got.values()}
    same = {}
    for k, t, *_ in unique:
        same.setdefault(t or "", []).append(k)
    want = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in same.items() for k in g}
    assert got == want


def test_exact_keeps_one_whole_row(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = exact.distinct_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t, *_ in rows})
    assert exact.distinct_texts(docs.limit(0)).count() == 0 == exact.duplicate_groups(docs.limit(0)).count()


def test_exact_groups_match_sql(spark, small):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small}/documents.parquet')")
    assert_same(exact.duplicate_groups_report(spark, small), con, exact.DUPLICATE_GROUPS_SQL)


def test_directory_splits_only_full_buckets():
    rng = random.Random(1)
    counts = {i: rng.choice([0, 1, 50]) for i in range(4096)}
    slots = exact.directory(counts, capacity=100)
    size = Counter()
    for low, n in counts.items():
        size[slots[low % len(slots)]] += n
    assert max(size.values()) <= 100
    assert exact.directory({7: 10**9}, capacity=10)[7] == 7 and exact.directory({}, 10) == [0]


def plain_fingerprint(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(keys, linked):
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {k: find(k) for k in keys}


def test_near_duplicates(spark, rows):
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    print_of = {k: plain_fingerprint(t) for k, t, *_ in rows if k is not None}
    want = classes(print_of, [(a, b) for a, b in combinations(print_of, 2) if (print_of[a] ^ print_of[b]).bit_count() <= 2])
    assert len(got) == len(rows)
    assert all(r.fp % 2**64 == print_of[r.doc_id] and r.component_id == want[r.doc_id] for r in got if r.doc_id is not None)
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*want.values(), None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_close_pairs_in_crowded_buckets(spark):
    """Fingerprints around a few centres, with buckets so small that all three levels of splitting are used."""
    rng = random.Random(9)
    prints = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) for c in [rng.getrandbits(63) for _ in range(4)] for _ in range(60)}
    prints = sorted(p % 2**63 for p in prints)
    nodes = spark.createDataFrame([(p,) for p in set(prints)], "fp bigint")
    want = {(a, b) for a, b in combinations(sorted(set(prints)), 2) if (a ^ b).bit_count() <= 2}
    assert want and {tuple(r) for r in simhash.close_pairs(nodes, bucket=3).collect()} == want


def test_components_of_a_long_path(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (102, 101)]
    got = dict(map(tuple, components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}


def test_repeated_passages(spark):
    """Shared passages at the edges of texts, inside one text, overlapping, just too short, and periodic texts."""
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    p, q = noise(400), noise(180)
    texts = [None, "", "x" * 199, "x" * 200, "y" * 900, p, p[:210], p[100:] + noise(50), noise(90) + p + noise(90) + p, q + "1", q + "2",
             noise(30) + p[:250] + noise(10) + p[150:], "ab" * 300, *([noise(700)] * 3), noise(5_000), *(noise(40) + p[50:300] + noise(40) for _ in range(30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    want = {}
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        if any(gone):
            want[t] = (sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(t, gone) if not g))
    assert len(want) > 30
    for crowd in (passages.CROWD, 2):  # the second cuts almost all anchors into pieces
        found = passages.remove_repeats(docs, crowd=crowd)
        got = {(r.h, r.n): (r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
        assert got == {(xxhash.xxh64_intdigest(t, 42) - (1 << 64 if xxhash.xxh64_intdigest(t, 42) >> 63 else 0), len(t)): v for t, v in want.items()}
    assert passages.remove_repeats(docs.limit(0)).count() == 0
