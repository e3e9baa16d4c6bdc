"""Benchmark passages in training documents, found with an FM-index per training shard.

Benchmark items are cut into phrases: every window of ``PHRASE`` consecutive
words, or the whole item when it is shorter.  A task collects documents into
shards and keeps the runs of words that phrases can be made of: any other word
ends a run, and runs shorter than the shortest phrase hold none.  Over these runs
it builds a full-text index: suffix order, Burrows-Wheeler transform, and a
wavelet matrix for symbol ranks.  All phrases are searched backwards at once;
occurrences are located by walking from each hit to the next sampled suffix
position.  Words inside any occurrence are hit, and neighbouring hit words merge
into one removal span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from pulsegrid.llm.batches import fresh, load

PHRASE = 10
#: Text that a task gathers into one shard.
SHARD_BYTES = 8_000_000
#: Bytes of benchmark text sent to the tasks at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 16_000_000
#: Suffix positions divisible by this are kept for locating hits, and so are the starts of runs.
SAMPLING = 4
#: ASCII letters in lower case and digits stay, as do the bytes of non-ASCII characters; all else separates words.
WORDS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("words", ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))),
    StructField("spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORDS).split()


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers (1 up, 0 pads short ones), and the items that hold each."""

    numbers: dict[bytes, int]
    table: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str, bytes]], size: int = PHRASE) -> Phrases:
    """Phrases of benchmark items; an item without any word has none."""
    numbers: dict[bytes, int] = {}
    held: dict[tuple, set] = {}
    for item, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for i in range(max(1, len(ids) - size + 1) if ids else 0):
            held.setdefault(tuple(ids[i : i + size]), set()).add(item)
    table = np.zeros((len(held), size), np.int64)
    for i, p in enumerate(held):
        table[i, : len(p)] = p
    return Phrases(numbers, table, (table > 0).sum(1), [sorted(s) for s in held.values()])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Symbol 0 ends a run; ends are told apart by position, so comparisons never
    cross a run.
    """
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    width = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-width] = rank[width:] + 1
        key = rank * (int(ahead.max()) + 1) + ahead
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2
        if new[-1] == n - 1 or width >= n:
            return order


@dataclass
class FMIndex:
    """Full-text index of a sequence of symbols in which 0 ends a run."""

    symbols: np.ndarray
    ones: list[np.ndarray] = field(init=False)
    zeros: list[int] = field(init=False)

    def __post_init__(self):
        s = self.symbols
        order = suffix_order(s)
        last = s[order - 1]  # position 0 wraps to the final 0
        self.before = np.r_[0, np.cumsum(np.bincount(s, minlength=int(s.max()) + 2))]
        self.top = int(s.max())
        self.sampled = (order % SAMPLING == 0) | (last == 0)
        self.sample_rank = np.r_[0, np.cumsum(self.sampled)]
        self.samples = order[self.sampled]
        self.bits = max(1, int(s.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = last >> level & 1
            self.ones.append(np.r_[0, np.cumsum(bit)].astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            last = np.r_[last[bit == 0], last[bit == 1]]

    def _descend(self, at: np.ndarray, bit: np.ndarray, level: int) -> np.ndarray:
        one = self.ones[level][at]
        return np.where(bit == 1, self.zeros[level] + one, at - one)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``at`` symbols of the transform."""
        start = np.zeros_like(at)
        for level in range(self.bits):
            bit = symbol >> (self.bits - 1 - level) & 1
            start, at = self._descend(start, bit, level), self._descend(at, bit, level)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for level in range(self.bits):
            bit = (self.ones[level][at + 1] - self.ones[level][at]).astype(at.dtype)
            out = out * 2 + bit
            at = self._descend(at, bit, level)
        return out

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and one past the last row of the suffixes that start with each phrase."""
        lo, hi = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.symbols), np.int64)
        for j in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((j < lengths) & (lo < hi))
            c = phrases[live, j]
            known = c <= self.top
            lo[live[~known]] = hi[live[~known]] = 0
            live, c = live[known], c[known]
            lo[live] = self.before[c] + self.rank(c, lo[live])
            hi[live] = self.before[c] + self.rank(c, hi[live])
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix row: steps back in the text until a sampled position is met."""
        rows, out, steps = rows.copy(), np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            hit = self.sampled[rows[left]]
            done = left[hit]
            out[done] = self.samples[self.sample_rank[rows[done]]] + steps
            left = left[~hit]
            at = rows[left]
            c = self.symbol(at)
            rows[left] = self.before[c] + self.rank(c, at)
            steps += 1
        return out


def occurrences(symbols: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and start position of every occurrence in the indexed symbols."""
    index = FMIndex(symbols)
    lo, hi = index.search(phrases.table, phrases.lengths)
    n = np.maximum(hi - lo, 0)
    which = np.repeat(np.arange(len(n)), n)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + lo[which]
    return which, index.locate(rows)


def search_shard(texts: list[bytes | None], phrases: Phrases, before: list[dict | None]) -> list[dict]:
    """One ``FOUND`` value per text of a shard; ``before`` has what earlier phrase blocks found."""
    shortest = int(phrases.lengths.min()) if len(phrases.table) else 1 << 60
    get = phrases.numbers.get
    out, parts, doc, size, place = [], [], [], [], []
    for d, (t, old) in enumerate(zip(texts, before)):
        words = words_of(t)
        out.append(old or {"n_words": len(words), "n_hit": 0, "items": [], "words": [], "spans": []})
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        edge = np.flatnonzero(np.diff(np.r_[0, ids > 0, 0]))
        for a, b in zip(edge[::2], edge[1::2]):
            if b - a >= shortest:
                parts += [ids[a:b], [0]]
                doc.append(d)
                size.append(b - a + 1)
                place.append(a)
    if not parts:
        return out
    symbols, doc, size = np.concatenate(parts).astype(np.int64), np.array(doc), np.array(size)
    first = np.cumsum(size) - size
    which, at = occurrences(symbols, phrases)
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + phrases.lengths[which], -1)
    hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    run = np.searchsorted(first, hit, "right") - 1
    word = np.array(place)[run] + hit - first[run]
    for d in np.unique(doc[run]):
        own = word[slice(*np.searchsorted(doc[run], [d, d + 1]))]
        own = np.unique(np.concatenate([own, *(np.arange(w["first"], w["last"] + 1) for w in out[d]["words"])]))
        cut = np.flatnonzero(np.diff(own) > 1)
        stretches = list(zip(own[np.r_[0, cut + 1]].tolist(), own[np.r_[cut, len(own) - 1]].tolist()))
        place_of = [m.span() for m in WORD.finditer(texts[d].decode())]
        out[d] |= {"n_hit": len(own), "words": [{"first": a, "last": b} for a, b in stretches],
                   "spans": [{"start": place_of[a][0], "end": place_of[b][1]} for a, b in stretches]}
    owner = doc[np.searchsorted(first, at, "right") - 1]
    for d, p in np.unique(np.stack([owner, which]), axis=1).T.tolist():
        out[d]["items"] = sorted({*out[d]["items"], *phrases.items[p]})
    return out


def _search(docs: DataFrame, text: str, out: str, phrases: Phrases) -> DataFrame:
    """``docs`` with the struct column ``out`` of type ``FOUND``, added or brought up to date."""
    known = out in docs.columns
    own = [c for c in docs.columns if c != out]
    docs = docs.select(*[F.col(f"`{c}`") for c in own], *[out] * known)
    at, kind = own.index(text), to_arrow_type(FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            found = search_shard([t for _, texts, _ in held for t in texts], phrases, [x for *_, old in held for x in old])
            done = 0
            for b, texts, _ in held:
                yield pa.RecordBatch.from_arrays([*b.columns[: len(own)], pa.array(found[done : done + len(texts)], kind)], names=[*own, out])
                done += len(texts)

        held, size = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                b = batch.slice(i, 500)
                texts = b.column(at).cast(pa.binary()).to_pylist()
                held.append((b, texts, b.column(len(own)).to_pylist() if known else [None] * len(texts)))
                size += sum(len(t or b"") for t in texts)
                if size >= SHARD_BYTES:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in own), StructField(out, FOUND)]))


def find_passages(docs: DataFrame, benchmark: DataFrame, out: str, text: str = "text", item: str = "item_id",
                  item_text: str = "text", size: int = PHRASE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``out``: ``n_words, n_hit, items, words, spans``.

    ``items`` are the benchmark items with an occurring phrase, ``words`` the ranges
    of hit words and ``spans`` the same ranges in code points (end exclusive).  A
    null or empty text has no words; an empty benchmark hits nothing.  Benchmark
    items go to the tasks in blocks of about ``block_bytes``, one pass over the
    documents for each.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for b in range(blocks):
        if b:
            docs = docs.checkpoint()
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        docs = _search(docs, text, out, phrases_of([(r["item"] or "", r["text"].encode()) for r in block], size))
    return docs


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` without the passages they share with the benchmark, in their own columns.

    Spans are cut out of the text and ``length``, where there is such a column, is
    brought up to date; documents of which no word is left go.  All others stay as they are.
    """
    found = fresh(docs, "passages")
    marked = find_passages(docs, benchmark, found, text)
    starts = F.concat(F.array(F.lit(0)), F.col(f"{found}.spans.end"))
    ends = F.concat(F.col(f"{found}.spans.start"), F.array(F.length(text)))
    rest = F.array_join(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.substring(F.col(text), p["a"] + 1, p["b"] - p["a"])), "")
    hit = F.col(f"{found}.n_hit") > 0
    cleaned = marked.where(~hit | (F.col(f"{found}.n_hit") < F.col(f"{found}.n_words"))).withColumn(text, F.when(hit, rest).otherwise(F.col(text)))
    if length in docs.columns:
        cleaned = cleaned.withColumn(length, F.when(hit, F.length(text).cast(docs.schema[length].dataType)).otherwise(F.col(length)))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def passages_report(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document: hit words, items found and a digest of their ids."""
    docs = load(spark, base, "documents").select("doc_id", "text")
    found = find_passages(docs, load(spark, base, "benchmark"), "found").select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
