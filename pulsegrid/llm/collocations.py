"""Phrases whose words keep company: the best collocations of every language in a corpus.

A phrase scores by how often it occurs against how often its parts do, at the cut that
suits it least.  Counting every longer phrase of a large corpus would cost more than
the corpus itself, so phrases are grown from the most promising beginnings.

Words are counted first, then the pairs of frequent words.  No phrase that begins with a
pair can score above the pair's share of its first word, because it occurs at most as
often as the pair, and its rest at least as often as itself.  The pairs with the highest
bounds are therefore extended first, down to a limit per language.  Once enough phrases
at or above the limit survive, nothing that was not extended can reach them, and the
search ends for that language; otherwise its limit falls and more pairs are extended.

Phrases travel as 64-bit hashes of their words, under a seed for which no two words of
the corpus share one.  Tasks know the words and pairs to extend from bit maps of fixed
size; those that share a bit cost some needless counting and change no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.batches import load

#: Scores are in millionths.
SCALE = 1_000_000
#: Bits of each map (8 MB), in rows of ``ROW_BITS``.
BITS = 1 << 26
ROW_BITS = 1 << 15
#: Bytes of words or languages that may go to every executor; more are joined by a shuffle.
SENT = 32 << 20
#: Words that a task counts at once, unless one text has more.
PORTION = 1 << 21

#: A-Z in lower case, and every character that ends a piece of text as a full stop.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")


class Portion:
    """Words of some texts as numbers: 0 between pieces, others by language and word."""

    def __init__(self) -> None:
        number = count(1).__next__
        self.texts, self.size = [], 0
        self.numbers = defaultdict(lambda: defaultdict(number, {b".": 0}))

    def add(self, lang: str, text: bytes) -> None:
        words = text.translate(PLAIN).replace(b".", b" . ").split()
        words.append(b".")
        self.texts.append(np.fromiter(map(self.numbers[lang].__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def counted(self, size: int, kept: Callable[[np.ndarray], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Word numbers of the distinct phrases of ``size`` words that begin where ``kept(words)`` holds, and how often they occur."""
        words = np.concatenate([np.zeros(0, np.int64), *self.texts])
        at = np.flatnonzero(kept(words)[: len(words) - size + 1])
        bits = 63 // size
        if words.max(initial=0) >> bits:  # a single text of very many words
            found, n = np.unique(np.stack([words[at + i] for i in range(size)], axis=1), axis=0, return_counts=True)
            return [*found.T], n
        packed = reduce(lambda p, i: p << bits | words[at + i], range(size), np.zeros(len(at), np.int64))
        packed, n = np.unique(packed, return_counts=True)
        return [packed >> bits * i & (1 << bits) - 1 for i in reversed(range(size))], n

    def hashes(self, seed: int) -> np.ndarray:
        """Spark's ``xxhash64`` of every word, by number; 0 for 0."""
        from xxhash import xxh64_intdigest

        out = np.zeros(1 + sum(len(w) - 1 for w in self.numbers.values()), np.uint64)
        for lang, words in self.numbers.items():
            start = f"{seed}\t{lang}\t".encode()
            out[[*words.values()]] = [xxh64_intdigest(start + w, 42) for w in words]
        out[0] = 0
        return out


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """The texts of ``lang, text``, about ``PORTION`` words at a time."""
    portion = Portion()
    for b in batches:
        for lang, text in zip(b.column(0), b.column(1).cast(pa.binary())):
            portion.add(lang.as_py(), text.as_py())
            if portion.size > PORTION:
                yield portion
                portion = Portion()
    yield portion


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, f``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in _portions(batches):
            n = np.bincount(np.concatenate([np.zeros(1, np.int64), *p.texts]))
            for lang, words in p.numbers.items():
                del words[b"."]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array([*words], pa.binary()).cast(pa.string()), pa.array(n[[*words.values()]].astype(np.int64))],
                    names=["lang", "word", "f"])

    return docs.mapInArrow(run, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _hashed(words: DataFrame) -> tuple[int, DataFrame]:
    """``words`` with ``h``, and the first seed under which all of them have hashes of their own."""
    for seed in count():
        out = words.withColumn("h", F.xxhash64(F.concat_ws("\t", F.lit(str(seed)), "lang", "word")))
        if out.groupBy("h").count().where("count > 1").isEmpty():
            return seed, out


def _bit(first: Column, second: Column) -> Column:
    """Place of a word pair in a bit map; a word alone is paired with 0."""
    return first.bitwiseXOR(F.shiftrightunsigned(second, 7)).bitwiseAND(F.lit(BITS - 1))


def _bit_map(bits: DataFrame) -> np.ndarray:
    """A map of the places in the only column of ``bits``."""
    bit = F.col(bits.columns[0])
    rows = bits.select((bit / ROW_BITS).cast("int").alias("row"), (bit % ROW_BITS).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit"))
    out = np.zeros(BITS // 8, np.uint8)
    for row, part in rows.collect():
        out[row * ROW_BITS // 8 :][: ROW_BITS // 8] = np.frombuffer(part, np.uint8)
    return out


def _in_map(bits: np.ndarray, first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    at = ((first ^ np.uint64(second) if isinstance(second, int) else first ^ second >> np.uint64(7)) & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _phrase_counts(docs: DataFrame, size: int, seed: int, maps: list[np.ndarray], pick: Callable) -> DataFrame:
    """``h1, h2, ..., f``: how often the phrases occur at whose first word ``pick(maps, words, hashes)`` holds."""
    shared = docs.sparkSession.sparkContext.broadcast(maps)
    names = [f"h{i + 1}" for i in range(size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in _portions(batches):
            h = p.hashes(seed)
            phrases, n = p.counted(size, lambda words: pick(shared.value, words, h))
            yield pa.RecordBatch.from_arrays([*(pa.array(h[w].view(np.int64)) for w in phrases), pa.array(n.astype(np.int64))], names=[*names, "f"])

    counts = docs.mapInArrow(run, ", ".join(f"{c} bigint" for c in [*names, "f"]))
    return counts.groupBy(*names).agg(F.sum("f").alias("a"))


def _of_frequent_words(maps: list[np.ndarray], words: np.ndarray, h: np.ndarray) -> np.ndarray:
    frequent = _in_map(maps[0], h)
    frequent[0] = False
    frequent = frequent[words]
    return frequent[:-1] & frequent[1:]


def _of_promising_pairs(maps: list[np.ndarray], words: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Three words that begin with a pair to extend, or end with one around which nothing may be missed."""
    pair = (words[:-1] > 0) & (words[1:] > 0)
    first, second = (pair & _in_map(m, h[words[:-1]], h[words[1:]]) for m in maps)
    return (first[:-1] | second[1:]) & pair[:-1] & pair[1:]


def _score(a: str, left: str, right: str) -> Column:
    """``SCALE * a * a / (left * right)``, rounded down; exact for counts of up to 15 digits."""
    return F.expr(f"{SCALE}BD * cast({a} AS decimal(15,0)) * {a} DIV (cast({left} AS decimal(15,0)) * cast({right} AS decimal(15,0)))")


def _sent(rows: DataFrame, width: int = 64) -> DataFrame:
    """``rows`` of about ``width`` bytes, to be sent to every executor if they are few, so that joins on common words stay even."""
    most = SENT // width
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def _limits(pairs: DataFrame, wanted: int) -> DataFrame:
    """``lang, limit``: the highest full thousandth that the scores of ``wanted`` pairs reach, or 0 with fewer pairs."""
    band = (F.col("score") / 1000).cast("int").alias("band")
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("band")))
    bands = pairs.groupBy("lang", band).agg(F.count(F.lit(1)).alias("n")).withColumn("reached", reached)
    return bands.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= wanted, F.col("band"))) * 1000, F.lit(0)).alias("limit"))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", top: int = 2000, least: int = 10, covered: int = 50
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are in lower case (A-Z only) and phrases don't cross the characters ``.,;:!?`` or line ends.
    ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and ``r`` are the counts of
    its first part and of the rest, cut where the score ``1000000 * a * a / (l * r)`` is lowest; ``n`` counts
    all words of the language.  A pair is left out if a longer phrase around it, itself frequent enough,
    occurs in ``covered`` percent of its places or more.  Equal scores rank by ``a``, then by phrase.

    A null text has no words and a null language is ``und``.  Repeated rows count each time, other columns are
    ignored, and a language without frequent pairs has no rows.
    """
    docs = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    seed, words = _hashed(_word_counts(docs).checkpoint())
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= least)

    counts = _sent(words.select("h", "f"))
    part = lambda names, count: counts.select(F.col("h").alias(names), F.col("f").alias(count))
    frequent = _bit_map(words.select(_bit(F.col("h"), F.lit(0).cast("bigint"))))
    pairs = _phrase_counts(docs, 2, seed, [frequent], _of_frequent_words).where(F.col("a") >= least)
    pairs = pairs.join(_sent(words.select(F.col("h").alias("h1"), "lang", F.col("f").alias("l"))), "h1").join(part("h2", "r"), "h2")
    pairs = pairs.withColumns({"score": _score("a", "l", "r"), "bound": F.expr(f"{SCALE}BD * a DIV l")}).checkpoint()

    open_, found, wanted = pairs, [], 2 * top
    columns = ["lang", "h1", "h2", "h3", "a", "l", "r", "score"]
    while True:
        limits = _sent(_limits(open_, wanted).checkpoint())
        limited = open_.join(limits, "lang").withColumn("h3", F.lit(None).cast("bigint"))
        maps = [_bit_map(limited.where(F.col(c) >= F.col("limit")).select(_bit(F.col("h1"), F.col("h2")))) for c in ("bound", "score")]
        triples = _phrase_counts(docs, 3, seed, maps, _of_promising_pairs).where(F.col("a") >= least).checkpoint()

        around = F.inline(F.array(F.struct("h1", "h2"), F.struct(F.col("h2").alias("h1"), F.col("h3").alias("h2"))))
        longest = triples.select("a", around).groupBy("h1", "h2").agg(F.max("a").alias("longer"))
        alone = limited.join(longest, ["h1", "h2"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

        cut = triples.join(open_.select("lang", "h1", "h2", F.col("l").alias("l1"), F.col("a").alias("l2")), ["h1", "h2"])
        cut = cut.join(pairs.select(F.col("h1").alias("h2"), F.col("h2").alias("h3"), F.col("a").alias("r1"), F.col("r").alias("r2")), ["h2", "h3"])
        lowest = F.least(*[F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
        cut = cut.join(limits, "lang").select("*", lowest.alias("c")).select("lang", "h1", "h2", "h3", "a", "c.l", "c.r", "c.score", "limit")
        phrases = alone.select(*columns, "limit").union(cut).where(F.col("score") >= F.col("limit")).checkpoint()

        settled = limits.join(phrases.groupBy("lang").count(), "lang", "left").where((F.col("limit") == 0) | (F.col("count") >= top))
        settled = _sent(settled.select("lang").checkpoint())
        found.append(phrases.join(settled, "lang", "left_semi").select(*columns))
        open_, wanted = open_.join(settled, "lang", "left_anti"), 4 * wanted
        if open_.isEmpty():
            break

    best = reduce(DataFrame.union, found)
    for i in (1, 2, 3):
        best = best.join(_sent(words.select(F.col("h").alias(f"h{i}"), F.col("word").alias(f"w{i}")), 256), f"h{i}", "left")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = best.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3")).withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents."""
    return collocations(load(spark, base, "documents"))
