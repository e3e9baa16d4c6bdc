"""Alignment of two tokenizers over a corpus: which tokens of one stand for which tokens of the other.

Every text is encoded by a byte-level BPE (A) and a sentence-piece model (B), both
with one space in front.  Byte offsets at which tokens of both end cut the two
encodings into groups, and every A token of a group is linked with every B token of
it.  Links are then judged by how many documents hold them.

Two passes over the documents do that.  The first finds the linked id pairs of each
task with the documents that hold them.  A minimal perfect hash numbers the
distinct pairs, so that tasks count into dense vectors, which a tree of shuffles
adds up.  The second pass aligns the documents again and looks their links up;
a stored copy of the pairs tells strangers from members.

Neither tokenizer joins text across a space that follows a non-space.  Texts are
therefore cut there, and a task encodes each distinct piece only once.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pulsegrid.llm.batches import load

#: Pairs that are counted and broadcast at once (17 bytes each); more are handled in turn.
SLICE_PAIRS = 1 << 22
#: Entries of a count vector in one row.
CHUNK = 1 << 16
#: More than any token id.  A pair of ids is one number: A id * PAIR + B id.
PAIR = 1 << 20
#: Pieces and pairs a task remembers before it starts anew, and bytes of text it cuts into pieces at once.
REMEMBERED = 300_000
CHARACTERS = 1 << 20
#: Documents whose groups are put out together.
ROWS = 1000

#: How the byte-level tokenizer splits text before it merges.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

BOUNDARY = re.compile(r"(?<=\S) ")
#: Texts that can't simply be cut at every space: one follows white space, or is the first or last character.
SPACED = r"^ | $|[\s\p{Z}\x{85}\x{1c}-\x{1f}] "


def pieces(text: str) -> list[str]:
    """``text`` cut at every space that follows a non-space; each piece stands for itself with that space in front."""
    cut = BOUNDARY.split(text)
    if len(cut) > 1 and not cut[-1].strip(" "):
        cut[-2:] = [f"{cut[-2]} {cut[-1]}"]  # spaces at the end belong to the last word
    return cut


class Portion(NamedTuple):
    """Some texts as numbers of their distinct pieces."""

    rows: np.ndarray  # places of the texts that are not null or empty
    sizes: np.ndarray  # pieces of each
    codes: np.ndarray
    names: list[str]


def _portions(batches: Iterator[pa.Array]) -> Iterator[tuple[int, Portion]]:
    """Numbers of texts and their pieces, for about ``CHARACTERS`` bytes of text at once."""
    for texts in batches:
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // CHARACTERS
        for start, end in itertools.pairwise([0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]):
            part = texts[start:end]
            spaced = pc.match_substring_regex(part, SPACED).fill_null(False).to_numpy(zero_copy_only=False)
            some = pc.greater(pc.binary_length(part), 0).fill_null(False).to_numpy(zero_copy_only=False)
            plain, other = np.flatnonzero(some & ~spaced), np.flatnonzero(some & spaced)
            cut = [pc.split_pattern(part.take(pa.array(plain)), " "), pa.array([pieces(t.as_py()) for t in part.take(pa.array(other))], pa.list_(pa.string()))]
            found = pa.concat_arrays([c.flatten() for c in cut]).dictionary_encode()
            sizes = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in cut]).astype(np.int64)
            yield end - start, Portion(np.append(plain, other), sizes, found.indices.to_numpy(), found.dictionary.to_pylist())


def byte_level_tokens(file: bytes) -> dict[bytes, int]:
    """Bytes and ids of a byte-level BPE vocabulary, whose files write every byte as a printable character."""
    model = json.loads(file)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    order = [model["vocab"][a + b] for a, b in pairs]
    if order != sorted(order):
        raise ValueError("token ids must follow the order of the merges")
    merged = {*order}
    return {bytes(shown[c] for c in t): i for t, i in model["vocab"].items() if i in merged or len(t) == 1}


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for every size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligned(NamedTuple):
    """Pieces of text in both encodings.  Groups are numbered through all pieces, and links sorted by piece."""

    pieces: list[str]
    lost: list[str]  # pieces that the tokens don't give back byte for byte; they have no tokens here
    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    piece: np.ndarray  # of each group
    pairs: np.ndarray  # of each link: A id * PAIR + B id
    owner: np.ndarray  # piece of each link


def _aligner(byte_level: bytes, sentence_piece: bytes) -> tuple[Callable[[list[str]], Aligned], int]:
    """A function that aligns distinct pieces of text, and the number of ids that tokens may have."""
    import sentencepiece
    import tiktoken

    of_a = byte_level_tokens(byte_level)
    a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=of_a, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_proto=sentence_piece)
    size_a = np.zeros(max(of_a.values()) + 1, np.int64)
    size_a[[*of_a.values()]] = [*map(len, of_a)]
    text_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(b.id_to_piece, range(b.vocab_size())))]
    size_b = np.array([*map(len, text_b)])

    def encode(new: list[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Many pieces at a time; those around a lost one in ever smaller parts."""
        alone = [t for t in new if t[-1] == " "]  # their spaces would join those of the next piece
        new = [t for t in new if t[-1] != " "] if alone else new
        left = [new[i : i + 200] for i in range(0, len(new), 200)] + [[t] for t in alone]
        while left:
            texts = [" ".join(c) for c in left]
            again = []
            for c, t, y in zip(left, texts, b.encode(texts, num_threads=1)):
                t = f" {t}"
                if b"".join(map(text_b.__getitem__, y)) == t.encode():
                    yield c, a.encode_ordinary(t), y
                elif len(c) == 1:
                    yield c, [], []
                else:
                    again += [c[: len(c) // 2], c[len(c) // 2 :]]
            left = again

    def align(new: list[str]) -> Aligned:
        found, lost, x, y = [], [], [], []
        for c, p, q in encode(new):
            (found if p else lost).extend(c)
            x += p
            y += q
        x, y = np.array(x, np.int64), np.array(y, np.int64)
        end_x, end_y = np.cumsum(size_a[x]), np.cumsum(size_b[y])
        stops = np.intersect1d(end_x, end_y, assume_unique=True)
        piece = np.searchsorted(np.cumsum([len(t.encode()) + 1 for t in found]), stops)
        group_x, group_y = np.searchsorted(stops, end_x), np.searchsorted(stops, end_y)
        partners = np.bincount(group_y, minlength=len(stops))
        each = partners[group_x]
        other = np.repeat((np.cumsum(partners) - partners)[group_x], each) + _within(each)
        return Aligned(found, lost, x, y, group_x, group_y, piece, np.repeat(x, each) * PAIR + y[other], np.repeat(piece[group_x], each))

    return align, max(len(size_a), len(size_b))


def _documents_per_pair(docs: DataFrame, text: str, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """``pair, docs``: distinct linked pairs of each task, with the number of its documents that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (align, _), place = _aligner(*tokenizers), {}
        links, ends = np.zeros(0, np.int64), np.zeros(1, np.int64)  # pairs by piece, and where each piece ends
        pairs = docs = np.zeros(0, np.int64)
        for _, p in _portions(b.column(0) for b in batches):
            new = align([t for t in p.names if t not in place])
            place |= zip(new.pieces, range(len(ends) - 1, len(ends) - 1 + len(new.pieces)))
            place |= dict.fromkeys(new.lost, -1)
            links = np.append(links, new.pairs)
            ends = np.append(ends, ends[-1] + np.cumsum(np.bincount(new.owner, minlength=len(new.pieces))))
            at = np.fromiter(map(place.__getitem__, p.names), np.int64, len(p.names))
            doc = np.repeat(np.arange(len(p.sizes)), p.sizes)
            whole = np.bincount(doc, at[p.codes] < 0, len(p.sizes)) == 0
            held = np.unique((doc << 32 | p.codes)[whole[doc]])
            doc, at = held >> 32, at[held & (1 << 32) - 1]
            size = ends[at + 1] - ends[at]
            seen = np.unique(np.repeat(doc, size) * PAIR**2 + links[np.repeat(ends[at], size) + _within(size)]) % PAIR**2
            pairs, back = np.unique(np.append(pairs, seen), return_inverse=True)
            docs = np.bincount(back, np.append(docs, np.ones(len(seen))), len(pairs)).astype(np.int64)
            if len(place) > REMEMBERED:
                place.clear()
                links, ends = links[:0], ends[:1]
            if len(pairs) > REMEMBERED:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])
                pairs = docs = pairs[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])

    return docs.select(F.col(text)).mapInArrow(run, "pair bigint, docs bigint")


class PerfectHash:
    """Numbers distinct integers from 0 without gaps, in about two bytes a key.

    Keys that have a slot of a bit table to themselves keep it; the others go on to the
    next table, which hashes them differently.  The number of a key is the rank of its
    slot.  A key that was not there at the start gets any number, or -1.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.tables, self.size = [], 0
        while len(keys):
            slots = 2 * len(keys) + 7 & ~7
            at = self._slot(keys, len(self.tables), slots)
            alone = np.bincount(at, minlength=slots) == 1
            bits = np.packbits(alone, bitorder="little")
            before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits) + self.size
            self.tables.append((slots, bits, before.astype(np.int32)))
            self.size += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        h = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
        return ((h ^ h >> np.uint64(31)) % np.uint64(slots)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (slots, bits, before) in enumerate(self.tables):
            at = self._slot(keys[left], level, slots)
            byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit & 1).astype(bool)
            below = np.bitwise_count(byte & (np.left_shift(1, bit) - 1).astype(np.uint8))
            out[left[hit]] = (before[at >> 3] + below)[hit]
            left = left[~hit]
        return out


def _total(vectors: DataFrame, parts: int, fan: int = 32) -> DataFrame:
    """Sum of the count vectors of ``parts`` tasks, at most ``fan`` of them in a group at a time."""

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in rows["counts"])
        return pa.table({"chunk": rows["chunk"][:1], "part": pa.array([rows["part"][0].as_py() // fan], pa.int32()),
                         "counts": pa.array([total.tobytes()])})

    while parts > 1:
        vectors = vectors.groupBy("chunk", F.floor(F.col("part") / fan)).applyInArrow(add, vectors.schema)
        parts = -(-parts // fan)
    return vectors


def _count(pairs: DataFrame) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the distinct pairs, and by its numbers: the pairs, their documents, and whether no pair of their A id has more."""
    keys = pairs.select("pair").distinct().toArrow()["pair"].to_numpy()
    number = PerfectHash(keys)
    shared = pairs.sparkSession.sparkContext.broadcast(number)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = shared.value, TaskContext.get().partitionId()
        counts = np.zeros(-(-number.size // CHUNK) * CHUNK, np.int64)
        for b in batches:
            np.add.at(counts, number(b.column(0).to_numpy()), b.column(1).to_numpy())
        for i, c in enumerate(counts.reshape(-1, CHUNK)):
            if c.any():
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([i], pa.int32()), "part": pa.array([part], pa.int32()), "counts": [c.tobytes()]})

    vectors = pairs.mapInArrow(dense, "chunk int, part int, counts binary")
    counts = np.zeros(-(-len(keys) // CHUNK) * CHUNK, np.int64)
    for chunk, _, c in _total(vectors, pairs.rdd.getNumPartitions()).collect():
        counts[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(c, np.int64)
    members, counts = np.empty_like(keys), counts[: len(keys)]
    members[number(keys)] = keys
    highest = np.zeros(members.max(initial=0) // PAIR + 1, np.int64)
    np.maximum.at(highest, members // PAIR, counts)
    return number, members, counts, counts == highest[members // PAIR]


def _shown(new: Aligned, names: np.ndarray) -> np.ndarray:
    """The groups of each piece as ``a1,a2|b1;a3|b2,b3;``; ``names`` are the ids as text."""
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (new.group_a, new.group_b))
    group = np.append(new.group_a, new.group_b)
    order = np.argsort(2 * group + np.repeat([0, 1], [len(new.a), len(new.b)]), kind="stable")
    marks = np.array([",", "|", ";"], object)[np.append(last_a * 1, last_b * 2)]
    parts = (names[np.append(new.a, new.b)] + marks)[order].tolist()
    ends = np.cumsum(np.bincount(new.piece[group], minlength=len(new.pieces))).tolist()
    return np.array(["".join(parts[i:j]) for i, j in zip([0, *ends], ends)], object)


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _with_links(docs: DataFrame, text: str, tokenizers: tuple[bytes, bytes], counted: tuple, columns: list[str]) -> DataFrame:
    """``docs`` with those of the columns ``MEASURES`` and ``groups`` that are named, links judged by the counted pairs."""
    shared = docs.sparkSession.sparkContext.broadcast(counted)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        align, ids = _aligner(*tokenizers)
        number, members, counts, best = shared.value
        place, shown, measured = {}, np.zeros(0, object), np.zeros((0, len(MEASURES)), np.int64)
        names = np.array([*map(str, range(ids))], object)

        def learn(new: Aligned) -> None:
            nonlocal measured, shown
            place.update(zip(new.pieces, range(len(shown), len(shown) + len(new.pieces))))
            place.update(dict.fromkeys(new.lost, -1))
            shown = np.append(shown, _shown(new, names))
            per_piece = lambda owner, weight=None: np.bincount(owner, weight, len(new.pieces)).astype(np.int64)
            rows = [per_piece(new.piece[new.group_a]), per_piece(new.piece[new.group_b]), per_piece(new.piece), per_piece(new.owner)]
            if len(members):
                at = number(new.pairs)
                known = (at >= 0) & (members[at] == new.pairs)
                rows += [per_piece(new.owner[known], v[at[known]]) for v in (best, counts)]
            else:
                rows += [rows[0] * 0] * 2
            measured = np.concatenate([measured, np.stack(rows, axis=1)])

        def compute(texts: pa.Array) -> list[pa.Array]:
            nonlocal measured, shown
            sums, groups = [np.zeros((0, len(MEASURES)), np.int64)], []
            for n, p in _portions([texts]):
                learn(align([t for t in p.names if t not in place]))
                at = np.fromiter(map(place.__getitem__, p.names), np.int64, len(p.names))[p.codes]
                ends = np.cumsum(p.sizes)
                starts = ends - p.sizes
                total, text = np.zeros((n, len(MEASURES)), np.int64), [""] * n
                if len(at) and len(shown):
                    whole = np.minimum.reduceat(at, starts) >= 0
                    total[p.rows] = np.add.reduceat(measured[at], starts) * whole[:, None]
                    said = shown[at].tolist()
                    for row, i, j, w in zip(p.rows, starts, ends, whole):
                        text[row] = "".join(said[i:j])[:-1] if w else ""
                sums.append(total)
                groups += text
                if len(place) > REMEMBERED:
                    place.clear()
                    shown, measured = shown[:0], measured[:0]
            values = dict(zip(MEASURES, np.concatenate(sums).T)) | {"groups": groups}
            return [pa.array(values[c]) for c in columns]

        return compute

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for b in batches:
            for part in (b.slice(i, ROWS) for i in range(0, b.num_rows, ROWS)):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(part.schema.names.index(text)))], names=[*part.schema.names, *columns])

    kinds = [StructField(c, StringType() if c == "groups" else LongType()) for c in columns]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *kinds]))


def align_tokenizers(
    docs: DataFrame, byte_level: str, sentence_piece: str, key: str = "doc_id", text: str = "text", slice_pairs: int = SLICE_PAIRS
) -> DataFrame:
    """One row per document: ``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``byte_level`` and ``sentence_piece`` are the files of the two tokenizers; names of special
    tokens inside texts are plain text.  ``groups`` lists the aligned ids as ``a1,a2|b1;a3|b2,b3``.
    The count of an id pair is the number of documents in which it is linked; ``count_sum`` adds the
    counts of all links, and ``n_best`` are the links whose count is the highest of their A id, ties
    included.  Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have
    no tokens: zeros and an empty string.  Repeated rows count each time; other columns are ignored, and
    an empty table gives an empty result.

    Pairs are counted in slices of about ``slice_pairs``, by A id.  With more than one slice the
    documents are read once for each, so memory stays bounded whatever the number of pairs.
    """
    tokenizers = tuple(open(f, "rb").read() for f in (byte_level, sentence_piece))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    pairs = _documents_per_pair(rows, "text", tokenizers).checkpoint()
    slices = max(1, -(-pairs.select("pair").distinct().count() // slice_pairs))
    for i in range(slices):
        counted = _count(pairs.where(F.expr(f"pair DIV {PAIR}") % slices == i))
        if i == 0:
            rows = _with_links(rows, "text", tokenizers, counted, [*MEASURES, "groups"])
        else:
            more = _with_links(rows.withColumnsRenamed({"n_best": "best", "count_sum": "sum"}).checkpoint(), "text", tokenizers, counted,
                               ["n_best", "count_sum"])
            rows = more.withColumns({"n_best": F.col("n_best") + F.col("best"), "count_sum": F.col("count_sum") + F.col("sum")})
    return rows.select(F.col("key").alias(key), *MEASURES, "groups")


def alignment_report(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Links between the English byte-level and the multilingual piece tokenizer in all documents, groups as a digest.

    ``tokenizers`` is the folder of the two files; by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(load(spark, base, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", *MEASURES, digest.alias("groups_sha256"))
