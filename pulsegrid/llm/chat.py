"""Chat conversations as training text with a loss mask.

A declarative template names the marks around each role's text, which roles
carry loss, and which role may follow which.  A finite-state machine walks the
turns of a conversation in order, checks each transition and emits text segments,
each flagged as trained on or not.  Control strings that occur inside a text are
broken up by a backslash, and backslashes are doubled, so ``read_chat`` gets every
turn back exactly.

Turns stream through the tasks in order: no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class Template:
    """Marks per role, roles under the loss, and the roles that may follow each role ('' is the start).

    Roles without marks of their own are written between the three ``other`` marks:
    role name, text, end.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    loss: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })

    def controls(self) -> regex.Pattern:
        marks = {m for pair in self.marks.values() for m in pair} | set(self.other)
        return regex.compile("|".join(map(regex.escape, sorted(marks, key=len, reverse=True))))


CHAT = Template()
SEGMENTS = ArrayType(StructType([StructField("text", StringType()), StructField("loss", BooleanType())]))


def escape(text: str, controls: regex.Pattern) -> str:
    return controls.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return regex.sub(r"\\(\\?)", r"\1", text)


def _turn_stream(df: DataFrame, schema: StructType, start: Callable) -> DataFrame:
    """Rows of ``df`` passed in order to ``start()``, a pair of functions: rows out for a row in, and rows out at the end."""
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, end = start()
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)
        for b in batches:
            if rows := [out for row in zip(*(c.to_pylist() for c in b.columns)) for out in step(*row)]:
                yield pack(rows)
        if rows := list(end()):
            yield pack(rows)

    return df.mapInArrow(run, schema)


def format_chat(turns: DataFrame, template: Template = CHAT, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn, in order within each partition: ``conv_id, turn, segments, in_order``.

    ``segments`` lists text and loss flag; a conversation's training text is all its
    segments in a row.  ``in_order`` is false for a turn whose role may not follow the
    one before; it is written all the same.  A null text or role counts as empty,
    turns with equal numbers are taken by role and text, extra columns are ignored.
    """
    rows = turns.select(F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = StructType([rows.schema["conv_id"], rows.schema["turn"], StructField("segments", SEGMENTS), StructField("in_order", BooleanType())])

    def start():
        controls, now, state = template.controls(), (), ""

        def step(conv_id, number, who, said):
            nonlocal now, state
            if now != (conv_id,):
                now, state = (conv_id,), ""
            in_order = who in template.follows.get(state, ())
            state = who
            a, b, end = template.other
            before, after = template.marks.get(who) or (a + escape(who, controls) + b, end)
            parts = [(before, False), (escape(said, controls), who in template.loss), (after, False)]
            yield conv_id, number, [{"text": t, "loss": on} for t, on in parts if t], in_order

        return step, lambda: ()

    return _turn_stream(rows, schema, start)


def read_chat(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation, read back from the segments of ``format_chat``.

    ``n_turns``, the digest of role and text of all turns, characters and digest of
    the text under the loss, characters of the whole training text, and whether all
    turns came in order.
    """
    schema = StructType([formatted.schema["conv_id"], StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                         StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()),
                         StructField("formatted_chars", LongType()), StructField("in_order", BooleanType())])

    def start():
        controls = template.controls()
        roles = {before: who for who, (before, _) in template.marks.items()}
        now, state = (), None

        def end():
            if state:
                n, turns, chars, loss, total, in_order = state
                yield now[0], n, turns.hexdigest(), chars, loss.hexdigest(), total, in_order

        def step(conv_id, _, segments, in_order):
            nonlocal now, state
            if now != (conv_id,):
                yield from end()
                now, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
            whole = "".join(s["text"] for s in segments)
            found = list(controls.finditer(whole))
            said = unescape(whole[found[-2].end() : found[-1].start()])
            who = roles[found[0][0]] if found[0][0] in roles else unescape(whole[found[0].end() : found[1].start()])
            trained = unescape("".join(s["text"] for s in segments if s["loss"]))
            state[0] += 1
            state[1].update(f"{who}\n{said}\n".encode())
            state[2] += len(trained)
            state[3].update(trained.encode())
            state[4] += len(whole)
            state[5] &= in_order

        return step, end

    return _turn_stream(formatted, schema, start)
