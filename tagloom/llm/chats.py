"""Chats as training text: control strings mark the turns, and every segment says whether the model learns from it.

A :class:`Template` declares the control strings, which roles are learned, and which role may
follow which.  The latter is a finite-state machine with one state for each role, and one for the start
of a chat, so a turn's place is judged by the turn before it and no task needs a whole chat.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Turn:
    """How the turns of a role are marked, whether their text is learned, and which roles (or ``START``) may precede."""

    opening: str
    after: tuple[str, ...]
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """The turns of every role, and the control strings that they share.

    Other roles, and null ones, are written between the two strings of ``other``.
    Each control string must have at least two characters, and none of their first
    characters, nor a backslash, may occur later in any of them.  So they can't
    overlap, and a backslash after its first character takes one apart for good.
    """

    roles: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS]", (START,)),
        "user": Turn("[INST]", (START, "system", "assistant")),
        "assistant": Turn("[/INST]", ("user",), learned=True),
    })
    begin: str = "<s>"
    end: str = "</s>"
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")

    def __post_init__(self):
        firsts = {c[:1] for c in self.controls} | {"\\"}
        if len(set(self.controls)) < len(self.roles) + 4 or any(len(c) < 2 or firsts & set(c[1:]) for c in self.controls):
            raise ValueError("control strings must differ, and can't hold a backslash or another's first character")

    @property
    def controls(self) -> list[str]:
        return [self.begin, self.end, *self.other, *(t.opening for t in self.roles.values())]


def _broken(template: Template) -> tuple[str, str]:
    """Patterns for the first character of a control string, and for what follows the backslashes that take it apart."""
    return "".join(sorted({re.escape(c[0]) for c in template.controls})), "|".join(re.escape(c[1:]) for c in template.controls)


def escape(text: Column, template: Template) -> Column:
    """The text with one more backslash inside every control string, also in those that hold backslashes already."""
    first, rest = _broken(template)
    return F.regexp_replace(text, rf"([{first}])(?=\\*(?:{rest}))", r"$1\\")


def unescape(text: Column, template: Template) -> Column:
    """What :func:`escape` was given."""
    first, rest = _broken(template)
    return F.regexp_replace(text, rf"([{first}])\\(?=\\*(?:{rest}))", "$1")


def format_turns(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Every turn of every chat as segments of training text.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``, ``place``
    (from 1, by turn, null first, and then by role and text), ``in_order`` (the machine accepts the turn here) and
    ``segments``, an array of ``text`` and ``learned``.  A chat's training text is all
    of its segments in this order.  Turns out of order are formatted like others and flagged, and the
    machine goes on from their role.  Null texts are empty, repeated rows stay, and rows without a ``conv_id`` make one chat.
    """
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.when(F.row_number().over(turns) == 1, F.lit(START)).otherwise(F.lag("role").over(turns))
    role, known = F.col("role"), template.roles
    accepted, learned, opening = F.lit(False), F.lit(False), F.concat(
        F.lit(template.other[0]), escape(F.coalesce(role, F.lit("")), template), F.lit(template.other[1]))
    for name, turn in known.items():
        accepted = F.when(role == name, F.col("before").isin(*turn.after)).otherwise(accepted)
        learned = F.when(role == name, F.lit(turn.learned)).otherwise(learned)
        opening = F.when(role == name, F.lit(turn.opening)).otherwise(opening)
    begin = F.when(F.col("place") == 1, F.lit(template.begin)).otherwise("")

    def segment(text: Column, is_learned: Column) -> Column:
        return F.struct(text.alias("text"), is_learned.alias("learned"))

    return rows.select("conv_id", "role", "text", before.alias("before"), F.row_number().over(turns).alias("place")).select(
        "conv_id", "place", F.coalesce(accepted, F.lit(False)).alias("in_order"), F.array(
            segment(F.concat(begin, opening), F.lit(False)),
            segment(escape(F.coalesce("text", F.lit("")), template), learned),
            segment(F.lit(template.end), F.lit(False))).alias("segments"))


def read_turns(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """The turns that the training text of :func:`format_turns` holds.

    Returns ``conv_id``, ``place``, ``in_order``, ``role`` and ``text``, both found by the control strings
    alone (null ones come back empty), ``learned``, the text of the learned segments, and ``chars``, the
    length of the training text.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    role = F.lit(None).cast("string")
    pattern = "|".join(re.escape(t.opening) for t in template.roles.values())
    named = f"{re.escape(template.other[0])}(.*?){re.escape(template.other[1])}"
    parts = rf"(?s)^(?:{re.escape(template.begin)})?(?:({pattern})|{named})(.*){re.escape(template.end)}\z"
    for name, turn in template.roles.items():
        role = F.when(F.regexp_extract("whole", parts, 1) == turn.opening, F.lit(name)).otherwise(role)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: s["text"]), "")
    return formatted.select("conv_id", "place", "in_order", whole.alias("whole"), learned.alias("learned")).select(
        "conv_id", "place", "in_order", F.length("whole").alias("chars"), F.coalesce(role, unescape(F.regexp_extract("whole", parts, 2), template)).alias("role"),
        unescape(F.regexp_extract("whole", parts, 3), template).alias("text"), unescape(F.col("learned"), template).alias("learned"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chat, whose turns arrive one after the other; only digests and counts are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    chat, turns, learned, rows, kinds = None, None, None, [], []

    def finish() -> None:
        if chat:
            rows.append([*chat[:2], turns.hexdigest(), chat[2], learned.hexdigest(), *chat[3:]])

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    for batch in batches:
        rows = []
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        columns = (batch[c].to_pylist() for c in ("conv_id", "place", "turn", "learned", "chars", "in_order"))
        for conv_id, place, turn, text, chars, in_order in zip(*columns):
            if place == 1:
                finish()
                chat, turns, learned = [conv_id, 0, 0, 0, True], hashlib.sha256(), hashlib.sha256()
            turns.update(turn.encode())
            learned.update(text.encode())
            chat = [conv_id, chat[1] + 1, chat[2] + len(text), chat[3] + chars, chat[4] and in_order]
        yield finished()
    rows = []
    finish()
    if rows:
        yield finished()


def chat_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What each chat's training text says when it is read back: counts and digests of its turns and of the learned text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed for every turn),
    ``loss_chars``, ``loss_sha256`` (of the learned text), ``formatted_chars`` and ``in_order`` (all turns are).  A digest
    needs the rows of its chat in order, so they pass one after the other through one task, which holds none of them.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    turn = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    return read_turns(formatted, template).select("conv_id", "place", turn.alias("turn"), "learned", "chars", "in_order") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place") \
        .mapInArrow(_digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long, in_order boolean")
