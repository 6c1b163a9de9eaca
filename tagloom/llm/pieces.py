"""SentencePiece ids through a table of distinct marked words.

SentencePiece turns spaces into a marker that starts a word.  When no piece of
a model continues past a marker, its merges never cross from one marked word
into the next: a text's ids are those of its marked words, one after the other.
Each distinct word is then segmented once and its ids are put back at every
position that it has.  The table is kept per task, emptied when it is full and
gone when the task ends, so texts need no shuffle and memory stays bounded.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
TABLE_WORDS = 400_000
#: Longer words, such as whole sentences of scripts without spaces, aren't kept, so the table has a size in bytes.
LONGEST_KEPT = 32
TEXTS_AT_ONCE = 256

#: Spaces and what follows them up to the next space.
_SPACED = re.compile(" +[^ ]*")


def _words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker, which the model adds by itself."""
    text = text.replace(MARK, " ")
    words = text.split(" ")
    return words if "" not in words else [w[1:] for w in _SPACED.findall(" " + text)]


@lru_cache(maxsize=2)
def _model(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


class WordTable:
    """Encodes texts with one model, segmenting each distinct marked word once.

    The table maps a marked word to its ids, packed as 32-bit integers.
    """

    def __init__(self, model: bytes) -> None:
        self.model = _model(model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces of this model cross word markers: its words can't be segmented apart")
        if self.model.normalize(" é e\u0301  ") != f"{MARK}{MARK}é{MARK}e\u0301{MARK}{MARK}":
            raise ValueError("this model rewrites texts or drops spaces: its words can't be segmented apart")
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The packed ids of each text; null texts have none."""
        words = [_words(t) if t else [] for t in texts]
        new = list(set().union(*words).difference(self.ids))
        if len(self.ids) + len(new) > TABLE_WORDS:
            self.ids.clear()
            new = list(set().union(*words))
        segmented = self.model.encode(new, num_threads=1)
        self.ids.update((w, array("i", ids).tobytes()) for w, ids in zip(new, segmented))
        if "" in self.ids:  # a marker alone, which the model leaves out for an empty text
            self.ids[""] = array("i", [self.model.piece_to_id(MARK)]).tobytes()
        for w in words:
            yield b"".join(map(self.ids.__getitem__, w))
        for w in new:
            if len(w) > LONGEST_KEPT:
                del self.ids[w]


def encode_pieces(text: Column, model: bytes, end: bool = True) -> Column:
    """The ids of each whole text as the library's own ``encode`` gives them, as an array.

    ``model`` is the content of a model file.  ``end`` appends the model's end
    id.  Null texts encode like empty ones: no ids but the end id.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers outlive their tasks; the table must not.
        table = WordTable(model)
        tail = array("i", [table.model.eos_id()] if end else []).tobytes()
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                rows = [ids + tail for ids in table.encode(texts[at:at + TEXTS_AT_ONCE].to_pylist())]
                offsets = np.cumsum([0, *map(len, rows)]) // 4
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.frombuffer(b"".join(rows), np.int32))

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each id array, as the library's ``decode`` gives it; null stays null."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        model_ = _model(model)
        return pa.array([None if r.values is None else model_.decode(r.values.to_numpy(zero_copy_only=False).tolist())
                         for r in rows], pa.string())

    return decode(ids)
