"""Quality rules by repetition: how much of a text lies in word sequences and lines that it repeats.

Rolling hashes of several sequence lengths find the repeated windows; every
character counts once, however many windows cover it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import scan

SYMBOLS = "#*$%&|<>"
BASE_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Largest share of a text's word characters that repeated sequences of so many words may cover.
MAX_SEQUENCE_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_TYPE = ", ".join([f"{c} long" for c in _COUNTS] + ["line_share double", "sequence_shares array<double>"])
_symbol = np.zeros(256, bool)
_symbol[list(SYMBOLS.encode())] = True


def _covered(windows: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """True for words inside at least one of the windows that start at the given words."""
    steps = np.bincount(windows, minlength=n_words + 1) - np.bincount(windows + length, minlength=n_words + 1)
    return np.cumsum(steps[:n_words]) > 0


def _measure(text: np.ndarray, bounds: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    n = len(bounds) - 1
    starts, ends, row = scan.spans(text, bounds, scan.GAP[text])
    before = scan.characters_before(text)
    chars = before[ends] - before[starts]
    per_text = lambda rows, weights=None: np.bincount(rows, weights, minlength=n)
    word_chars = per_text(row, chars)
    symbols = np.searchsorted(np.flatnonzero(_symbol[text]), bounds)

    # Lines that hold a word; those equal to an earlier one of their text repeat it.
    line_starts, line_ends, line_row = scan.spans(text, bounds, text == scan.LINE_FEED)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_row = line_starts[worded], line_ends[worded], line_row[worded]
    text_key = scan.mix(np.arange(1, n + 1, dtype=np.uint64))
    _, first = np.unique(scan.hashes(text, line_starts, line_ends) ^ text_key[line_row], return_index=True)
    again = np.ones(len(line_row), bool)
    again[first] = False
    line_chars = before[line_ends] - before[line_starts]
    line_share = per_text(line_row[again], line_chars[again]) / np.maximum(per_text(line_row, line_chars), 1)

    words = scan.hashes(text, starts, ends)
    window, repeats, shares = words, np.zeros(n), []
    for length in range(2, max(*lengths, BASE_WINDOW) + 1):
        window = window[:-1] * np.uint64(0x9FB21C651E98DF25) + words[length - 1:]
        if length != BASE_WINDOW and length not in lengths:
            continue
        whole = np.flatnonzero(row[:len(window)] == row[length - 1:])
        keys = scan.mix(window[whole]) ^ text_key[row[whole]]
        twice = scan.repeated(keys)
        if length == BASE_WINDOW:
            repeats = per_text(row[_covered(whole[twice], length, len(words))])
        if length in lengths:
            _, first = np.unique(keys[twice], return_index=True)
            covered = _covered(np.delete(whole[twice], first), length, len(words))
            shares.append(per_text(row[covered], chars[covered]) / np.maximum(word_chars, 1))
    counts = (per_text(row), word_chars, np.diff(symbols), per_text(line_row[again]), repeats)
    return *(c.astype(np.int64) for c in counts), line_share, np.stack(shares, axis=1)


def repetition(text: Column, lengths: tuple[int, ...] = tuple(MAX_SEQUENCE_SHARE)) -> Column:
    """Measure each whole text: word and symbol counts, repeated lines and repeated word sequences.

    Returns a struct: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in three-word windows found twice or
    more), ``line_share`` (characters in repeated lines) and
    ``sequence_shares`` (by length, the share of word characters inside
    sequences that stood in the text before).  Null and empty texts measure zero everywhere.
    """
    @F.arrow_udf(_TYPE)
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure(*s, lengths) for s in scan.slices(texts)]
        if not parts:
            parts = [(*[np.zeros(0, np.int64)] * len(_COUNTS), np.zeros(0), np.zeros((0, len(lengths))))]
        *plain, shares = (np.concatenate(c) for c in zip(*parts))
        listed = pa.ListArray.from_arrays(np.arange(len(shares) + 1, dtype=np.int32) * len(lengths), shares.ravel())
        return pa.StructArray.from_arrays([*map(pa.array, plain), listed],
                                          [*_COUNTS, "line_share", "sequence_shares"])

    return measure(text)


def base_failed(measured: Column) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    return (measured["n_words"] < MIN_WORDS) | \
        (100 * measured["n_repeat_words"] > MAX_REPEAT_PERCENT * measured["n_words"])


def accepted(measured: Column, limits: dict[int, float] | None = None, line_limit: float = MAX_LINE_SHARE) -> Column:
    """Whether a text passes the base rules and stays within every coverage limit."""
    limits = limits or MAX_SEQUENCE_SHARE
    rule = ~base_failed(measured) & (measured["line_share"] <= line_limit)
    for k, share in enumerate(limits.values()):
        rule &= measured["sequence_shares"][k] <= share
    return rule


def keep_unrepetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules, with their columns as they were."""
    return docs.where(accepted(repetition(F.col(text))))
