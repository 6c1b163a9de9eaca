"""Words, lines and their hashes for a whole Arrow text column at once, with numpy.

A word is a run of anything but space, tab, line feed, vertical tab, form feed
and carriage return.  These are single bytes in UTF-8, so texts are scanned as
bytes.  Hashes have 64 bits, taken from one rolling sum over the bytes: two
different spans of one text share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
LINE_FEED = 10

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any changed bit changes about half of the result's bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of them."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def slices(texts: pa.Array, most: int = SLICE_TEXTS, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes and bounds, in slices of bounded size (one very long text is a slice of its own).

    ``bounds`` has one entry more than the slice has texts; nulls read as empty.
    """
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(ends, ends[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + most, len(column))
        yield data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def spans(text: np.ndarray, bounds: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run without a ``gap`` byte; runs end where their text ends."""
    inside = ~gap
    first, last = inside.copy(), inside.copy()
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = inside[heads]
    tails = heads[heads > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    per_text = np.diff(np.searchsorted(starts, bounds))
    return starts, np.flatnonzero(last) + 1, np.repeat(np.arange(len(per_text)), per_text)


def hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    powers, inverse = _power_tables(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[text] * powers[:len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = np.zeros(len(keys), bool)
    if len(twice):
        low = np.zeros(1 << 16, bool)
        low[twice & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(low[keys & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(twice, keys[maybe]), len(twice) - 1)
        found[maybe] = twice[place] == keys[maybe]
    return found


def characters_before(text: np.ndarray) -> np.ndarray:
    """For every byte position, how many code points start before it."""
    counts = np.zeros(len(text) + 1, np.int64)
    np.cumsum((text & 0xC0) != 0x80, out=counts[1:])
    return counts
