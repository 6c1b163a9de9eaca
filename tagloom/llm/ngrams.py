"""A language model of word pairs, kept as compact tries that tasks map into memory.

Words are known by 64-bit hashes and numbered in hash order.  All sorted
sequences (hashes, contexts, pointers, successors) are Elias-Fano coded: the low
bits of each value are packed, the high bits counted in unary.  A context's
successors lie between two pointers.  They continue from the last value of the
context before, so that a whole trie is one rising sequence, and a word is found
by a successor search relative to its context.  Probabilities are kept in one
byte each.  They mix the pair's frequency with the word's own, by the chance that a
context of this frequency is followed by something new: the share of its
pairs that occurred once.

Both levels are split into parts of bounded size by hash, so a frequent word's
successors spread over all parts, and parts grow in number with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import files, scan
from tagloom.session import cut_lineage, discard, fresh_dir

PART_WORDS = 4_000_000
PART_PAIRS = 4_000_000
LEAST_NEW = 0.01
MOST_NEW = 0.999
STEP = 12.75 / 255

#: Larger slices hold fewer distinct words and pairs in all.
SLICE_BYTES = 4 << 20

_END = np.uint64(0x5D5E0B6B7F4A7C15)
_ONE = np.uint64(1)
_HINT = 64


def _select(words: np.ndarray, hints: np.ndarray, rank: np.ndarray, ones: bool) -> np.ndarray:
    """Positions of the set (or unset) bits with the given ranks."""
    at = hints[rank // _HINT]
    word, skip = at >> 6, at & 63
    flip = np.uint64(0) if ones else ~np.uint64(0)
    left = (rank % _HINT).astype(np.int64)
    bits = (words[word] ^ flip) >> skip.astype(np.uint64) << skip.astype(np.uint64)
    count = np.bitwise_count(bits).astype(np.int64)
    ahead = np.flatnonzero(count <= left)
    while len(ahead):
        left[ahead] -= count[ahead]
        word[ahead] += 1
        bits[ahead] = words[word[ahead]] ^ flip
        count[ahead] = np.bitwise_count(bits[ahead])
        ahead = ahead[count[ahead] <= left[ahead]]
    place = np.zeros(len(rank), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
        right = low <= left
        left -= np.where(right, low, 0)
        place += np.where(right, half, 0)
        bits = np.where(right, bits >> np.uint64(half), bits)
    return (word << 6) + place


class Rising:
    """A rising sequence of integers, Elias-Fano coded."""

    def __init__(self, high: np.ndarray, low: np.ndarray, ones: np.ndarray, zeros: np.ndarray, shape: np.ndarray) -> None:
        self.high, self.low, self.ones, self.zeros = high, low, ones, zeros
        self.length, self.width, self.buckets = (int(x) for x in shape)

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        values = values.astype(np.uint64)
        n, last = len(values), int(values[-1]) if len(values) else 0
        width = min(max(0, (last // max(n, 1)).bit_length() - 1), 56)
        buckets = (last >> width) + 2
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        marks = np.zeros((n + buckets + 63) // 64 * 64 + 64, np.uint8)
        marks[places] = 1
        packed = []
        for at in range(0, n, 65_536):
            part = np.zeros(-(-len(values[at:at + 65_536]) // 64) * 64, "<u8")
            part[:len(values[at:at + 65_536])] = values[at:at + 65_536]
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width]
            packed.append(np.packbits(bits.ravel(), bitorder="little").view("<u8"))
        return {"high": np.packbits(marks, bitorder="little").view("<u8"), "low": np.concatenate([*packed, np.zeros(2, "<u8")]),
                "ones": np.flatnonzero(marks)[::_HINT], "zeros": np.flatnonzero(marks == 0)[::_HINT],
                "shape": np.array([n, width, buckets])}

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.uint64)
        bit = at * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        above = self.low[word + 1] << _ONE << (np.uint64(63) - shift)
        return (self.low[word] >> shift | above) & np.uint64((1 << self.width) - 1)

    def at(self, index: np.ndarray) -> np.ndarray:
        high = _select(self.high, self.ones, index, True) - index
        return high.astype(np.uint64) << np.uint64(self.width) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1 where the sequence doesn't hold it."""
        bucket = (values >> np.uint64(self.width)).astype(np.int64)
        found = np.full(len(values), -1)
        inside = np.flatnonzero((bucket >= 0) & (bucket < self.buckets - 1))
        bucket = bucket[inside]
        ends = _select(self.high, self.zeros, bucket, False) - bucket
        starts = np.zeros(len(bucket), np.int64)
        later = bucket > 0
        starts[later] = _select(self.high, self.zeros, bucket[later] - 1, False) - bucket[later] + 1
        want = values[inside] & np.uint64((1 << self.width) - 1)
        while len(inside):
            # Halve each bucket's range until the first value that isn't smaller is left.
            open_ = starts < ends
            inside, starts, ends, want = inside[open_], starts[open_], ends[open_], want[open_]
            middle = (starts + ends) >> 1
            low = self._low(middle)
            same = low == want
            found[inside[same]] = middle[same]
            starts = np.where(low < want, middle + 1, starts)
            ends = np.where(low < want, ends, np.where(same, starts, middle))
        return found


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> np.ndarray:
    return files.map_array(folder, name)


def _rising(folder: str, name: str) -> Rising:
    return Rising(*(_mapped(folder, f"{name}-{x}") for x in ("high", "low", "ones", "zeros", "shape")))


def _save_rising(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    return {f"{name}-{k}": v for k, v in Rising.encode(values).items()}


def _tokens(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and the text that each belongs to."""
    text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
    starts, ends, row = scan.spans(text, bounds, scan.GAP[text])
    n = len(bounds) - 1
    counts = np.bincount(row, minlength=n) + 1
    tokens = np.full(len(row) + n, _END, np.uint64)
    rows = np.repeat(np.arange(n), counts)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(counts) - 1] = False
    tokens[inner] = scan.hashes(text, starts, ends)
    return tokens, rows


class WordPairModel:
    """Where a trained model lies, and its totals."""

    def __init__(self, folder: str, word_bits: int, offsets: list[int], tokens: int, pair_parts: int) -> None:
        self.folder, self.word_bits, self.offsets, self.tokens, self.pair_parts = \
            folder, word_bits, np.array(offsets), tokens, pair_parts
        self.words = int(offsets[-1])
        self.new = np.ones(65)

    def chance_of_new(self, count: np.ndarray) -> np.ndarray:
        """How likely a context seen so often is followed by a word that it wasn't followed by yet."""
        return self.new[_magnitude(count)]

    def _by_part(self, parts: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(parts, kind="stable")
        edges = np.searchsorted(parts[order], np.arange(n + 1))
        return ((k, order[a:b]) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)

    def numbers(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and count of each token, -1 and 0 for those that training didn't see."""
        number, count = np.full(len(tokens), -1), np.zeros(len(tokens), np.int64)
        parts = (tokens >> _ONE >> np.uint64(63 - self.word_bits)).astype(np.int64)
        for part, own in self._by_part(parts, 1 << self.word_bits):
            if self.offsets[part] == self.offsets[part + 1]:
                continue
            folder = f"{self.folder}/words-{part}"
            found = _rising(folder, "hashes").find(_within(tokens[own], self.word_bits))
            known = found >= 0
            number[own[known]] = found[known] + self.offsets[part]
            count[own[known]] = _mapped(folder, "counts")[found[known]]
        return number, count

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        return (count + 1) / (self.tokens + self.words + 1)

    def pair_part(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        mixed = scan.mix(context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64))
        return (mixed % np.uint64(self.pair_parts)).astype(np.int64)

    def score(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, and the logarithms of each text's probability without and with contexts."""
        tokens, rows = _tokens(text, bounds)
        distinct, place = np.unique(tokens, return_inverse=True)
        number, count = self.numbers(distinct)
        single = np.log10(self.word_probability(count))
        before = np.empty(len(tokens), np.int64)
        before[1:] = place[:-1]
        before[np.flatnonzero(np.diff(rows, prepend=-1))] = np.searchsorted(distinct, _END)
        # A pair that training didn't see falls back to the word alone, by what its context leaves.
        rest = np.log10(self.chance_of_new(count))
        logs = rest[before] + single[place]
        context, word = number[before], number[place]
        known = np.flatnonzero((context >= 0) & (word >= 0))
        for part, own in self._by_part(self.pair_part(context[known], word[known]), self.pair_parts):
            own = known[own]
            folder = f"{self.folder}/pairs-{part}"
            contexts = _rising(folder, "contexts")
            if not contexts.length:
                continue
            at = contexts.find(context[own].astype(np.uint64))
            own, at = own[at >= 0], at[at >= 0]
            pointers, successors = _rising(folder, "pointers"), _rising(folder, "successors")
            start = pointers.at(at).astype(np.int64)
            base = np.zeros(len(at), np.uint64)
            base[start > 0] = successors.at(start[start > 0] - 1)
            found = successors.find(base + word[own].astype(np.uint64) + _ONE)
            seen = (found >= start) & (found < pointers.at(at + 1).astype(np.int64))
            logs[own[seen]] = -STEP * _mapped(folder, "levels")[found[seen]]
        n = len(bounds) - 1
        total = lambda x: np.bincount(rows, x, minlength=n)
        return np.bincount(rows, minlength=n), total(count[place] > 0).astype(np.int64), total(single[place]), total(logs)


def _magnitude(count: np.ndarray) -> np.ndarray:
    """The number of binary digits of each count."""
    return np.frexp(count)[1]


def _within(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes << np.uint64(bits) >> np.uint64(bits)


def _count_words(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in scan.slices(batch["text"], size=SLICE_BYTES):
                words, counts = np.unique(_tokens(*part)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "count": counts})

    return texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of 64-bit values, those of equal weight together."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def train(texts: DataFrame) -> WordPairModel:
    """Count words and word pairs of all rows of ``texts`` (column ``text``) and store their tries.

    Null texts count like empty ones: they hold an end only.  The files lie in
    the shared folder; :func:`release` deletes them.
    """
    spark, folder = texts.sparkSession, fresh_dir(texts.sparkSession, "ngrams")
    vocabulary = cut_lineage(_count_words(texts), "vocabulary")
    n_words, n_tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).head()
    bits = max(0, (n_words // PART_WORDS).bit_length())

    def store_words(rows: pd.DataFrame) -> pd.DataFrame:
        words = rows["word"].to_numpy().view(np.uint64)
        order, part = np.argsort(words), int(rows["part"].iloc[0])
        files.save_arrays(f"{folder}/words-{part}", counts=rows["count"].to_numpy()[order],
                          **_save_rising("hashes", _within(words[order], bits)))
        return pd.DataFrame({"part": [part], "n": [len(rows)]})

    part = F.shiftrightunsigned("word", 64 - bits) if bits else F.lit(0).cast("long")
    sizes = {r["part"]: r["n"] for r in vocabulary.withColumn("part", part).groupBy("part")
             .applyInPandas(store_words, "part long, n long").collect()}
    offsets = np.cumsum([0, *(sizes.get(k, 0) for k in range(1 << bits))]).tolist()
    model = WordPairModel(folder, bits, offsets, n_tokens, n_tokens // PART_PAIRS + 1)
    if n_words >= 1 << 32:
        raise ValueError("pairs of more than 2^32 different words don't fit into 64 bits")

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, bounds in scan.slices(batch["text"], size=SLICE_BYTES):
                tokens, rows = _tokens(text, bounds)
                distinct, place = np.unique(tokens, return_inverse=True)
                number = model.numbers(distinct)[0]
                before = np.roll(number[place], 1)
                before[np.flatnonzero(np.diff(rows, prepend=-1))] = number[np.searchsorted(distinct, _END)]
                pairs, counts = np.unique(before.astype(np.uint64) << np.uint64(32) | number[place].astype(np.uint64),
                                          return_counts=True)
                parts = model.pair_part(pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF))
                out = [(k, _pack(pairs[own]), _pack(counts[own])) for k, own in model._by_part(parts, model.pair_parts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.binary(), pa.binary()))], ["part", "pairs", "counts"])

    def store_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = np.concatenate([_unpack(x) for x in rows["pairs"]])
        counts = np.concatenate([_unpack(x) for x in rows["counts"]])
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        counts = np.add.reduceat(counts, first).astype(np.int64)
        context, word = pairs[first] >> np.uint64(32), (pairs[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        heads = np.flatnonzero(np.diff(context, prepend=~context[:1]))
        per_context = np.diff(np.append(heads, len(context)))
        # Each context's successors go on from the last value of the context before.
        lasts = np.cumsum(word[heads + per_context - 1] + 1)
        successors = word + 1 + np.repeat(np.concatenate([[0], lasts[:-1]]), per_context)
        files.save_arrays(
            f"{folder}/pairs-{int(rows['part'].iloc[0])}", times=counts, **_save_rising("contexts", context[heads]),
            **_save_rising("pointers", np.append(heads, len(context))), **_save_rising("successors", successors))
        magnitude = np.repeat(_magnitude(_counts_of(model, context[heads].astype(np.int64))), per_context)
        return pd.DataFrame({"part": rows["part"][:1], "once": [np.bincount(magnitude[counts == 1], minlength=65)]})

    def store_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch["part"].to_pylist()):
            at = f"{folder}/pairs-{part}"
            contexts, pointers, successors = (_rising(at, x) for x in ("contexts", "pointers", "successors"))
            starts = pointers.at(np.arange(pointers.length)).astype(np.int64)
            per_context, values = np.diff(starts), successors.at(np.arange(successors.length)).astype(np.int64)
            bases = np.concatenate([[0], values[starts[1:-1] - 1]])
            word = values - np.repeat(bases, per_context) - 1
            total = np.repeat(_counts_of(model, contexts.at(np.arange(contexts.length)).astype(np.int64)), per_context)
            new = model.chance_of_new(total)
            smooth = (1 - new) * files.map_array(at, "times") / total + new * model.word_probability(_counts_of(model, word))
            files.save_arrays(at, levels=np.clip(np.rint(-np.log10(smooth) / STEP), 0, 255).astype(np.uint8))
            yield pa.RecordBatch.from_pydict({"part": [part]})

    stored = cut_lineage(texts.mapInArrow(pair_up, "part long, pairs binary, counts binary")
                         .groupBy("part").applyInPandas(store_pairs, "part long, once array<long>"), "pair-parts")
    once, found = np.zeros(65), stored.collect()
    for row in found:
        once += row["once"]
    digits = F.length(F.bin("count"))
    for row in vocabulary.groupBy(digits.alias("digits")).agg(F.sum("count").alias("sum")).collect():
        model.new[row["digits"]] = np.clip(once[row["digits"]] / row["sum"], LEAST_NEW, MOST_NEW)
    stored.select("part").repartition(max(1, len(found))).mapInArrow(store_levels, "part long").count()
    for part in set(range(model.pair_parts)) - {row["part"] for row in found}:
        files.save_arrays(f"{folder}/pairs-{part}", **_save_rising("contexts", np.zeros(0, np.uint64)))
    return model


def _counts_of(model: WordPairModel, numbers: np.ndarray) -> np.ndarray:
    """Training counts by word number."""
    parts = np.searchsorted(model.offsets, numbers, "right") - 1
    counts = np.zeros(len(numbers), np.int64)
    for part, own in model._by_part(parts, len(model.offsets) - 1):
        counts[own] = _mapped(f"{model.folder}/words-{part}", "counts")[numbers[own] - model.offsets[part]]
    return counts


def text_scores(text: Column, model: WordPairModel) -> Column:
    """A struct for each whole text: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    The scores are base-10 logarithms of the text's probability by word
    frequencies alone and by the model.  Null texts score like empty ones.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(*part) for part in scan.slices(texts, size=SLICE_BYTES)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, t) for t in ("i8", "i8", "f8", "f8")]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return score(text)


def release(texts: DataFrame, model: WordPairModel) -> None:
    """Delete the model's files once every score has been computed."""
    discard(texts.sparkSession, model.folder)
