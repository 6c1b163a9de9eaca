"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are read as fixed-point integers, and so is everything learned from them, so that
codes and errors are exact and the same however the rows lie.  The nearest entry is
found by equal-average search: entries are sorted by the sum of their components, and the
search goes outward from the part's own sum.  By Cauchy-Schwarz an entry is at least as far
(squared) as the squared gap between the sums over the number of components, which ends the search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.whitening import blocks, fixed_point, one_length, usable
from tagloom.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Parts with similar sums that search together, and entries that they compare at a time.
SEARCH_ROWS, SEARCH_ENTRIES = 512, 32
#: Copies of each label's total, so that the rows of one label are spread over tasks.
LABEL_SPREAD = 64


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each part's nearest entry, the lowest of equally near ones, and its squared distance.

    Both arguments hold integers, one vector a row.  Numbers too large for exact
    doubles are computed as Python's integers.
    """
    size, entries = parts.shape[1], len(book)
    peak = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    number = np.float64 if 4 * size * peak * peak * entries < 2 ** 53 else object
    parts, book = parts.astype(number), book.astype(number)
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    book = book[by_sum]
    sums, lengths = book.sum(axis=1), (book * book).sum(axis=1)
    own = parts.sum(axis=1)
    ordered = np.argsort(own, kind="stable")
    found = np.zeros(len(parts), number)
    for at in range(0, len(parts), SEARCH_ROWS):
        rows = ordered[at:at + SEARCH_ROWS]
        x, mine = parts[rows], own[rows]
        length = (x * x).sum(axis=1)
        # Distance and entry number in one integer, so that the smallest also settles ties.
        best = None
        low = high = int(np.searchsorted(sums, mine[len(mine) // 2]))
        while True:
            sides = []
            for edge, side in ((low - 1, slice(max(0, low - SEARCH_ENTRIES), low)), (high, slice(high, high + SEARCH_ENTRIES))):
                if 0 <= edge < entries:
                    gap = np.maximum((mine - sums[edge]) * (1 if edge < low else -1), 0)
                    if best is None or (gap * gap <= best // entries * size).any():
                        sides.append(side)
            if not sides:
                break
            for side in sides:
                distance = length[:, None] + lengths[side] - 2 * (x @ book[side].T)
                nearest = (distance * entries + by_sum[side]).min(axis=1)
                best = nearest if best is None else np.minimum(best, nearest)
                low, high = min(low, side.start), max(high, min(side.stop, entries))
        found[rows] = best
    return (found % entries).astype(np.int64), found // entries


def _moved(points: DataFrame, books: np.ndarray, length: int) -> np.ndarray:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, size = books.shape

    def partial(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, x in blocks(batches, "x", length):
            for p in range(parts):
                mine = x[:, p * size:(p + 1) * size]
                code, _ = nearest_entries(mine, books[p])
                np.add.at(sums[p], code, mine)
                counts[p] += np.bincount(code, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *map(pa.array, sums[part, entry].T.copy())],
            ["part", "entry", "n", *(f"s{k}" for k in range(size))])

    schema = "part long, entry long, n long, " + ", ".join(f"s{k} long" for k in range(size))
    exact = [F.sum(F.col(c).cast("decimal(20,0)")) for c in ("n", *(f"s{k}" for k in range(size)))]
    moved = books.copy()
    for part, entry, n, *sums in points.select("x").mapInArrow(partial, schema).groupBy("part", "entry").agg(*exact).collect():
        moved[part, entry] = [int(s) // int(n) for s in sums]
    return moved


def learn_codebooks(points: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """A codebook for each of the equal consecutive parts of ``x``, as an array (part, entry, component).

    They start with the vectors of the smallest ids, and every round moves each entry
    to the mean of the parts that are nearest to it; an entry without any stays.
    """
    length = one_length(points, "x")
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = [r["x"] for r in points.orderBy("id", "x").limit(entries).select("x").collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _moved(points, books, length)
    return books


def compress(vectors: DataFrame, id_column: str, vector: str, label: str) -> tuple[DataFrame, np.ndarray]:
    """Every vector's codes under codebooks learned from all vectors, and these codebooks.

    Components are read as ``floor(1024 * x)``.  Vectors that are null or empty, or hold null
    or non-finite components (or such as don't fit into 52 bits), are left out.  Returns rows of
    ``id``, ``label``, ``codes`` (one number for each part), ``error`` (squared
    distance between the vector and its entries) and ``label_error`` (the sum over all rows
    of that label, null being one too).  Repeated rows count as often as they occur, an
    empty table gives no rows, and vectors of different length are an error.
    """
    points = cut_lineage(vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(vector).alias("x"))
                         .where(usable(F.col("x"))).withColumn("x", fixed_point(F.col("x"))), "points")
    books = learn_codebooks(points)
    parts, _, size = books.shape

    def encode(batches):
        for batch, x in blocks(batches, "x", parts * size):
            found = [nearest_entries(x[:, p * size:(p + 1) * size], books[p]) for p in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.int32)
            bounds = np.arange(len(codes) + 1, dtype=np.int32) * parts
            error = sum(distance for _, distance in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.ListArray.from_arrays(bounds, codes.ravel()),
                                              pa.array(error)], ["id", "label", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    coded = cut_lineage(points.mapInArrow(
        encode, f"id {kinds['id']}, label {kinds['label']}, codes array<int>, error long"), "codes")
    spread = F.explode(F.sequence(F.lit(0), F.lit(LABEL_SPREAD - 1))).alias("_copy")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).select("*", spread)
    rows = coded.withColumn("_copy", F.pmod(F.xxhash64("id", "error"), F.lit(LABEL_SPREAD)).cast("int"))
    joined = rows.join(totals, (rows["_copy"] == totals["_copy"]) & rows["label"].eqNullSafe(totals["_label"]))
    return joined.select("id", "label", "codes", "error", "label_error"), books


def codebook_text(books: np.ndarray) -> str:
    """All components of all entries, by part, entry and position, with commas between."""
    return ",".join(map(str, books.ravel().tolist()))
