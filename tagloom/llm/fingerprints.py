"""Near copies of texts by SimHash, compared through tables of distances to reference fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm import linking, scan
from tagloom.session import cut_lineage

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
REFERENCES = 16
SEED = 42
#: A copy of a row costs about as much as comparing it with so many others.
COPY_WORK = 500

#: Fixed fingerprints to measure distances from; about half of the bits differ between any two.
_references = scan.mix(np.arange(1, REFERENCES + 1, dtype=np.uint64))


def _fingerprint(text: bytes, words_each: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[words_each - 1:] if len(words) > words_each else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of each whole text as a long.

    Letters A-Z are lowered, and every run of ``words_each`` words votes with
    the bits of its hash; a bit is set if more than half of the runs set it.  A
    text with fewer words has one run, a null text or one without words none:
    its fingerprint is zero.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        return pa.array([_fingerprint(t.as_py() or b"", words_each) for t in texts], pa.int64())

    return simhash(text)


def reference_distances(prints: Column) -> Column:
    """How many bits each fingerprint differs in from every reference, one byte for each."""
    @F.arrow_udf("binary")
    def distances(found: pa.Array) -> pa.Array:
        table = np.bitwise_count(found.to_numpy().view(np.uint64)[:, None] ^ _references).astype(np.int8)
        return pa.array([row.tobytes() for row in table], pa.binary())

    return distances(prints)


def block_masks(n: int, max_distance: int) -> list[int]:
    """Bit masks such that any two of ``n`` fingerprints this close agree under one of them at least.

    The bits are cut into blocks, of which ``max_distance`` differing bits touch as many at most, and a mask is
    all other blocks.  More blocks make longer masks, under which fewer strangers agree, but more copies of
    every row; the number of blocks keeps the sum of both low, and grows with the table.
    """
    def cut(blocks: int) -> list[int]:
        edges = [BITS * k // blocks for k in range(blocks + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        return [sum(kept) for kept in combinations(parts, blocks - max_distance)]

    def work(masks: list[int]) -> float:
        return sum(COPY_WORK + n / 2 ** mask.bit_count() for mask in masks)

    return min((cut(max_distance + extra) for extra in range(1, 5)), key=work)


def _close_pairs(max_distance: int):
    """Compare two blocks of fingerprints and return links as stars."""
    def compare(a: pd.DataFrame, b: pd.DataFrame | None) -> pd.DataFrame:
        rows = a if b is None else pd.concat([a, b])
        prints = rows["print"].to_numpy().view(np.uint64)
        table = np.frombuffer(b"".join(rows["distances"]), np.int8).reshape(-1, REFERENCES).T
        right_from = 0 if b is None else len(a)
        left, right = [], []
        for at in range(0, len(a), 512):
            to = min(at + 512, len(a))
            # Distances to one reference differ at most by the distance between the two fingerprints.
            near = np.ones((to - at, len(rows) - right_from), bool)
            for distances in table:
                near &= np.abs(distances[at:to, None] - distances[None, right_from:]) <= max_distance
            i, j = np.nonzero(near)
            i, j = i + at, j + right_from
            i, j = i[i < j], j[i < j]
            close = np.bitwise_count(prints[i] ^ prints[j]) <= max_distance
            left.append(i[close])
            right.append(j[close])
        root = linking.gather(len(rows), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(root != np.arange(len(rows)))
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return compare


def near_copies(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group fingerprints that differ in at most ``max_distance`` bits, directly or through others.

    ``prints`` has the columns ``id`` and ``print`` and should be a stored
    table.  Returns (``print``, ``component_id``), one row for each distinct
    fingerprint, with the smallest id of its group.

    Only fingerprints that agree under one of the :func:`block_masks` are compared, which are all that
    are close, and most of these comparisons end at the stored distances to the references.  Rows with a
    null id link with nothing and their fingerprint may be missing here.
    """
    distinct = cut_lineage(prints.where(F.col("id").isNotNull()).groupBy("print").agg(F.min("id").alias("id"))
                           .withColumn("distances", reference_distances(F.col("print"))), "fingerprints")
    masks = np.array(block_masks(distinct.count(), max_distance), np.uint64).view(np.int64).tolist()
    bands = F.array(*[F.struct(F.lit(k).alias("band"), F.col("print").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                      for k, mask in enumerate(masks)])
    banded = cut_lineage(distinct.select("id", "print", "distances", F.explode(bands).alias("b"))
                         .select("id", "print", "distances", "b.*"), "bands")
    links = linking.compare_in_groups(banded, ["band", "bits"], F.col("id"), _close_pairs(max_distance),
                                      "a long, b long")
    groups = linking.components(links)
    return distinct.join(groups, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id as ``id``, its ``print`` and the ``component_id`` of its near copies.

    Rows with a null id keep a null component.  Repeated ids keep all of their rows.
    """
    prints = cut_lineage(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text)).alias("print")), "prints")
    groups = cut_lineage(near_copies(prints), "groups")
    return prints.join(groups, "print", "left") \
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.col("component_id")))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with its columns as they were.

    Of rows that repeat an id, the first by all columns stays.  Rows with a
    null id can't be told apart and all stay.
    """
    groups = fingerprint_groups(docs, id_column, text).where("id IS NOT NULL")
    marked = cut_lineage(groups.groupBy(F.col("id").alias("_id")).agg(
        F.min("component_id").alias("_first"), F.count("*").alias("_rows")).where("_first != _id OR _rows > 1"), "copies")
    own = docs[id_column]
    single = docs.join(marked, own == marked["_id"], "left_anti")
    order = Window.partitionBy(id_column).orderBy(*[c for c in docs.columns if c != id_column])
    repeated = docs.join(marked.where("_first = _id"), own == marked["_id"], "left_semi") \
        .withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
    return single.unionByName(repeated)
