"""Near copies of vectors through an index of pivot permutations.

A vector is described by its nearest reference vectors (pivots), in order of
nearness.  Close vectors see much the same pivots, so partners are found in the
inverted lists of a vector's pivots: the cosine of every pair in a list is
computed.  Pivots lie well apart, so a dense group has one of its own at most and
its members meet in that pivot's list, however many they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import linking
from tagloom.session import cut_lineage

MIN_COSINE = 0.93
NEAREST = 8
FEWEST_PIVOTS, MOST_PIVOTS = 32, 1024
#: In groups whose members are more alike than this, several pivots would part near copies.
MOST_ALIKE = 0.5
CANDIDATES = 4
BLOCK_ROWS = 5_000


def _choose_pivots(vectors: DataFrame) -> np.ndarray:
    """At most about the square root of the number of vectors, within bounds, by smallest hash.

    Candidates whose cosine with a chosen pivot reaches ``MOST_ALIKE`` are passed over.
    """
    n = int(np.clip(2 ** np.ceil(np.log2(max(vectors.count(), 1)) / 2), FEWEST_PIVOTS, MOST_PIVOTS))
    found = vectors.orderBy("hash_a", "hash_b").limit(CANDIDATES * n).select("vector").toArrow()["vector"]
    rows = [v.values.to_numpy(zero_copy_only=False) for v in found]
    x = np.zeros((len(rows), max(map(len, rows), default=1)))
    for k, row in enumerate(rows):
        x[k, :len(row)] = row
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    chosen, alike = [], np.zeros(len(x), bool)
    while len(chosen) < n and not alike.all():
        chosen.append(int(alike.argmin()))
        alike |= x @ x[chosen[-1]] >= MOST_ALIKE
        alike[chosen[-1]] = True
    return x[chosen]


def nearest_pivots(vector: Column, pivots: np.ndarray, min_cosine: float, nearest: int = NEAREST) -> Column:
    """The numbers of the nearest pivots of each vector, the nearest first.

    A partner's nearest pivot is farther than the vector's own by twice the
    angle of ``min_cosine`` at most; the first number stands in for pivots beyond that.
    """
    reach = 2 * np.arccos(np.clip(min_cosine, -1, 1)) + 1e-6

    @F.arrow_udf("array<int>")
    def permutation(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        values, found = vectors.flatten().to_numpy(), np.zeros((len(vectors), min(nearest, len(pivots))), np.int32)
        starts = np.cumsum(lengths) - lengths
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            shared = min(size, pivots.shape[1])
            for at in range(0, len(rows), 2048):
                part = rows[at:at + 2048]
                x = values[starts[part][:, None] + np.arange(size)].astype(np.float64)
                cosines = x[:, :shared] @ pivots[:, :shared].T / np.linalg.norm(x, axis=1, keepdims=True)
                order = np.argsort(-cosines, axis=1, kind="stable")[:, :found.shape[1]]
                angles = np.arccos(np.clip(np.take_along_axis(cosines, order, axis=1), -1, 1))
                found[part] = np.where(angles <= angles[:, :1] + reach, order, order[:, :1])
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return permutation(vector)


def _close_pairs(min_cosine: float):
    """Compare two blocks of one pivot's list; a pair belongs to the list of the first pivot that it shares."""
    def compare(a: pd.DataFrame, b: pd.DataFrame | None) -> pd.DataFrame:
        rows = a if b is None else pd.concat([a, b])
        nearest, pivot = np.stack(rows["nearest"].to_numpy()), int(rows["pivot"].iloc[0])
        # One column for every earlier pivot, and a last one for this and all later ones.
        earlier, column = np.unique(np.minimum(nearest, pivot), return_inverse=True)
        seen = np.zeros((len(rows), len(earlier)), np.float32)
        np.put_along_axis(seen, column.reshape(nearest.shape), 1, axis=1)
        seen = seen[:, :-1]
        x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        times, links, root = rows["times"].to_numpy().astype(np.float64), np.zeros(len(rows)), np.arange(len(rows))
        right_from = 0 if b is None else len(a)
        for at in range(0, len(a), 256):
            mine = slice(at, min(at + 256, len(a)))
            close = x[mine] @ x[right_from:].T >= min_cosine
            if b is None:
                close = np.triu(close, at + 1)
            some = np.flatnonzero(close.any(axis=0))
            close = close[:, some] & (seen[mine] @ seen[right_from + some].T == 0)
            some, close = some[close.any(axis=0)] + right_from, close[:, close.any(axis=0)]
            if not len(some):
                continue
            links[mine] += close @ times[some]
            links[some] += times[mine] @ close
            # Once each vector is joined to its first partner, few pairs are left that join anything.
            root = linking.gather(len(rows), root[at + close.argmax(axis=0)], root[some])[root]
            i, j = np.nonzero(close & (root[mine][:, None] != root[some]))
            root = linking.gather(len(rows), root[i + at], root[some[j]])[root]
        linked = np.flatnonzero(links)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "to": ids[root[linked]], "links": links[linked].astype(np.int64)})

    return compare


def near_vectors(vectors: DataFrame, id_column: str, vector: str, label: str,
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``min_cosine``.

    Returns one row per vector: ``id``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (the smallest id that links reach).  Vectors
    with a null label or id, and those that are null, empty, zero or hold null
    or non-finite components, link with nothing.  Equal vectors are compared
    once and counted in full; vectors of different length never link.  Rows that
    repeat an id share its links.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    rows = cut_lineage(
        vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
        .withColumn("usable", F.coalesce(usable, F.lit(False)))
        .withColumn("hash_a", F.xxhash64("label", "vector")).withColumn("hash_b", F.xxhash64("vector", "label")), "vectors")
    distinct = cut_lineage(rows.where("usable").groupBy("hash_a", "hash_b").agg(
        F.min("id").alias("id"), F.count("*").alias("times"), F.first("label").alias("label"),
        F.first("vector").alias("vector")), "distinct-vectors")
    pivots = _choose_pivots(distinct)
    listed = cut_lineage(
        distinct.withColumn("nearest", nearest_pivots(v, pivots, min_cosine)).withColumn("length", F.size("vector"))
        .select("id", "times", "label", "length", "vector", "nearest", F.explode(F.array_distinct("nearest")).alias("pivot")), "pivot-lists")
    found = cut_lineage(linking.compare_in_groups(
        listed, ["label", "length", "pivot"], F.col("id"), _close_pairs(min_cosine),
        "id long, to long, links long", BLOCK_ROWS), "found-links")
    groups = linking.components(found.select("id", "to"))
    result = cut_lineage(
        distinct.select("hash_a", "hash_b", "id", "times")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
        .select("hash_a", "hash_b", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id")), "vector-groups")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where("usable").join(result, ["hash_a", "hash_b"]).select("id", "n_links", "component_id").unionByName(alone)
