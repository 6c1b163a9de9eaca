"""Pairwise comparison of grouped rows in blocks, and the components that the links form.

Rows are compared only inside their group.  A group of any size is cut into
blocks, and every pair of blocks is one small piece of work, so no task ever
holds a whole large group.  A piece returns links as stars around one member of
each set that hangs together, never as all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.session import cut_lineage, discard, stage

BLOCK_ROWS = 2_000
PIECE_ROWS = 5_000


def gather(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` items linked by index pairs, the smallest index that each can reach."""
    root = np.arange(n)
    while len(left):
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        np.minimum.at(root, before[left], least)
        np.minimum.at(root, before[right], least)
        root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    while (root[root] != root).any():
        root = root[root]
    return root


def compare_in_groups(rows: DataFrame, keys: list[str], row: Column,
                      compare: Callable[[pd.DataFrame, pd.DataFrame | None], pd.DataFrame], schema: str,
                      most_rows: int = BLOCK_ROWS) -> DataFrame:
    """Run ``compare`` on all pairs of rows that share ``keys``, block against block.

    ``compare(a, b)`` gets two blocks of one group, or one block and None for
    the pairs within it.  ``row`` identifies a row and deals it to a block.
    ``rows`` should be a stored table, as it is read twice.  Every row is copied
    once per block of its group; blocks of up to ``most_rows`` in groups of more
    than eight blocks keep these copies few.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    block = F.greatest(F.lit(BLOCK_ROWS), F.least(F.lit(most_rows), F.col("_n") / 8))
    large, _ = stage(sizes.where(F.col("_n") > BLOCK_ROWS)
                     .select(*keys, F.ceil(F.col("_n") / block).cast("int").alias("_blocks")), "large-groups")
    pieces = max(1, rows.count() // PIECE_ROWS)
    group = F.xxhash64(*keys)
    dealt = (
        rows.join(large, keys, "left")
        .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
        .withColumn("_block", F.pmod(F.xxhash64(row), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_low", F.least("_block", "_other")).withColumn("_high", F.greatest("_block", "_other"))
        .withColumn("_piece", F.when(F.col("_blocks") == 1, F.pmod(group, F.lit(pieces)))
                    .otherwise(F.xxhash64(*keys, "_low", "_high")))
        .drop("_blocks", "_other")
    )

    def piece(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (*_, low, high), part in frame.groupby([*keys, "_low", "_high"], sort=False):
            if len(part) > 1:
                found.append(compare(part, None) if low == high else
                             compare(part[part["_block"] == low], part[part["_block"] == high]))
        found = [f for f in found if len(f)]
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return dealt.groupBy("_piece").applyInPandas(piece, schema)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (``id``, ``component_id``).

    ``links`` has two columns of ids.  Each round every id takes the smallest
    label among its neighbours and then the label of that label, so chains
    shrink by halves; rounds go on until no label changes.  Ids without a link
    don't appear.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.col(a).alias("id"), F.col(b).alias("to")).where("id != `to`")
                        .unionByName(links.select(F.col(b).alias("id"), F.col(a).alias("to")).where("id != `to`"))
                        .distinct(), "links")
    labels, path = stage(links.groupBy("id").agg(F.min("to").alias("near"))
                         .select("id", F.least("id", "near").alias("component_id")), "labels")
    while True:
        near = links.join(labels.withColumnRenamed("id", "to"), "to").groupBy("id") \
            .agg(F.min("component_id").alias("near"))
        moved, moved_path = stage(labels.join(near, "id").select(
            "id", F.least("component_id", "near").alias("label"), F.col("component_id").alias("was")), "moved")
        hop = moved.select(F.col("id").alias("label"), F.col("label").alias("next"))
        after, after_path = stage(moved.join(hop, "label", "left").select(
            "id", F.least("label", F.coalesce("next", "label")).alias("component_id"), "was"), "labels")
        done = after.where("component_id != was").isEmpty()
        for old in (path, moved_path):
            discard(links.sparkSession, old)
        labels, path = after.drop("was"), after_path
        if done:
            return labels
