"""Index entries as portable 64-bit Roaring bitmaps, the public format in which other databases read sets of ids.

A bitmap holds the number of groups in 8 bytes, then for each group the ids' upper 32 bits and a 32-bit
Roaring bitmap of the lower ones.  That has a container for every 65536 ids in use: a sorted list of
16-bit numbers for up to 4096 ids, or else 8 KiB of bits.  All numbers are little-endian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.index import BITMAP_BYTES, as_bitmaps, bitmap_members

#: More ids than this in one container are stored as bits.
LIST_LIMIT = 4096
#: Marks a bitmap without run-length containers.
NO_RUNS = 12346


def little_endian(number: Column, size: int) -> Column:
    """``number`` as hexadecimal text of ``size`` bytes, the lowest first."""
    byte = [F.lpad(F.hex(F.shiftrightunsigned(number.cast("long"), 8 * k).bitwiseAND(255)), 2, "0") for k in range(size)]
    return F.concat(*byte)


def _joined(value: str, order: str) -> Column:
    """The binary ``value`` of all rows of a group, one after the other."""
    return F.expr(f"listagg({value}) WITHIN GROUP (ORDER BY {order})")


def containers(index: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(keys..., block, users, data) with the container of every 65536 ids, ``block`` being the id divided by that."""
    by = (*keys, "block")
    blocks = index.withColumn("block", F.shiftright("bucket", 1))
    blocks = blocks.withColumn("_in_block", F.sum("users").over(Window.partitionBy(*by)))
    halves = as_bitmaps(blocks.where(F.col("_in_block") > LIST_LIMIT), by)
    none, second = F.lit(bytes(BITMAP_BYTES)), F.col("bucket").bitwiseAND(1) == 1
    bits = halves.groupBy(*by).agg(F.concat(F.coalesce(F.max(F.when(~second, F.col("us"))), none),
                                            F.coalesce(F.max(F.when(second, F.col("us"))), none)).alias("data")) \
        .select(*by, F.bitmap_count("data").alias("users"), "data")
    members = bitmap_members(blocks.where(F.col("_in_block") <= LIST_LIMIT), by)
    lists = members.groupBy(*by).agg(F.array_sort(F.collect_set(F.col("member").bitwiseAND(65535))).alias("ids")) \
        .select(*by, F.size("ids").cast("long").alias("users"),
                F.unhex(F.array_join(F.transform("ids", lambda i: little_endian(i, 2)), "")).alias("data"))
    return bits.unionByName(lists)


def roaring_bitmaps(index: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(keys..., users, us): all buckets of an index entry as one portable 64-bit Roaring bitmap.

    A bitmap takes at most 2 bytes a user, and 8 KiB for every 65536 ids in use: 125 MB for a thousand million ids.
    """
    group = (*keys, "upper")
    parts = containers(index, keys).withColumns({"upper": F.shiftright("block", 16), "lower": F.col("block").bitwiseAND(65535)})
    before = Window.partitionBy(*group).orderBy("lower").rowsBetween(Window.unboundedPreceding, -1)
    # Containers follow 8 bytes of header, then 4 bytes of description and 4 of position for each of them.
    start = 8 + 8 * F.count("*").over(Window.partitionBy(*group)) + F.coalesce(F.sum(F.length("data")).over(before), F.lit(0))
    described = parts.select(*group, "lower", "users", "data", F.unhex(little_endian(start, 4)).alias("position"),
                             F.unhex(F.concat(little_endian(F.col("lower"), 2), little_endian(F.col("users") - 1, 2))).alias("description"))
    header = F.unhex(F.concat(little_endian(F.col("upper"), 4), little_endian(F.lit(NO_RUNS), 4), little_endian(F.count("*"), 4)))
    groups = described.groupBy(*group).agg(F.sum("users").alias("users"), F.concat(
        header, _joined("description", "lower"), _joined("position", "lower"), _joined("data", "lower")).alias("bitmap"))
    return groups.groupBy(*keys).agg(F.sum("users").alias("users"), F.concat(
        F.unhex(little_endian(F.count("*"), 8)), _joined("bitmap", "upper")).alias("us"))
