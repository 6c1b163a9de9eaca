"""Exact indexes of users per tag value, and reading them back.

An index row covers the 32768 ids ``bucket * 32768 .. bucket * 32768 + 32767``
of one (tag_code, tag_value).  A row with many members keeps them as ``us``, a
4 KiB bitmap (Spark's ``bitmap_construct_agg`` layout); a row with at most
:data:`SPARSE_LIMIT` members keeps them as ``members``, a sorted array, since a
bitmap would cost more than the ids themselves.  Near-unique tag values and
widely spread ids therefore cost a few bytes per user, not 4 KiB per entry.

A bucket can never hold more than 32768 members, so grouping by (value, bucket)
bounds every group: even a value held by a third of all users is spread over
all of its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.functions.values import BUCKET_SIZE, bit_of, bucket_of, member_of, member_or_fail

# Bytes in one bitmap: 32768 bits.
BITMAP_BYTES = BUCKET_SIZE // 8
# Up to this many members a row keeps a sorted id array (8 bytes each) instead of a bitmap.
SPARSE_LIMIT = BITMAP_BYTES // 8


def with_member(cells: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``member``: the integer user id (a bad id fails the job when ``strict``)."""
    member = member_or_fail(F.col("uid")) if strict else member_of(F.col("uid"))
    out = cells.withColumn("member", member)
    return out if strict else out.where(F.col("member").isNotNull())


def bitmap_index(cells: DataFrame, keys: tuple[str, ...] = ("tag_code", "tag_value"),
                 sparse_limit: int = SPARSE_LIMIT) -> DataFrame:
    """One row per (keys..., bucket) with ``us`` or ``members``, ``users`` and the member extremes.

    ``cells`` needs ``member`` and the key columns.  Rows are shuffled once by
    (keys, bucket); a window counts each group, and one aggregate on the same
    partitioning and order then builds a bitmap for a dense group or a sorted id
    list for a sparse one (each group's inputs go to only one of the two).
    """
    group = [*keys, "bucket"]
    rows = cells.select(*keys, "member", bucket_of(F.col("member")).alias("bucket")) \
        .withColumn("_dense", F.count("*").over(Window.partitionBy(*group)) > sparse_limit)
    built = rows.groupBy(*group).agg(
        F.max("_dense").alias("_dense"),
        F.bitmap_construct_agg(F.when(F.col("_dense"), bit_of(F.col("member")))).alias("_us"),
        F.collect_set(F.when(~F.col("_dense"), F.col("member"))).alias("_members"),
        F.min("member").alias("min_member"), F.max("member").alias("max_member"))
    return built.select(
        *group,
        F.when(F.col("_dense"), F.col("_us")).alias("us"),
        F.when(~F.col("_dense"), F.array_sort("_members")).alias("members"),
        "min_member", "max_member",
    ).withColumn("users", F.coalesce(F.bitmap_count("us"), F.size("members").cast("bigint")))


def member_lists(cells: DataFrame, keys: tuple[str, ...] = ("tag_code", "tag_value")) -> DataFrame:
    """One row per (keys..., bucket) with the sorted list of its ``members``, and ``cells``, how many cells it has.

    Stored, it is what :func:`index_from_lists` reads.
    """
    group = [*keys, "bucket"]
    return cells.select(*keys, "member", bucket_of(F.col("member")).alias("bucket")).groupBy(*group) \
        .agg(F.array_sort(F.collect_set("member")).alias("members"), F.count("*").alias("cells"))


def index_from_lists(lists: DataFrame, keys: tuple[str, ...] = ("tag_code", "tag_value"),
                     sparse_limit: int = SPARSE_LIMIT) -> DataFrame:
    """The rows of :func:`bitmap_index` as (keys..., bucket, users, us, members), from stored lists.

    Only dense groups are aggregated to bitmaps.  Most groups of near-unique tags have a few
    members, and a 4 KiB buffer for each would take most of the time and memory.
    """
    group = [*keys, "bucket"]
    dense = F.col("cells") > sparse_limit
    sparse_rows = lists.where(~dense).select(
        *group, F.size("members").cast("bigint").alias("users"), F.lit(None).cast("binary").alias("us"), "members")
    dense_rows = lists.where(dense).select(*group, F.explode("members").alias("_m")) \
        .groupBy(*group).agg(F.bitmap_construct_agg(bit_of(F.col("_m"))).alias("us")) \
        .select(*group, F.bitmap_count("us").alias("users"), "us", F.lit(None).cast("array<bigint>").alias("members"))
    return sparse_rows.unionByName(dense_rows)


def as_bitmaps(index: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Every index row as (keys..., bucket, us): sparse rows are turned into bitmaps."""
    dense = index.where(F.col("us").isNotNull()).select(*keys, "bucket", "us")
    sparse = (
        index.where(F.col("us").isNull())
        .select(*keys, "bucket", F.explode("members").alias("_m"))
        .groupBy(*keys, "bucket").agg(F.bitmap_construct_agg(bit_of(F.col("_m"))).alias("us"))
    )
    return dense.unionByName(sparse)


def bitmap_cardinality(index: DataFrame, keys: tuple[str, ...] = ("tag_code", "tag_value")) -> DataFrame:
    """Exact users per key, summed over buckets."""
    return index.groupBy(*keys).agg(F.sum("users").cast("bigint").alias("users"))


#: Bitmaps decoded into one frame: at most this many times 32768 members.
DECODED_AT_ONCE = 64


def _decode_batches(keys: tuple[str, ...]):
    """A mapInPandas function turning (keys, bucket, us) rows into (keys, member) rows."""
    import numpy as np
    import pandas as pd

    def decode(batches):
        for pdf in (batch.iloc[at:at + DECODED_AT_ONCE] for batch in batches
                    for at in range(0, len(batch), DECODED_AT_ONCE)):
            counts, members = [], []
            for bucket, us in zip(pdf["bucket"].to_numpy(), pdf["us"]):
                bits = np.unpackbits(np.frombuffer(us, dtype=np.uint8), bitorder="little")
                found = np.flatnonzero(bits).astype(np.int64) + np.int64(bucket) * BUCKET_SIZE
                members.append(found)
                counts.append(len(found))
            if not members:
                continue
            repeat = np.repeat(np.arange(len(pdf)), counts)
            frame = {k: pdf[k].to_numpy()[repeat] for k in keys}
            frame["member"] = np.concatenate(members)
            yield pd.DataFrame(frame)

    return decode


def bitmap_members(index: DataFrame, keys: tuple[str, ...] = ("tag_code", "tag_value")) -> DataFrame:
    """Decode every index row into one row per (keys..., member).

    Bitmaps are unpacked with numpy inside each task (Arrow batches in and out);
    sparse rows are exploded.
    """
    schema = T.StructType([index.schema[k] for k in keys] + [T.StructField("member", T.LongType())])
    dense = index.where(F.col("us").isNotNull()).select(*keys, "bucket", "us") \
        .mapInPandas(_decode_batches(keys), schema)
    sparse = index.where(F.col("us").isNull()).select(*keys, F.explode("members").alias("member"))
    return dense.unionByName(sparse)


def member_lookup(index: DataFrame, members: DataFrame,
                  keys: tuple[str, ...] = ("tag_code", "tag_value")) -> DataFrame:
    """(member, keys...) for every given member set in an index row, without decoding.

    ``members`` (one ``member`` column, a caller's short list) is broadcast, and only
    the index rows of the members' buckets are probed.
    """
    probe = (
        members.select(F.col("member").cast("bigint").alias("member")).distinct()
        .select("member", bucket_of(F.col("member")).alias("bucket"),
                bit_of(F.col("member")).cast("int").alias("_bit"))
    )
    byte = "cast(conv(hex(substr(us, _bit div 8 + 1, 1)), 16, 10) AS INT)"
    in_bitmap = F.col("us").isNotNull() & (F.expr(f"getbit({byte}, _bit % 8)") == 1)
    in_list = F.col("us").isNull() & F.array_contains(F.col("members"), F.col("member"))
    return (
        index.join(F.broadcast(probe), "bucket")
        .where(in_bitmap | in_list)
        .select("member", *keys)
    )


def _and_not_batches(by: tuple[str, ...]):
    """A mapInPandas function computing ``us AND NOT _bus`` byte by byte with numpy."""
    import numpy as np
    import pandas as pd

    def apply(batches):
        for pdf in batches:
            out = []
            for a, b in zip(pdf["us"], pdf["_bus"]):
                left = np.frombuffer(a, dtype=np.uint8)
                out.append(a if b is None else (left & ~np.frombuffer(b, dtype=np.uint8)).tobytes())
            frame = {k: pdf[k] for k in by}
            frame["us"] = out
            yield pd.DataFrame(frame)

    return apply


def and_not(a: DataFrame, b: DataFrame, by: tuple[str, ...] = ("bucket",)) -> DataFrame:
    """Per bucket, the members of ``a`` that are not in ``b`` (both are ``(*by, us)``).

    Buckets are aligned by a join; each pair of bitmaps is combined inside its
    task with numpy.
    """
    joined = a.join(b.select(*by, F.col("us").alias("_bus")), list(by), "left")
    schema = T.StructType([joined.schema[k] for k in by] + [T.StructField("us", T.BinaryType())])
    return joined.select(*by, "us", "_bus").mapInPandas(_and_not_batches(by), schema) \
        .where(F.bitmap_count("us") > 0)
