"""Audiences: boolean combinations of tag value conditions, evaluated on bitmaps.

A condition tree is built from :class:`Has`, :class:`AllOf`, :class:`AnyOf` and
:class:`Not`.  Every node evaluates to one bitmap per bucket; nodes combine
bucket by bucket, so the work is proportional to the number of buckets, not
users, and the members are decoded only when a caller asks for them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.index import and_not, as_bitmaps


@dataclass(frozen=True)
class Has:
    """Users whose value of ``tag_code`` is one of ``values`` (exact text)."""

    tag_code: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class Not:
    part: "Condition"


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Condition", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Condition", ...]


Condition = Has | Not | AllOf | AnyOf


def has(tag_code: str, *values: str) -> Has:
    return Has(tag_code, tuple(values))


def all_of(*parts: Condition) -> AllOf:
    return AllOf(tuple(parts))


def any_of(*parts: Condition) -> AnyOf:
    return AnyOf(tuple(parts))


def tags_used(cond: Condition) -> set[str]:
    if isinstance(cond, Has):
        return {cond.tag_code}
    if isinstance(cond, Not):
        return tags_used(cond.part)
    return set().union(*(tags_used(p) for p in cond.parts))


def _or(frames: list[DataFrame], by: tuple[str, ...]) -> DataFrame:
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.groupBy(*by).agg(F.bitmap_or_agg("us").alias("us"))


def evaluate(index: DataFrame, cond: Condition, by: tuple[str, ...] = ("bucket",)) -> DataFrame:
    """The audience as ``(*by, us)`` over an index of ``(tag_code, tag_value, *by, us)``.

    ``by`` is the bitmap's address; it is ``("bucket",)`` for one day and can carry
    more columns, such as ``("dt", "bucket")`` to evaluate every day at once.
    """
    if isinstance(cond, Has):
        hit = index.where((F.col("tag_code") == F.lit(cond.tag_code)) & F.col("tag_value").isin(*cond.values))
        address = tuple(k for k in by if k != "bucket")
        bitmaps = as_bitmaps(hit, ("tag_code", "tag_value", *address))
        return bitmaps.groupBy(*by).agg(F.bitmap_or_agg("us").alias("us"))
    if isinstance(cond, AnyOf):
        return _or([evaluate(index, p, by) for p in cond.parts], by)
    if isinstance(cond, Not):
        raise ValueError("NOT needs a positive condition beside it inside all_of(...)")
    positives = [p for p in cond.parts if not isinstance(p, Not)]
    negatives = [p.part for p in cond.parts if isinstance(p, Not)]
    if not positives:
        raise ValueError("all_of(...) needs at least one positive condition")
    if len(positives) == 1:
        result = evaluate(index, positives[0], by)
    else:
        # bitmap_and_agg treats a missing input as all ones, so keep only buckets
        # that every positive condition has.
        stacked = None
        for k, part in enumerate(positives):
            frame = evaluate(index, part, by).withColumn("_part", F.lit(k))
            stacked = frame if stacked is None else stacked.unionByName(frame)
        result = (
            stacked.groupBy(*by)
            .agg(F.count("*").alias("_parts"), F.bitmap_and_agg("us").alias("us"))
            .where(F.col("_parts") == len(positives))
            .where(F.bitmap_count("us") > 0)
            .select(*by, "us")
        )
    if negatives:
        result = and_not(result, _or([evaluate(index, n, by) for n in negatives], by), by)
    return result


def audience_size(index: DataFrame, cond: Condition, by: tuple[str, ...] = ()) -> DataFrame:
    """The exact number of users in the audience (one row, or one per ``by`` group)."""
    bitmaps = evaluate(index, cond, (*by, "bucket"))
    grouped = bitmaps.groupBy(*by) if by else bitmaps.groupBy()
    return grouped.agg(F.coalesce(F.sum(F.bitmap_count("us")), F.lit(0)).cast("bigint").alias("users"))


def audience_members(index: DataFrame, cond: Condition) -> DataFrame:
    """One row per member of the audience."""
    from tagloom.operators.index import bitmap_members

    bitmaps = evaluate(index, cond).withColumn("_k", F.lit(1)) \
        .withColumn("members", F.lit(None).cast("array<bigint>"))
    return bitmap_members(bitmaps, keys=("_k",)).select("member")
