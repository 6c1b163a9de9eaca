"""Long tag rows to the wide profile and back, and comparisons across days.

Long rows are ``(uid, tag_code, tag_value)`` strings, optionally with ``dt``.
The profile has ``uid`` plus one string column per enabled tag, in the order
the catalog gives; the columns never come from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tag_day(rows: DataFrame, dt: str, codes: list[str]) -> DataFrame:
    """The stored rows of day ``dt`` for the given lower-case codes (a pushed-down scan)."""
    return rows.where((F.col("dt") == F.lit(dt)) & F.col("tag_code").isin(*codes)) \
        .select("uid", "tag_value", "tag_code")


def tag_union(rows: DataFrame) -> DataFrame:
    """Distinct (uid, tag_value, tag_code); NULL values count as equal."""
    return rows.select("uid", "tag_value", "tag_code").distinct()


def tag_conflict_max(rows: DataFrame) -> DataFrame:
    """One value per (uid, tag_code): the greatest in plain string order, NULL if none."""
    return rows.groupBy("uid", "tag_code").agg(F.max("tag_value").alias("tag_value"))


def profile_pivot(rows: DataFrame, codes: list[str]) -> DataFrame:
    """One wide row per uid, one column per code holding that user's greatest value.

    Written as one grouped aggregate with a conditional ``max`` per column, so the
    plan has a single exchange on ``uid`` with partial aggregation before it; a
    code without rows gives an all-NULL column.
    """
    aggs = [F.max(F.when(F.col("tag_code") == F.lit(c), F.col("tag_value"))).alias(c) for c in codes]
    if not aggs:
        raise ValueError("a profile needs at least one tag column")
    return rows.where(F.col("tag_code").isin(*codes)).groupBy("uid").agg(*aggs)


def profile_unpivot(wide: DataFrame, codes: list[str], keep_missing: bool = False) -> DataFrame:
    """One (uid, tag_code, tag_value) row per non-NULL cell (every cell with ``keep_missing``)."""
    long = wide.unpivot("uid", codes, "tag_code", "tag_value")
    return long if keep_missing else long.where(F.col("tag_value").isNotNull())


def profile_day_diff(rows: DataFrame, codes: list[str], old_dt: str, new_dt: str) -> DataFrame:
    """(uid, tag_code, old_value, new_value) for every profile cell that differs between two days.

    Both days' cells come from one grouped aggregate over the stored rows (one
    exchange); a user missing on one day counts as all NULL there; NULL equals NULL.
    """
    both = rows.where(F.col("dt").isin(old_dt, new_dt) & F.col("tag_code").isin(*codes))
    cells = both.groupBy("uid", "tag_code").agg(
        F.max(F.when(F.col("dt") == old_dt, F.col("tag_value"))).alias("old_value"),
        F.max(F.when(F.col("dt") == new_dt, F.col("tag_value"))).alias("new_value"))
    return cells.where(~F.col("old_value").eqNullSafe(F.col("new_value"))) \
        .select("uid", "tag_code", "old_value", "new_value")


def all_days_profile_long(rows: DataFrame, codes: list[str]) -> DataFrame:
    """Every day's profile at once in long form: (dt, uid, tag_code, tag_value).

    NULL values are kept so users whose cells are all NULL still have rows.
    """
    return (
        rows.where(F.col("tag_code").isin(*codes))
        .groupBy("dt", "uid", "tag_code").agg(F.max("tag_value").alias("tag_value"))
    )


def tag_coverage(rows: DataFrame, codes: list[str]) -> DataFrame:
    """Per day and enabled tag: users with a value, profile users, and their ratio.

    Every day's profile is built by one grouped aggregate on (dt, uid); the
    per-day counts are then a small aggregate over it.
    """
    cells = rows.where(F.col("tag_code").isin(*codes)).groupBy("dt", "uid").agg(
        *[F.max(F.when(F.col("tag_code") == F.lit(c), F.col("tag_value"))).alias(c) for c in codes])
    per_day = cells.groupBy("dt").agg(F.count("*").alias("profile_users"),
                                      *[F.count(c).alias(c) for c in codes])
    return (
        per_day.unpivot(["dt", "profile_users"], codes, "tag_code", "users_with_value")
        .select("dt", "tag_code", F.col("users_with_value").cast("bigint").alias("users_with_value"),
                F.col("profile_users").cast("bigint").alias("profile_users"))
        .withColumn("share", F.col("users_with_value") / F.col("profile_users"))
    )


def profile_history(rows: DataFrame, codes: list[str], tag_code: str) -> DataFrame:
    """Each user's value of one tag on every day the user is in the profile, with change flags.

    One grouped aggregate on (dt, uid) gives both the profile membership and the
    value; the change flags come from a window per user over that user's days.
    """
    days = rows.where(F.col("tag_code").isin(*codes)).groupBy("dt", "uid").agg(
        F.max(F.when(F.col("tag_code") == F.lit(tag_code), F.col("tag_value"))).alias("value"))
    prev = F.lag("value").over(Window.partitionBy("uid").orderBy("dt"))
    first = F.row_number().over(Window.partitionBy("uid").orderBy("dt")) == 1
    return days.select(
        "uid", "dt", "value",
        F.when(first, F.lit(None).cast("boolean")).otherwise(~F.col("value").eqNullSafe(prev)).alias("changed"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
