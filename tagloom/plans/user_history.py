"""The versioned user dimension, kept up from each load of changed user records.

Versions lie in one partition for each month in which they end, the current ones in that of ``9999-12-31``.
A load so writes the current versions and the months of those that it closes or splits, however long the history.

What a load changes is complete in a folder beside the table before any partition goes.  Readers take those
months from there while it exists, and the next load first finishes one that was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.dimension import user_records, user_versions
from tagloom.session import cut_lineage, discard, has_files

MONTH = "end_month"


def _next(path: str) -> str:
    return f"{path.rstrip('/')}_next"


def _months(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(MONTH).distinct().collect()]


def _put_in_place(spark: SparkSession, path: str) -> None:
    """Replace the months that the folder beside the table holds; doing so again changes nothing."""
    spark.read.parquet(_next(path)).hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(MONTH).parquet(path)


def user_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The versions of all users in the dimension at ``path``, also while a load is put in place or after it was stopped."""
    if not has_files(spark, f"{_next(path)}/_SUCCESS"):
        return spark.read.parquet(path).drop(MONTH)
    renewed = spark.read.parquet(_next(path))
    if has_files(spark, path):
        stored = spark.read.schema(renewed.schema).parquet(path)
        renewed = stored.where(~F.col(MONTH).isin(_months(renewed))).unionByName(renewed)
    return renewed.drop(MONTH)


def merge_user_records(changes: DataFrame, path: str) -> None:
    """Merge changed user records into the dimension at ``path``, which the first load creates.

    A record is valid from its ``start_date`` on.  It closes the user's version before it, also where that was
    closed already, and ends where the next one begins.  Loads may come in any order and again.
    """
    spark = changes.sparkSession
    if has_files(spark, f"{_next(path)}/_SUCCESS"):
        _put_in_place(spark, path)
    new = cut_lineage(user_records(changes), "user-records")
    month = F.regexp_replace(F.substring("end_date", 1, 7), "-", "").cast("int").alias(MONTH)
    if has_files(spark, path):
        stored = spark.read.parquet(path)
        users = new.select("id").distinct()
        before = stored.join(users, "id", "left_semi")
        records = user_records(before.select(*new.columns).unionByName(new))
        after = cut_lineage(user_versions(records).select("*", month), "user-versions")
        before = before.select(*after.columns)
        touched = F.col(MONTH).isin(_months(after.subtract(before).unionByName(before.subtract(after))))
        rows = stored.where(touched).join(users, "id", "left_anti").select(*after.columns).unionByName(after.where(touched))
    else:
        rows = user_versions(new).select("*", month)
    if rows.isEmpty():
        return
    rows.write.mode("overwrite").parquet(_next(path))
    _put_in_place(spark, path)
    discard(spark, _next(path))
