"""Loading raw warehouse files: validate rows, quarantine the invalid ones with a reason.

Rules are column expressions evaluated in order; a row's reason is the first
rule it breaks.  Valid rows have exact repeats collapsed.  Valid plus
quarantined rows account for every distinct input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ("1001", "1002", "1003", "1004", "1005", "1006")


def is_day(col: Column) -> Column:
    """True for a real calendar day written 'yyyy-MM-dd'."""
    return col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(col, "yyyy-MM-dd").isNotNull()


def action_log_rules() -> list[tuple[str, Column]]:
    """(reason, broken-when) pairs for action log rows."""
    return [
        ("missing_mid", F.col("mid").isNull()),
        ("missing_page_id", F.col("page_id").isNull()),
        ("missing_ts", F.col("ts").isNull()),
        ("missing_dt", F.col("dt").isNull()),
        ("bad_dt", ~is_day(F.col("dt"))),
        ("dt_before_event", F.to_date("dt") < F.to_date("ts")),
    ]


def order_info_rules() -> list[tuple[str, Column]]:
    """(reason, broken-when) pairs for order rows."""
    return [
        ("missing_id", F.col("id").isNull()),
        ("missing_create_time", F.col("create_time").isNull()),
        ("missing_dt", F.col("dt").isNull()),
        ("negative_amount", F.col("total_amount") < 0),
        ("bad_status", ~F.coalesce(F.col("order_status").isin(*ORDER_STATUSES), F.lit(False))),
        ("bad_dt", ~is_day(F.col("dt"))),
        ("dt_before_event", F.to_date("dt") < F.to_date("create_time")),
    ]


def checked(rows: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """The distinct rows with the ``reason`` why a row is invalid, null for valid ones."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return rows.distinct().withColumn("reason", reason)


def load_by_day(rows: DataFrame, path: str, partition: str = "dt") -> DataFrame:
    """Store checked rows by day and return the whole table, types and values kept.

    Valid and quarantined rows of a day share its partition, so loading a day
    again replaces both and leaves all other days as they were.  The partition has a column of its own
    (``load_day``), as a folder name can't tell an empty day from a missing one.
    """
    stored = rows.withColumn("load_day", F.col(partition))
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(path)
    return rows.sparkSession.read.schema(stored.schema).parquet(path).drop("load_day")
