"""Loading jobs: validated, partitioned copies of raw files and text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import ingest as IN
from tagloom.session import fresh_dir
from tagloom.sources.text import read_delimited, write_delimited
from tagloom.sources.warehouse import read_table


def ingest_action_log(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Load the action log with its schema by load day and return the valid rows with their event day.

    Invalid rows are kept in the same table with a ``reason``.
    """
    rows = IN.checked(read_table(spark, base, "action_log"), IN.action_log_rules())
    return IN.load_by_day(rows, output or fresh_dir(spark, "action-log")).where("reason IS NULL") \
        .select("mid", "user_id", "page_id", "ts", "dt", F.to_date("ts").alias("event_day"))


def ingest_order_info(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Load order files with their schema by load day and return the valid rows.

    Invalid rows are kept in the same table with a ``reason``.
    """
    rows = IN.checked(read_table(spark, base, "order_info"), IN.order_info_rules())
    return IN.load_by_day(rows, output or fresh_dir(spark, "order-info")).where("reason IS NULL") \
        .select("id", "user_id", "total_amount", "order_status", "create_time", "dt")


def delimited_text_table(spark: SparkSession, base: str, dt: str, path: str | None = None) -> DataFrame:
    """Write the day's stored tag rows as tab-separated text and read them back with the schema."""
    target = path or fresh_dir(spark, "tag-text")
    rows = read_table(spark, base, "tag_rows").where(F.col("dt") == dt).select("uid", "tag_value", "tag_code")
    write_delimited(rows, target)
    schema = "uid string, tag_value string, tag_code string"
    return read_delimited(spark, target, schema)


# Expected results as SQL (DuckDB dialect, tables as views under their own names); the
# tests compare each job with it.

INGEST_ACTION_LOG_SQL = """
SELECT mid, user_id, page_id, ts, dt, CAST(ts AS DATE) AS event_day FROM (SELECT DISTINCT * FROM action_log)
WHERE mid IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL AND dt IS NOT NULL
  AND regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(dt AS DATE) IS NOT NULL
  AND CAST(dt AS DATE) >= CAST(ts AS DATE)"""

INGEST_ORDER_INFO_SQL = """
SELECT id, user_id, total_amount, order_status, create_time, dt FROM (SELECT DISTINCT * FROM order_info)
WHERE id IS NOT NULL AND create_time IS NOT NULL AND dt IS NOT NULL
  AND (total_amount IS NULL OR total_amount >= 0)
  AND order_status IN ('1001', '1002', '1003', '1004', '1005', '1006')
  AND regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(dt AS DATE) IS NOT NULL
  AND CAST(dt AS DATE) >= CAST(create_time AS DATE)"""

DELIMITED_TEXT_TABLE_SQL = """
SELECT uid, tag_value, tag_code FROM tag_rows WHERE dt = '{dt}'"""
