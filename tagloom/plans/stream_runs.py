"""Streaming jobs over a warehouse folder's action log, drained with an available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.session import fresh_dir
from tagloom.streaming import action_stream as S
from tagloom.streaming import order_stream


def log_source(base: str) -> str:
    """The action log under ``base`` as a stream source (a file or a folder of files)."""
    return f"{base.rstrip('/')}/action_log.parque[t]"


def streaming_action_ingest(spark: SparkSession, base: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    out = output or fresh_dir(spark, "log-ingest")
    return S.streaming_action_ingest(spark, log_source(base), out, checkpoint or f"{out}_progress")


def streaming_active_users(spark: SparkSession, base: str, output: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    out = output or fresh_dir(spark, "active-users")
    return S.streaming_active_users(spark, log_source(base), out, checkpoint or f"{out}_progress")


def streaming_last_seen_tag(spark: SparkSession, base: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    out = output or fresh_dir(spark, "last-seen")
    return S.streaming_last_seen_tag(spark, log_source(base), out, checkpoint or f"{out}_progress")


def streaming_order_tags(spark: SparkSession, base: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    out = output or fresh_dir(spark, "order-tags")
    return order_stream.streaming_order_tags(spark, f"{base.rstrip('/')}/order_info.parque[t]", out, checkpoint or f"{out}_progress")


# Expected results as SQL (DuckDB dialect): what the drained streams equal over the whole table.

STREAMING_ACTION_INGEST_SQL = """
SELECT mid, user_id, page_id, action_id, item, ts, min(dt) AS dt, CAST(ts AS DATE) AS event_day
FROM action_log
GROUP BY mid, user_id, page_id, action_id, item, ts"""

STREAMING_ACTIVE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS event_day, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1"""

STREAMING_LAST_SEEN_TAG_SQL = """
SELECT user_id, max(ts) AS last_seen,
       max(lower(split_part(trim(os), ' ', 1))) FILTER (WHERE ts = mx) AS os
FROM (SELECT *, max(ts) OVER (PARTITION BY user_id) AS mx FROM action_log WHERE user_id IS NOT NULL)
GROUP BY user_id"""

STREAMING_ORDER_TAGS_SQL = """
SELECT user_id, count(*) AS orders,
       CAST(coalesce(sum(total_amount) FILTER (order_status IN ('1002', '1004')), 0) AS DECIMAL(26, 2)) AS paid_amount,
       max(create_time) AS last_order_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(operate_time, create_time) DESC, dt DESC,
        order_status DESC NULLS LAST, total_amount DESC NULLS LAST, user_id DESC NULLS LAST, create_time DESC) AS place FROM order_info)
WHERE place = 1 AND user_id IS NOT NULL GROUP BY user_id"""
