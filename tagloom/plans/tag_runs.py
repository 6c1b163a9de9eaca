"""Tag jobs over a warehouse folder: run tag tasks, store their days, and inspect them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import tagging as TG
from tagloom.operators.catalog import TagDef, check_catalog, definition_for_task, enabled_defs
from tagloom.operators.profile import union_all
from tagloom.plans import jobs
from tagloom.plans.context import new_store, open_catalog, stored_tags, with_warehouse
from tagloom.plans.storage import TagStore
from tagloom.session import fresh_dir
from tagloom.sources.catalog import Catalog


def _task_sql(snap: Catalog, task_id: int) -> str:
    task = snap.tasks.where(F.col("id") == task_id).head()
    if task is None:
        raise ValueError(f"task {task_id} does not exist")
    return task.task_sql


def tag_sql_source(spark: SparkSession, base: str, task_id: int, dt: str | None = None) -> DataFrame:
    """A task's SELECT over the warehouse, reduced to uid and query_value."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, snap.tasks)
    return TG.tag_sql_source(spark, _task_sql(snap, task_id), dt)


def tag_passthrough(spark: SparkSession, base: str, task_id: int) -> DataFrame:
    """A rule-less task's raw values as tag values (as text)."""
    source = tag_sql_source(spark, base, task_id)
    return TG.tag_passthrough(source).select("uid", F.col("tag_value").cast("string").alias("tag_value"))


def tag_rule_map(spark: SparkSession, base: str, task_id: int) -> DataFrame:
    """A ruled task's raw values mapped to label names (NULL when no rule matches)."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, snap.tasks)
    rules, count = jobs.task_rules(snap, task_id)
    return TG.tag_rule_map(TG.tag_sql_source(spark, _task_sql(snap, task_id)), rules, count)


def catalog_tag(spark: SparkSession, base: str, task_id: int, dt: str | None = None,
                lenient: bool = False) -> DataFrame:
    """The typed rows of the tag computed by ``task_id``, as the catalog defines it, not stored."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, snap.tasks)
    tag = definition_for_task(snap, task_id)
    return jobs.tag_rows_for_day(spark, snap, tag, dt, lenient)


def tag_typed_value(spark: SparkSession, base: str, task_id: int, lenient: bool = False) -> DataFrame:
    """A tag's values cast to its declared type (strict: a bad value fails the job)."""
    return catalog_tag(spark, base, task_id, None, lenient)


def _read_back(store: TagStore, table: str, days: list[str]) -> DataFrame:
    parts = [store.read_day(table, d) for d in days]
    return union_all(parts).select("uid", F.col("tag_value").cast("string").alias("tag_value"), "dt")


def compute_tag(spark: SparkSession, base: str, task_id: int, dt: str,
                store: TagStore | None = None) -> DataFrame:
    """Compute one tag for one day into its table and return the stored day as text."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, snap.tasks)
    store = store or new_store(spark)
    table = jobs.compute_tag(spark, snap, store, task_id, dt)
    return _read_back(store, table, [dt])


def compute_all_tags(spark: SparkSession, base: str, dt: str, store: TagStore | None = None) -> DataFrame:
    """Compute every enabled tag for the day; returns all stored rows in long text form."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, snap.tasks)
    store = store or new_store(spark)
    defs = jobs.compute_all_tags(spark, snap, store, dt)
    return jobs.stored_long_rows(store, defs, dt).select("uid", "tag_code", "tag_value", "dt")


def day_range(start: str, end: str) -> list[str]:
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    return [(first + timedelta(days=k)).isoformat() for k in range((last - first).days + 1)]


def backfill_tag_days(spark: SparkSession, base: str, task_id: int, start: str, end: str,
                      store: TagStore | None = None) -> DataFrame:
    """Recompute one tag for every day of an inclusive range and return those stored days."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, snap.tasks)
    store = store or new_store(spark)
    days = day_range(start, end)
    table = jobs.backfill(spark, snap, store, task_id, days)
    return _read_back(store, table, days)


def daily_tag_run(spark: SparkSession, base: str, dt: str, store: TagStore | None = None,
                  export_path: str | None = None) -> DataFrame:
    """The whole day: tags, profile, export and indexes; returns the stored profile."""
    snap = open_catalog(spark, base)
    check_catalog(snap)
    with_warehouse(spark, base, snap.tasks)
    store = store or new_store(spark)
    return jobs.daily_run(spark, snap, store, dt, export_path or fresh_dir(spark, "profile-export"))


def unmatched_raw_values(spark: SparkSession, base: str) -> DataFrame:
    """For every enabled ruled task: raw values no rule maps, with row and user counts."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, snap.tasks)
    parts = []
    for tag in {t.task_id: t for t in enabled_defs(snap)}.values():
        rules, count = jobs.task_rules(snap, tag.task_id)
        if count == 0:
            continue
        source = TG.tag_sql_source(spark, tag.task_sql)
        parts.append(TG.unmatched_raw_values(source, rules, tag.task_id, count))
    if not parts:
        return spark.createDataFrame([], "task_id bigint, raw_value string, rows bigint, users bigint")
    return union_all(parts)


def tag_long_form(spark: SparkSession, base: str, tag_id: int, dt: str) -> DataFrame:
    """One stored tag's rows of a day as (uid, lower-case code, value text)."""
    snap = open_catalog(spark, base)
    tag = snap.tags.where(F.col("id") == tag_id).head()
    if tag is None or tag.tag_code is None:
        raise ValueError(f"tag {tag_id} does not exist")
    code = tag.tag_code.lower()
    day = stored_tags(spark, base).where((F.col("tag_code") == code) & (F.col("dt") == dt))
    return TG.tag_long_form(day, code)


# Expected results as SQL (DuckDB dialect, tables as views under their own names) for the
# example catalog's tasks, stating what the jobs above return; the tests compare
# each job with it.

def _ruled(task_id: int, raw_type: str) -> str:
    return f"""rules AS (
  SELECT TRY_CAST(r.query_value AS {raw_type}) AS k, arg_min(g.tag_name, r.id) AS label
  FROM task_tag_rule r JOIN tag_info g ON g.id = r.sub_tag_id
  WHERE r.task_id = {task_id} AND TRY_CAST(r.query_value AS {raw_type}) IS NOT NULL GROUP BY 1)"""


ORDER_COUNT_SQL = """
SELECT user_id AS uid, count(DISTINCT id) AS query_value FROM order_info
WHERE user_id IS NOT NULL GROUP BY user_id"""

ORDER_COUNT_TAG_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid, count(DISTINCT id) AS tag_value FROM order_info
WHERE user_id IS NOT NULL GROUP BY user_id"""

LAST_ORDER_DATE_TAG_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid, strftime(max(create_time), '%Y-%m-%d') AS tag_value
FROM order_info WHERE user_id IS NOT NULL GROUP BY user_id"""

# Mean amount in cents rounded half up, computed exactly from integer cents.
AVG_ORDER_AMOUNT_TAG_SQL = """
WITH s AS (
  SELECT user_id, sum(CAST(total_amount * 100 AS HUGEINT)) AS cents, count(total_amount) AS n
  FROM order_info WHERE user_id IS NOT NULL AND order_status <> '1003' GROUP BY user_id)
SELECT CAST(user_id AS VARCHAR) AS uid,
       CAST(CASE WHEN n = 0 THEN NULL
                 ELSE sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 END AS DECIMAL(6, 2)) AS tag_value
FROM s"""

PROVINCE_ZONE_SQL = "WITH " + _ruled(511, "BIGINT") + """, src AS (
  SELECT user_id AS uid, max(province_id) AS q FROM order_info WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(uid AS VARCHAR) AS uid, rules.label AS tag_value FROM src LEFT JOIN rules ON src.q = rules.k"""

GENDER_TAG_SQL = "WITH " + _ruled(501, "VARCHAR") + """, src AS (
  SELECT id AS uid, CASE WHEN gender <> '' THEN gender ELSE 'U' END AS q
  FROM dim_user_zip WHERE dt = '9999-12-31')
SELECT CAST(uid AS VARCHAR) AS uid, rules.label AS tag_value FROM src LEFT JOIN rules ON src.q = rules.k"""

COMPUTE_GENDER_TAG_SQL = "SELECT uid, tag_value, '{dt}' AS dt FROM (" + GENDER_TAG_SQL + ")"

BACKFILL_GENDER_TAG_SQL = """
SELECT g.uid, g.tag_value, CAST(d.dt AS VARCHAR) AS dt
FROM (""" + GENDER_TAG_SQL + """) g,
     (SELECT strftime(x, '%Y-%m-%d') AS dt
      FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(x)) d"""

AGE_GROUP_TAG_SQL = "WITH " + _ruled(502, "VARCHAR") + """, src AS (
  SELECT id AS uid, substr(birthday, 3, 1) || '0' AS q FROM dim_user_zip
  WHERE dt = '9999-12-31' AND regexp_matches(birthday, '^[0-9]{{4}}-'))
SELECT CAST(uid AS VARCHAR) AS uid, rules.label AS tag_value FROM src LEFT JOIN rules ON src.q = rules.k"""

ACTIVE_DAYS_TAG_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid, count(DISTINCT CAST(ts AS DATE)) AS tag_value
FROM action_log WHERE user_id IS NOT NULL GROUP BY user_id"""

TOP_CATEGORY_TAG_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid, category AS tag_value FROM (
  SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) AS rn
  FROM action_log WHERE user_id IS NOT NULL AND page_id = 'good_detail' AND category IS NOT NULL
  GROUP BY user_id, category) WHERE rn = 1"""

CONSUME_LEVEL_TAG_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid,
       CASE WHEN sum(total_amount) >= 5000 THEN 'high' WHEN sum(total_amount) >= 1000 THEN 'mid'
            ELSE 'low' END AS tag_value
FROM order_info WHERE user_id IS NOT NULL AND order_status IN ('1002', '1004') GROUP BY user_id"""

TAG_LONG_FORM_SQL = """
SELECT uid, tag_code, tag_value FROM tag_rows
WHERE tag_code = (SELECT lower(tag_code) FROM tag_info WHERE id = {tag_id}) AND dt = '{dt}'"""


def _unmatched(task_id: int, raw_type: str, source: str) -> str:
    return f"""
SELECT CAST({task_id} AS BIGINT) AS task_id, CAST(q AS VARCHAR) AS raw_value, count(*) AS rows,
       count(DISTINCT uid) AS users
FROM ({source}) s
WHERE q IS NULL OR q NOT IN (
  SELECT TRY_CAST(r.query_value AS {raw_type}) FROM task_tag_rule r JOIN tag_info g ON g.id = r.sub_tag_id
  WHERE r.task_id = {task_id} AND TRY_CAST(r.query_value AS {raw_type}) IS NOT NULL)
GROUP BY 2"""


# The example catalog's ruled tasks, their raw values written for DuckDB.
UNMATCHED_RAW_VALUES_SQL = " UNION ALL ".join([
    _unmatched(501, "VARCHAR", "SELECT id AS uid, CASE WHEN gender <> '' THEN gender ELSE 'U' END AS q "
                               "FROM dim_user_zip WHERE dt = '9999-12-31'"),
    _unmatched(502, "VARCHAR", "SELECT id AS uid, substr(birthday, 3, 1) || '0' AS q FROM dim_user_zip "
                               "WHERE dt = '9999-12-31' AND regexp_matches(birthday, '^[0-9]{{4}}-')"),
    _unmatched(503, "VARCHAR", "SELECT id AS uid, user_level AS q FROM dim_user_zip WHERE dt = '9999-12-31'"),
    _unmatched(507, "VARCHAR", "SELECT user_id AS uid, payment_way AS q FROM ("
                               "SELECT user_id, payment_way, row_number() OVER (PARTITION BY user_id "
                               "ORDER BY count(*) DESC, payment_way) AS rn FROM order_info "
                               "WHERE user_id IS NOT NULL AND payment_way IS NOT NULL "
                               "GROUP BY user_id, payment_way) WHERE rn = 1"),
    _unmatched(510, "VARCHAR", "SELECT user_id AS uid, lower(split_part(trim(arg_max(os, ts)), ' ', 1)) AS q "
                               "FROM action_log WHERE user_id IS NOT NULL GROUP BY user_id"),
    _unmatched(511, "BIGINT", "SELECT user_id AS uid, max(province_id) AS q FROM order_info "
                              "WHERE user_id IS NOT NULL GROUP BY user_id"),
])


def _mapped(task_id: int, raw_type: str, source: str) -> str:
    return "WITH " + _ruled(task_id, raw_type) + f""", src AS ({source})
SELECT CAST(uid AS VARCHAR) AS uid, rules.label AS tag_value FROM src LEFT JOIN rules ON src.q = rules.k"""


# Every enabled tag of the example catalog as (code, rows of uid and value), written for DuckDB.
_CURRENT = "FROM dim_user_zip WHERE dt = '9999-12-31'"
EXAMPLE_TAGS = (
    ("tg_base_gender", GENDER_TAG_SQL),
    ("tg_base_age_group", AGE_GROUP_TAG_SQL),
    ("tg_base_user_level", _mapped(503, "VARCHAR", f"SELECT id AS uid, user_level AS q {_CURRENT}")),
    ("tg_trade_order_count", ORDER_COUNT_TAG_SQL),
    ("tg_trade_avg_amount", AVG_ORDER_AMOUNT_TAG_SQL),
    ("tg_trade_last_order_date", LAST_ORDER_DATE_TAG_SQL),
    ("tg_trade_pay_way", _mapped(507, "VARCHAR", "SELECT user_id AS uid, payment_way AS q FROM ("
                                 "SELECT user_id, payment_way, row_number() OVER (PARTITION BY user_id "
                                 "ORDER BY count(*) DESC, payment_way) AS rn FROM order_info "
                                 "WHERE user_id IS NOT NULL AND payment_way IS NOT NULL "
                                 "GROUP BY user_id, payment_way) WHERE rn = 1")),
    ("tg_behavior_active_days", ACTIVE_DAYS_TAG_SQL),
    ("tg_behavior_top_category", TOP_CATEGORY_TAG_SQL),
    ("tg_behavior_os", _mapped(510, "VARCHAR", "SELECT user_id AS uid, "
                               "lower(split_part(trim(arg_max(os, ts)), ' ', 1)) AS q "
                               "FROM action_log WHERE user_id IS NOT NULL GROUP BY user_id")),
    ("tg_trade_province", PROVINCE_ZONE_SQL),
    ("tg_trade_consume_level", CONSUME_LEVEL_TAG_SQL),
    ("tg_behavior_cart_adds", "SELECT CAST(user_id AS VARCHAR) AS uid, count(*) AS tag_value FROM action_log "
                              "WHERE user_id IS NOT NULL AND action_id = 'cart_add' GROUP BY user_id"),
    ("tg_base_signup_date", f"SELECT CAST(id AS VARCHAR) AS uid, strftime(create_time, '%Y-%m-%d') AS tag_value "
                            f"{_CURRENT}"),
    ("tg_behavior_favor_count", "SELECT CAST(user_id AS VARCHAR) AS uid, count(*) AS tag_value FROM action_log "
                                "WHERE user_id IS NOT NULL AND action_id = 'favor_add' GROUP BY user_id"),
)

COMPUTE_ALL_TAGS_SQL = " UNION ALL ".join(
    f"SELECT uid, '{code}' AS tag_code, CAST(tag_value AS VARCHAR) AS tag_value, '{{dt}}' AS dt FROM ({sql})"
    for code, sql in EXAMPLE_TAGS)

DAILY_PROFILE_SQL = "SELECT uid, " + ", ".join(
    f"max(CASE WHEN tag_code = '{code}' THEN tag_value END) AS {code}" for code, _ in EXAMPLE_TAGS
) + " FROM (" + COMPUTE_ALL_TAGS_SQL + ") GROUP BY uid"


def tag_change_preview(spark: SparkSession, base: str, task_id: int, dt: str, more_rules: tuple[tuple[str, int], ...] = (),
                       task_sql: str | None = None) -> DataFrame:
    """How many users would move from which value of a tag to which, if its rules or SQL changed; nothing is written.

    ``more_rules`` are pairs of a raw value and a label's tag id, and come after all stored rules.
    """
    snap = open_catalog(spark, base)
    tag = definition_for_task(snap, task_id)
    changed = replace(tag, task_sql=task_sql or tag.task_sql)
    with_warehouse(spark, base, spark.createDataFrame([(tag.task_sql,), (changed.task_sql,)], "task_sql string"))
    last = snap.rules.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = spark.createDataFrame([(last + 1 + k, tag.tag_id, task_id, value, label) for k, (value, label) in enumerate(more_rules)],
                                  snap.rules.schema)
    values = [jobs.tag_rows_for_day(spark, cat, definition, dt).groupBy("uid")
              .agg(F.max(F.col("tag_value").cast("string")).alias(name))
              for cat, definition, name in ((snap, tag, "old_value"), (replace(snap, rules=snap.rules.unionByName(added)), changed, "new_value"))]
    return values[0].join(values[1], "uid", "full").groupBy("old_value", "new_value").agg(F.count("*").alias("users"))


def computed_tag(spark: SparkSession, base: str, tag: TagDef, dt: str, store: TagStore | None = None,
                 lenient: bool = False) -> DataFrame:
    """Compute a tag that no catalog holds yet, store it for one day and return the stored rows."""
    snap = open_catalog(spark, base)
    with_warehouse(spark, base, spark.createDataFrame([(tag.task_sql,)], "task_sql string"))
    store = store or new_store(spark)
    return store.read_day(jobs.store_tag_day(spark, snap, store, tag, dt, lenient), dt)


# Paid and shipped totals outgrow four digits before the point.
TOTAL_SPEND = TagDef(tag_id=0, tag_code="TG_TRADE_TOTAL_SPEND", tag_name="total spend", value_type="2", task_id=0, task_sql="""
SELECT current.user_id AS uid, sum(current.total_amount) AS query_value
FROM (SELECT max_by(struct(user_id, order_status, total_amount),
                    struct(coalesce(operate_time, create_time), dt, order_status, total_amount, user_id)) AS current
      FROM order_info GROUP BY id)
WHERE current.user_id IS NOT NULL AND current.order_status IN ('1002', '1004') GROUP BY current.user_id""",
                     task_status="1", precision=(26, 2))


def total_spend_tag(spark: SparkSession, base: str, dt: str, store: TagStore | None = None) -> DataFrame:
    """Each buyer's total spend, taken through the tag table, a profile and the decimal index without rounding."""
    store = store or new_store(spark)
    rows = computed_tag(spark, base, TOTAL_SPEND, dt, store)
    jobs.build_indexes(store, jobs.merge_profile(store, [TOTAL_SPEND], dt), [TOTAL_SPEND], dt)
    return rows.select("uid", "tag_value")


QUIET_DAYS = TagDef(tag_id=0, tag_code="TG_TRADE_QUIET_DAYS", tag_name="days since the last order", value_type="1", task_id=0,
                    task_sql="""
SELECT u.member AS uid, datediff(:dt, max(o.day)) AS query_value
FROM (SELECT DISTINCT try_cast(uid AS bigint) AS member FROM tag_rows
      WHERE dt = :dt AND tag_code = 'tg_trade_consume_level' AND tag_value = 'high' AND uid RLIKE '^[0-9]+$') u
LEFT JOIN (SELECT DISTINCT user_id, to_date(create_time) AS day FROM order_info) o ON o.user_id = u.member AND o.day <= :dt
WHERE u.member IS NOT NULL GROUP BY u.member""", task_status="1")


def tag_over_any_table(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Days since the last order of high spenders, a tag whose SQL reads stored tag values too."""
    return computed_tag(spark, base, QUIET_DAYS, dt).select("uid", "tag_value", "dt")


VIP = TagDef(tag_id=0, tag_code="TG_MIX_VIP", tag_name="loyal buyer with spend", value_type="3", task_id=0, task_sql="""
SELECT DISTINCT l.uid, 'vip' AS query_value FROM tg_mix_loyal l JOIN tg_trade_consume_level s ON s.uid = l.uid
WHERE l.tag_value = 'yes' AND s.tag_value IN ('mid', 'high')""", task_status="1")
LOYAL = TagDef(tag_id=0, tag_code="TG_MIX_LOYAL", tag_name="loyal buyer", value_type="3", task_id=0, task_sql="""
SELECT DISTINCT o.uid, 'yes' AS query_value FROM tg_trade_order_count o JOIN tg_behavior_active_days a ON a.uid = o.uid
WHERE o.tag_value >= 5 AND a.tag_value >= 10""", task_status="1")


def chained_tags(spark: SparkSession, base: str, dt: str, tags: tuple[TagDef, ...] = (VIP, LOYAL),
                 store: TagStore | None = None) -> DataFrame:
    """Compute tags that combine others, each after the tags it reads, and return their stored rows in long form."""
    snap, store = open_catalog(spark, base), store or new_store(spark)
    with_warehouse(spark, base, snap.tasks.select("task_sql").unionByName(
        spark.createDataFrame([(t.task_sql,) for t in tags], "task_sql string")))
    jobs.compute_tags(spark, snap, store, list(tags), enabled_defs(snap), dt)
    return jobs.stored_long_rows(store, list(tags), dt).select("uid", "tag_code", "tag_value", "dt")


TOTAL_SPEND_TAG_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS tag_value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(operate_time, create_time) DESC, dt DESC,
    order_status DESC NULLS LAST, total_amount DESC NULLS LAST, user_id DESC NULLS LAST) AS place FROM order_info)
WHERE place = 1 AND user_id IS NOT NULL AND order_status IN ('1002', '1004') GROUP BY user_id"""

QUIET_DAYS_TAG_SQL = """
WITH users AS (SELECT DISTINCT CAST(uid AS BIGINT) AS member FROM tag_rows
  WHERE dt = '{dt}' AND tag_code = 'tg_trade_consume_level' AND tag_value = 'high' AND regexp_full_match(uid, '[0-9]+'))
SELECT CAST(member AS VARCHAR) AS uid, DATE '{dt}' - max(CAST(create_time AS DATE)) AS tag_value, '{dt}' AS dt
FROM users LEFT JOIN order_info ON user_id = member AND CAST(create_time AS DATE) <= DATE '{dt}' GROUP BY member"""

CHAINED_TAGS_SQL = """
WITH loyal AS (SELECT DISTINCT o.uid FROM (""" + ORDER_COUNT_TAG_SQL + """) o JOIN (""" + ACTIVE_DAYS_TAG_SQL + """) a USING (uid)
  WHERE o.tag_value >= 5 AND a.tag_value >= 10)
SELECT uid, 'tg_mix_loyal' AS tag_code, 'yes' AS tag_value, '{dt}' AS dt FROM loyal
UNION ALL SELECT DISTINCT uid, 'tg_mix_vip', 'vip', '{dt}' FROM loyal JOIN (""" + CONSUME_LEVEL_TAG_SQL + """) s USING (uid)
WHERE s.tag_value IN ('mid', 'high')"""

# For the gender task and rules that map 'm' and 'X' too.
GENDER_CHANGE_PREVIEW_SQL = """
WITH stored AS (SELECT uid, max(tag_value) AS v FROM (""" + GENDER_TAG_SQL + """) GROUP BY uid),
raw AS (SELECT CAST(id AS VARCHAR) AS uid, gender FROM dim_user_zip WHERE dt = '9999-12-31'),
changed AS (SELECT s.uid, greatest(v, (SELECT max(g.tag_name) FROM raw r JOIN tag_info g
    ON g.id = CASE r.gender WHEN 'm' THEN {m} WHEN 'X' THEN {x} END WHERE r.uid = s.uid)) AS v FROM stored s)
SELECT s.v AS old_value, c.v AS new_value, count(*) AS users FROM stored s JOIN changed c USING (uid) GROUP BY ALL"""
