"""Warehouse jobs: the user dimension, order state, log activity and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import activity as ACT
from tagloom.operators import dimension as DIM
from tagloom.operators import orders as ORD
from tagloom.plans.user_history import merge_user_records, user_dimension
from tagloom.session import fresh_dir
from tagloom.sources.warehouse import read_table


def current_rows_filter(spark: SparkSession, base: str) -> DataFrame:
    """Current versions of the user dimension, unchanged."""
    return DIM.current_rows(read_table(spark, base, "dim_user_zip")) \
        .select("id", "gender", "user_level", "birthday", "dt")


def default_if_blank(spark: SparkSession, base: str, default: str = "U") -> DataFrame:
    """Current users' gender with blank or NULL replaced by a default."""
    return DIM.gender_or_default(read_table(spark, base, "dim_user_zip"), default)


def dim_user_current(spark: SparkSession, base: str) -> DataFrame:
    """One clean current row per user."""
    return DIM.dim_user_current(read_table(spark, base, "dim_user_zip"))


def dim_user_as_of(spark: SparkSession, base: str, day: str) -> DataFrame:
    """The dimension as it was on ``day``."""
    return DIM.dim_user_as_of(read_table(spark, base, "dim_user_zip"), day)


def dim_user_changes(spark: SparkSession, base: str) -> DataFrame:
    """Changes of gender and member level between consecutive versions."""
    return DIM.dim_user_changes(read_table(spark, base, "dim_user_zip"))


def ingest_dim_user_zip(spark: SparkSession, base: str) -> DataFrame:
    """Broken version chains of the dimension."""
    return DIM.dim_user_problems(read_table(spark, base, "dim_user_zip"))


def merge_user_changes(spark: SparkSession, base: str, first_load: str, output: str | None = None) -> DataFrame:
    """Build the user dimension from changed records: all until a day in one load, then each later day in its own."""
    changes = read_table(spark, base, "dim_user_zip").drop("end_date", "dt")
    path, day = output or fresh_dir(spark, "users"), F.col("start_date")
    merge_user_records(changes.where(day <= first_load), path)
    later = [r[0] for r in changes.where(day > first_load).select(day).distinct().orderBy(day).collect()]
    for load in later:
        merge_user_records(changes.where(day == load), path)
    return user_dimension(spark, path).select("id", "gender", "user_level", "birthday", "start_date", "end_date", "dt")


def signup_to_first_order(spark: SparkSession, base: str) -> DataFrame:
    """Days from signup to first order per user."""
    dim = DIM.current_rows(read_table(spark, base, "dim_user_zip")) \
        .groupBy("id").agg(F.min("create_time").alias("signup_time"))
    first = ORD.first_orders(read_table(spark, base, "order_info")).withColumnRenamed("user_id", "id")
    return dim.join(first, "id").select(
        "id", "signup_time", "first_order_time",
        F.datediff(F.to_date("first_order_time"), F.to_date("signup_time")).cast("int").alias("days"))


def order_latest_state(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Merge the order loads into the order table (a new one by default) and return one current row per order."""
    return ORD.merge_loads(read_table(spark, base, "order_info"), output or fresh_dir(spark, "orders"))


def repurchase_interval_tag(spark: SparkSession, base: str) -> DataFrame:
    """Average days between consecutive orders per repeat buyer."""
    return ORD.repurchase_interval(read_table(spark, base, "order_info"))


def rfm_scores(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """Recency, frequency and monetary scores of buying users as of a day."""
    return ORD.rfm_scores(ORD.order_latest_state(read_table(spark, base, "order_info")), as_of)


def approx_amount_quantiles(spark: SparkSession, base: str,
                            quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of current order amounts."""
    return ORD.amount_quantiles(ORD.order_latest_state(read_table(spark, base, "order_info")), quantiles)


def action_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The action log without exact repeated rows."""
    return ACT.dedup(read_table(spark, base, "action_log")) \
        .select("mid", "user_id", "page_id", "action_id", "ts", "dt")


def user_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    return ACT.user_activity_daily(read_table(spark, base, "action_log"))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return ACT.user_sessions(read_table(spark, base, "action_log"))


def page_funnel(spark: SparkSession, base: str) -> DataFrame:
    return ACT.page_funnel(read_table(spark, base, "action_log"))


def top_search_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return ACT.top_search_keywords(read_table(spark, base, "action_log"), k)


def cart_abandon_tag(spark: SparkSession, base: str) -> DataFrame:
    return ACT.cart_abandonment(read_table(spark, base, "action_log"))


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return ACT.late_rows(read_table(spark, base, "action_log"), read_table(spark, base, "order_info"))


def identity_stitch(spark: SparkSession, base: str) -> DataFrame:
    return ACT.identity_components(read_table(spark, base, "action_log"))


def anonymous_log_owner(spark: SparkSession, base: str) -> DataFrame:
    """The log with an owner for every row whose device has a login."""
    log = read_table(spark, base, "action_log").select("mid", "user_id", "page_id", "action_id", "ts", "dt")
    return ACT.log_owners(log)


def last_week_tags(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour tags over the last seven days, for every day of the log at once."""
    return ACT.last_week_tags(read_table(spark, base, "action_log"))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users active again, by their first active day and the days since."""
    return ACT.user_retention(read_table(spark, base, "action_log"))


# Expected results as SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return; the tests compare each job with it.

CURRENT_ROWS_FILTER_SQL = """
SELECT id, gender, user_level, birthday, dt FROM dim_user_zip WHERE dt = '9999-12-31'"""

DEFAULT_IF_BLANK_SQL = """
SELECT id, coalesce(nullif(gender, ''), 'U') AS gender_value FROM dim_user_zip WHERE dt = '9999-12-31'"""

MERGE_USER_CHANGES_SQL = """
SELECT id, gender, user_level, birthday, start_date, coalesce(before_next, '9999-12-31') AS end_date,
       coalesce(before_next, '9999-12-31') AS dt
FROM (SELECT *, strftime(CAST(lead(start_date) OVER (PARTITION BY id ORDER BY start_date) AS DATE) - 1, '%Y-%m-%d') AS before_next
      FROM (SELECT *, row_number() OVER (PARTITION BY id, start_date ORDER BY operate_time DESC NULLS LAST,
              gender DESC NULLS LAST, user_level DESC NULLS LAST, birthday DESC NULLS LAST) AS place FROM dim_user_zip
            WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(start_date AS DATE) IS NOT NULL)
      WHERE place = 1)"""

DIM_USER_CURRENT_SQL = """
SELECT id, login_name,
       CASE WHEN g IN ('M', 'F', 'U') THEN g END AS gender,
       nullif(trim(user_level), '') AS user_level, birthday, create_time
FROM (
  SELECT *, coalesce(nullif(upper(trim(gender)), ''), 'U') AS g
  FROM (SELECT DISTINCT * FROM dim_user_zip WHERE dt = '9999-12-31')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_date DESC NULLS LAST,
                                                      operate_time DESC NULLS LAST) = 1)"""

DIM_USER_AS_OF_SQL = """
SELECT id, gender, user_level, start_date, end_date FROM (
  SELECT DISTINCT id, gender, user_level, start_date, end_date FROM dim_user_zip
  WHERE start_date <= '{day}' AND end_date >= '{day}')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_date DESC, end_date DESC) = 1"""

DIM_USER_CHANGES_SQL = """
WITH v AS (
  SELECT id, start_date, gender, user_level,
         lag(gender) OVER w AS old_gender, lag(user_level) OVER w AS old_level,
         row_number() OVER w AS rn
  FROM (SELECT DISTINCT * FROM dim_user_zip) WINDOW w AS (PARTITION BY id ORDER BY start_date, end_date))
SELECT id, start_date AS change_date, 'gender' AS column_name, old_gender AS old_value, gender AS new_value
FROM v WHERE rn > 1 AND gender IS DISTINCT FROM old_gender
UNION ALL
SELECT id, start_date, 'user_level', old_level, user_level
FROM v WHERE rn > 1 AND user_level IS DISTINCT FROM old_level"""

SIGNUP_TO_FIRST_ORDER_SQL = """
WITH s AS (SELECT id, min(create_time) AS signup_time FROM dim_user_zip WHERE dt = '9999-12-31' GROUP BY id),
f AS (SELECT user_id AS id, min(create_time) AS first_order_time FROM order_info
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT s.id, signup_time, first_order_time,
       CAST(date_diff('day', CAST(signup_time AS DATE), CAST(first_order_time AS DATE)) AS INTEGER) AS days
FROM s JOIN f ON s.id = f.id"""

ORDER_LATEST_STATE_SQL = """
SELECT id, user_id, order_status, total_amount, create_time, operate_time, dt FROM order_info
QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(operate_time, create_time) DESC, dt DESC) = 1"""

REPURCHASE_INTERVAL_SQL = """
SELECT user_id, count(DISTINCT id) AS orders,
       (epoch(max(create_time)) - epoch(min(create_time))) / 86400.0 / (count(DISTINCT id) - 1) AS avg_gap_days
FROM order_info WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT id) >= 2"""

RFM_SCORES_SQL = """
WITH latest AS (""" + ORDER_LATEST_STATE_SQL + """),
u AS (
  SELECT user_id,
         CAST(date_diff('day', CAST(max(create_time) AS DATE), DATE '{as_of}') AS INTEGER) AS recency_days,
         count(DISTINCT id) AS frequency,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS monetary
  FROM latest WHERE user_id IS NOT NULL AND order_status IN ('1002', '1004') GROUP BY user_id),
s AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, user_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary, user_id) AS INTEGER) AS m_score
  FROM u)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s"""

ACTION_LOG_DEDUP_SQL = """
SELECT mid, user_id, page_id, action_id, ts, dt FROM (SELECT DISTINCT * FROM action_log)"""

USER_ACTIVITY_DAILY_SQL = """
SELECT user_id, CAST(ts AS DATE) AS event_day, count(*) AS page_views, count(action_id) AS actions,
       count(DISTINCT mid) AS devices, CAST(coalesce(sum(during_time), 0) AS BIGINT) AS during_ms
FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL GROUP BY 1, 2"""

USER_SESSIONS_SQL = """
WITH r AS (SELECT user_id, ts, page_id FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(DISTINCT page_id) AS pages
FROM n GROUP BY user_id, k"""

PAGE_FUNNEL_SQL = """
WITH r AS (SELECT user_id, CAST(ts AS DATE) AS event_day, page_id, ts
           FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL),
t1 AS (SELECT user_id, event_day, min(ts) AS t FROM r WHERE page_id = 'home' GROUP BY 1, 2),
t2 AS (SELECT r.user_id, r.event_day, min(r.ts) AS t FROM r JOIN t1 USING (user_id, event_day)
       WHERE r.page_id = 'good_detail' AND r.ts >= t1.t GROUP BY 1, 2),
t3 AS (SELECT r.user_id, r.event_day, min(r.ts) AS t FROM r JOIN t2 USING (user_id, event_day)
       WHERE r.page_id = 'cart' AND r.ts >= t2.t GROUP BY 1, 2),
t4 AS (SELECT r.user_id, r.event_day, min(r.ts) AS t FROM r JOIN t3 USING (user_id, event_day)
       WHERE r.page_id = 'trade' AND r.ts >= t3.t GROUP BY 1, 2),
t5 AS (SELECT r.user_id, r.event_day, min(r.ts) AS t FROM r JOIN t4 USING (user_id, event_day)
       WHERE r.page_id = 'payment' AND r.ts >= t4.t GROUP BY 1, 2),
steps AS (SELECT * FROM (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'), (5, 'payment'))
          v(step, page_id)),
reached AS (
  SELECT event_day, 1 AS step FROM t1 UNION ALL SELECT event_day, 2 FROM t2
  UNION ALL SELECT event_day, 3 FROM t3 UNION ALL SELECT event_day, 4 FROM t4
  UNION ALL SELECT event_day, 5 FROM t5)
SELECT d.event_day, CAST(s.step AS INTEGER) AS step, s.page_id,
       (SELECT count(*) FROM reached x WHERE x.event_day = d.event_day AND x.step = s.step) AS users
FROM (SELECT DISTINCT event_day FROM r) d, steps s"""

# Java's Unicode white space (the (?U)\\s class): ASCII controls 9-13, space, U+0085 and Unicode spaces.
TOP_SEARCH_KEYWORDS_SQL = """
WITH w AS (
  SELECT CAST(ts AS DATE) AS event_day, mid,
         lower(trim(regexp_replace(item, '[\\t\\n\\x0B\\f\\r \\x{{85}}\\p{{Z}}]+', ' ', 'g'))) AS keyword
  FROM (SELECT DISTINCT * FROM action_log)
  WHERE page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL),
c AS (SELECT event_day, keyword, count(*) AS searches, count(DISTINCT mid) AS devices
      FROM w WHERE keyword <> '' GROUP BY 1, 2)
SELECT event_day, CAST(rank AS INTEGER) AS rank, keyword, searches, devices FROM (
  SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY searches DESC, keyword) AS rank FROM c)
WHERE rank <= {k}"""

CART_ABANDON_SQL = """
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL),
c AS (SELECT user_id, ts FROM r WHERE action_id = 'cart_add'),
s AS (SELECT user_id, ts FROM r WHERE action_id = 'order_submit')
SELECT user_id, count(*) AS cart_adds,
       sum(CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.user_id = c.user_id AND s.ts > c.ts
                               AND s.ts <= c.ts + INTERVAL 24 HOUR) THEN 0 ELSE 1 END) AS abandoned
FROM c GROUP BY user_id"""

LATE_ROWS_SQL = """
WITH x AS (
  SELECT 'action_log' AS table_name, CAST(ts AS DATE) AS event_day, dt FROM action_log
  UNION ALL
  SELECT 'order_info', CAST(create_time AS DATE), dt FROM order_info
  WHERE operate_time IS NULL OR CAST(operate_time AS DATE) = CAST(create_time AS DATE))
SELECT table_name, event_day, CAST(date_diff('day', event_day, CAST(dt AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS rows
FROM x WHERE date_diff('day', event_day, CAST(dt AS DATE)) > 0 GROUP BY 1, 2, 3"""

INGEST_DIM_USER_ZIP_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM dim_user_zip)),
per_id AS (
  SELECT id, count(*) AS all_rows,
         count(*) FILTER (WHERE dt = '9999-12-31') AS cur,
         count(*) FILTER (WHERE dt IS DISTINCT FROM end_date) AS mismatch,
         count(*) FILTER (WHERE dt = '9999-12-31' AND NOT coalesce(
             regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND TRY_CAST(birthday AS DATE) IS NOT NULL, false)) AS bad_birthday
  FROM r GROUP BY id),
ov AS (
  SELECT a.id, count(DISTINCT a.rid) AS n FROM r a JOIN r b
    ON a.id = b.id AND a.rid <> b.rid AND a.start_date <= b.end_date AND b.start_date <= a.end_date
  GROUP BY a.id)
SELECT id, 'no_current' AS problem, all_rows AS rows FROM per_id WHERE cur = 0
UNION ALL SELECT id, 'many_current', cur FROM per_id WHERE cur > 1
UNION ALL SELECT id, 'dt_mismatch', mismatch FROM per_id WHERE mismatch > 0
UNION ALL SELECT id, 'bad_birthday', bad_birthday FROM per_id WHERE bad_birthday > 0
UNION ALL SELECT id, 'overlap', n FROM ov"""

# Connected components by a recursive closure over users that share a device.
IDENTITY_STITCH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT mid, user_id FROM action_log WHERE user_id IS NOT NULL),
uu AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b ON a.mid = b.mid),
lab(u, label) AS (
  SELECT u, v FROM uu
  UNION
  SELECT uu.u, lab.label FROM lab JOIN uu ON uu.v = lab.u
),
ul AS (SELECT u AS user_id, min(label) AS identity_id FROM lab GROUP BY u)
SELECT 'mid' AS node_type, m.mid AS node, (SELECT min(ul.identity_id) FROM e JOIN ul USING (user_id) WHERE e.mid = m.mid) AS identity_id
FROM (SELECT DISTINCT mid FROM action_log) m
UNION ALL
SELECT 'user', CAST(user_id AS VARCHAR), identity_id FROM ul"""

ANONYMOUS_LOG_OWNER_SQL = """
WITH logins AS (
  SELECT mid, ts, min(user_id) AS who FROM action_log WHERE user_id IS NOT NULL GROUP BY mid, ts),
earliest AS (SELECT mid, arg_min(who, ts) AS who FROM logins GROUP BY mid)
SELECT a.mid, a.user_id, a.page_id, a.action_id, a.ts, a.dt, coalesce(a.user_id, l.who, e.who) AS owner_id
FROM action_log a ASOF LEFT JOIN logins l ON a.mid = l.mid AND a.ts >= l.ts LEFT JOIN earliest e ON a.mid = e.mid"""

USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM action_log WHERE user_id IS NOT NULL),
seen AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM days),
cohorts AS (SELECT first_day, count(DISTINCT user_id) AS cohort_users FROM seen GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, cohort_users, count(*) AS active_users
FROM seen JOIN cohorts USING (first_day) GROUP BY ALL"""

LAST_WEEK_TAGS_SQL = """
WITH l AS (SELECT *, CAST(ts AS DATE) AS seen FROM action_log WHERE user_id IS NOT NULL),
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series((SELECT min(seen) FROM l), (SELECT max(seen) FROM l), INTERVAL 1 DAY) t(x))
SELECT user_id, day, count(DISTINCT seen) AS active_days, count(DISTINCT mid) AS devices, count(DISTINCT category) AS categories,
       count(DISTINCT item) FILTER (item_type = 'sku_id') AS items
FROM l JOIN days ON seen BETWEEN day - 6 AND day GROUP BY user_id, day"""
