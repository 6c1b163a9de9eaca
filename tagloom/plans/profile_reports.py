"""Profile jobs over the stored tag rows of a warehouse folder.

Every function takes the session and the folder holding the tables, plus the
job's own parameters, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.operators import profile as P
from tagloom.operators.index import with_member
from tagloom.plans import history, jobs
from tagloom.plans.context import enabled_codes, new_store, open_catalog, profile_codes, stored_tags
from tagloom.session import cut_lineage, fresh_dir


def tag_union(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Distinct (uid, tag_value, tag_code) of the day's enabled tags."""
    codes = enabled_codes(spark, base)
    return P.tag_union(P.tag_day(stored_tags(spark, base), dt, codes))


def tag_conflict_max(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """One value per (uid, enabled tag) for the day: the greatest in string order."""
    codes = enabled_codes(spark, base)
    return P.tag_conflict_max(P.tag_day(stored_tags(spark, base), dt, codes)) \
        .select("uid", "tag_code", "tag_value")


def profile_pivot(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """The day's wide profile, computed without storing it."""
    codes = enabled_codes(spark, base)
    return jobs.build_profile(stored_tags(spark, base), codes, dt)


def profile_unpivot(spark: SparkSession, base: str, dt: str, keep_missing: bool = False) -> DataFrame:
    """The day's profile back in long form, one row per non-NULL cell."""
    codes = enabled_codes(spark, base)
    wide = jobs.build_profile(stored_tags(spark, base), codes, dt)
    return P.profile_unpivot(wide, codes, keep_missing)


def build_profile(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Build the day's profile, store it as the day's wide table and read it back."""
    snap = open_catalog(spark, base)
    from tagloom.operators.catalog import check_catalog

    check_catalog(snap, runs_sql=False)
    codes = profile_codes(snap)
    store = new_store(spark, "profiles")
    store.write_profile(jobs.build_profile(stored_tags(spark, base), codes, dt), dt)
    return store.read_profile(dt)


def profile_scan(spark: SparkSession, base: str, dt: str, other_days: tuple[str, ...] = ()) -> DataFrame:
    """Store the profiles of ``dt`` and ``other_days``, then read the stored table of ``dt``."""
    snap = open_catalog(spark, base)
    codes = profile_codes(snap)
    store = new_store(spark, "profiles")
    rows = stored_tags(spark, base)
    for day in (*other_days, dt):
        store.write_profile(jobs.build_profile(rows, codes, day), day)
    return store.read_profile(dt)


def profile_day_diff(spark: SparkSession, base: str, old_dt: str, new_dt: str) -> DataFrame:
    """Cells of enabled tags whose value differs between two days' profiles."""
    codes = enabled_codes(spark, base)
    return P.profile_day_diff(stored_tags(spark, base), codes, old_dt, new_dt)


def tag_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per stored day and enabled tag: profile users with a value and their share."""
    codes = enabled_codes(spark, base)
    return P.tag_coverage(stored_tags(spark, base), codes)


def profile_history(spark: SparkSession, base: str, tag_code: str) -> DataFrame:
    """Each user's value of one tag on every stored day, with whether it changed."""
    codes = enabled_codes(spark, base)
    return P.profile_history(stored_tags(spark, base), codes, tag_code)


def value_counts(cells: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct integer members per key over non-NULL cells (uid texts reading as one id merge)."""
    members = with_member(cells.where(F.col("tag_value").isNotNull()), strict=True)
    return members.groupBy(*keys).agg(F.count_distinct("member").alias("users"))


def tag_value_counts(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Users per value of every enabled tag on the day: the audience sizing report."""
    codes = enabled_codes(spark, base)
    cells = P.tag_conflict_max(P.tag_day(stored_tags(spark, base), dt, codes))
    return value_counts(cells, ("tag_code", "tag_value")).select("tag_code", "tag_value", "users")


def tag_value_trend(spark: SparkSession, base: str) -> DataFrame:
    """Users per tag value on every stored day and on the stored day before it."""
    codes = enabled_codes(spark, base)
    rows = stored_tags(spark, base)
    # Small once aggregated, and read twice below: stored once.
    counts = cut_lineage(value_counts(P.all_days_profile_long(rows, codes), ("dt", "tag_code", "tag_value")),
                         "value-counts")
    # One row per stored day, so ordering the days in a single task is cheap.
    days = rows.select("dt").distinct().withColumn("prev_dt", F.lag("dt").over(Window.orderBy("dt")))
    prev = counts.select(F.col("dt").alias("prev_dt"), "tag_code", "tag_value", F.col("users").alias("_prev"))
    return (
        counts.join(days, "dt")
        .join(prev, ["prev_dt", "tag_code", "tag_value"], "left")
        .select("dt", "tag_code", "tag_value", "users",
                F.when(F.col("prev_dt").isNull(), F.lit(None).cast("bigint"))
                .otherwise(F.coalesce("_prev", F.lit(0))).cast("bigint").alias("users_prev"))
    )


def tag_history_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every user's tag values as spans of stored days without a change, merged day by day."""
    cells = P.all_days_profile_long(stored_tags(spark, base), enabled_codes(spark, base))
    store = new_store(spark, "history")
    # One row for each stored day.
    for day in [r[0] for r in stored_tags(spark, base).select("dt").distinct().orderBy("dt").collect()]:
        spans = history.add_day(store, cells.where((F.col("dt") == day) & F.col("tag_value").isNotNull()), day)
    return spans


# Amount bands for decimal tags: lower bound inclusive, upper bound exclusive.
AMOUNT_BANDS = ((0, "0-100"), (100, "100-500"), (500, "500-1000"), (1000, "1000-5000"), (5000, "5000+"))


def band_of(value, bands=AMOUNT_BANDS):
    """The band label of a numeric column; values below the first bound are 'negative'."""
    expr = F.when(value < F.lit(bands[0][0]), F.lit("negative"))
    for (low, label), nxt in zip(bands, list(bands[1:]) + [None]):
        cond = value >= F.lit(low) if nxt is None else (value >= F.lit(low)) & (value < F.lit(nxt[0]))
        expr = expr.when(cond, F.lit(label))
    return expr


def tag_value_bands(spark: SparkSession, base: str, dt: str, tag_code: str) -> DataFrame:
    """Users per amount band of a near-unique decimal tag, so its index stays small."""
    codes = enabled_codes(spark, base)
    cells = P.tag_conflict_max(P.tag_day(stored_tags(spark, base), dt, codes)) \
        .where(F.col("tag_code") == F.lit(tag_code))
    banded = cells.where(F.col("tag_value").isNotNull()).select(
        "uid", band_of(F.col("tag_value").cast("decimal(38,10)")).alias("band"), "tag_value")
    return value_counts(banded, ("band",)).where(F.col("users") > 0).select("band", "users")


def export_profile_files(spark: SparkSession, base: str, dt: str, path: str | None = None) -> DataFrame:
    """Write the day's profile as files sorted by uid text and read the folder back."""
    codes = enabled_codes(spark, base)
    target = path or fresh_dir(spark, "profile-export")
    jobs.export_profile_files(jobs.build_profile(stored_tags(spark, base), codes, dt), target)
    return spark.read.parquet(target)


# Expected results as SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return; the tests compare each job with it.  ``{dt}``
# and similar fields are filled with the job's parameters.

ENABLED_CODES_CTE = """enabled AS (
  SELECT id AS tag_id, lower(tag_code) AS code FROM tag_info
  WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1'))"""

DAY_CELLS_CTE = ENABLED_CODES_CTE + """, cells AS (
  SELECT uid, tag_code, max(tag_value) AS tag_value FROM tag_rows
  WHERE dt = '{dt}' AND tag_code IN (SELECT code FROM enabled) GROUP BY uid, tag_code)"""

ALL_DAYS_CELLS_CTE = ENABLED_CODES_CTE + """, cells AS (
  SELECT dt, uid, tag_code, max(tag_value) AS tag_value FROM tag_rows
  WHERE tag_code IN (SELECT code FROM enabled) GROUP BY dt, uid, tag_code)"""

TAG_UNION_SQL = "WITH " + ENABLED_CODES_CTE + """
SELECT DISTINCT uid, tag_value, tag_code FROM tag_rows
WHERE dt = '{dt}' AND tag_code IN (SELECT code FROM enabled)"""

TAG_CONFLICT_MAX_SQL = "WITH " + DAY_CELLS_CTE + " SELECT uid, tag_code, tag_value FROM cells"

# The wide profile of the example catalog: its fifteen enabled tags in tag id order.
PROFILE_SQL = "WITH " + ENABLED_CODES_CTE + """
SELECT uid,
       max(CASE WHEN tag_code = 'tg_base_gender' THEN tag_value END) AS tg_base_gender,
       max(CASE WHEN tag_code = 'tg_base_age_group' THEN tag_value END) AS tg_base_age_group,
       max(CASE WHEN tag_code = 'tg_base_user_level' THEN tag_value END) AS tg_base_user_level,
       max(CASE WHEN tag_code = 'tg_trade_order_count' THEN tag_value END) AS tg_trade_order_count,
       max(CASE WHEN tag_code = 'tg_trade_avg_amount' THEN tag_value END) AS tg_trade_avg_amount,
       max(CASE WHEN tag_code = 'tg_trade_last_order_date' THEN tag_value END) AS tg_trade_last_order_date,
       max(CASE WHEN tag_code = 'tg_trade_pay_way' THEN tag_value END) AS tg_trade_pay_way,
       max(CASE WHEN tag_code = 'tg_behavior_active_days' THEN tag_value END) AS tg_behavior_active_days,
       max(CASE WHEN tag_code = 'tg_behavior_top_category' THEN tag_value END) AS tg_behavior_top_category,
       max(CASE WHEN tag_code = 'tg_behavior_os' THEN tag_value END) AS tg_behavior_os,
       max(CASE WHEN tag_code = 'tg_trade_province' THEN tag_value END) AS tg_trade_province,
       max(CASE WHEN tag_code = 'tg_trade_consume_level' THEN tag_value END) AS tg_trade_consume_level,
       max(CASE WHEN tag_code = 'tg_behavior_cart_adds' THEN tag_value END) AS tg_behavior_cart_adds,
       max(CASE WHEN tag_code = 'tg_base_signup_date' THEN tag_value END) AS tg_base_signup_date,
       max(CASE WHEN tag_code = 'tg_behavior_favor_count' THEN tag_value END) AS tg_behavior_favor_count
FROM tag_rows WHERE dt = '{dt}' AND tag_code IN (SELECT code FROM enabled)
GROUP BY uid"""

PROFILE_UNPIVOT_SQL = "WITH " + DAY_CELLS_CTE + """
SELECT uid, tag_code, tag_value FROM cells WHERE tag_value IS NOT NULL"""

PROFILE_DAY_DIFF_SQL = "WITH " + ENABLED_CODES_CTE + """, a AS (
  SELECT uid, tag_code, max(tag_value) AS v FROM tag_rows
  WHERE dt = '{old_dt}' AND tag_code IN (SELECT code FROM enabled) GROUP BY uid, tag_code),
b AS (
  SELECT uid, tag_code, max(tag_value) AS v FROM tag_rows
  WHERE dt = '{new_dt}' AND tag_code IN (SELECT code FROM enabled) GROUP BY uid, tag_code)
SELECT coalesce(a.uid, b.uid) AS uid, coalesce(a.tag_code, b.tag_code) AS tag_code,
       a.v AS old_value, b.v AS new_value
FROM a FULL JOIN b ON a.uid = b.uid AND a.tag_code = b.tag_code
WHERE a.v IS DISTINCT FROM b.v"""

TAG_COVERAGE_SQL = "WITH " + ALL_DAYS_CELLS_CTE + """, users AS (
  SELECT dt, count(DISTINCT uid) AS profile_users FROM cells GROUP BY dt)
SELECT u.dt, e.code AS tag_code,
       (SELECT count(*) FROM cells c WHERE c.dt = u.dt AND c.tag_code = e.code
          AND c.tag_value IS NOT NULL) AS users_with_value,
       u.profile_users,
       (SELECT count(*) FROM cells c WHERE c.dt = u.dt AND c.tag_code = e.code
          AND c.tag_value IS NOT NULL) / u.profile_users AS share
FROM users u, enabled e"""

PROFILE_HISTORY_SQL = "WITH " + ALL_DAYS_CELLS_CTE + """, days AS (
  SELECT DISTINCT dt, uid FROM cells),
vals AS (
  SELECT d.uid, d.dt, c.tag_value AS value FROM days d
  LEFT JOIN cells c ON c.dt = d.dt AND c.uid = d.uid AND c.tag_code = '{tag_code}')
SELECT uid, dt, value,
       CASE WHEN row_number() OVER w = 1 THEN NULL
            ELSE value IS DISTINCT FROM lag(value) OVER w END AS changed
FROM vals WINDOW w AS (PARTITION BY uid ORDER BY dt)"""

TAG_VALUE_COUNTS_SQL = "WITH " + DAY_CELLS_CTE + """
SELECT tag_code, tag_value, count(DISTINCT CAST(uid AS BIGINT)) AS users
FROM cells WHERE tag_value IS NOT NULL GROUP BY tag_code, tag_value"""

TAG_VALUE_TREND_SQL = "WITH " + ALL_DAYS_CELLS_CTE + """, counts AS (
  SELECT dt, tag_code, tag_value, count(DISTINCT CAST(uid AS BIGINT)) AS users
  FROM cells WHERE tag_value IS NOT NULL GROUP BY ALL),
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM tag_rows))
SELECT c.dt, c.tag_code, c.tag_value, c.users,
       CASE WHEN d.prev_dt IS NULL THEN NULL ELSE coalesce(p.users, 0) END AS users_prev
FROM counts c JOIN days d ON c.dt = d.dt
LEFT JOIN counts p ON p.dt = d.prev_dt AND p.tag_code = c.tag_code AND p.tag_value = c.tag_value"""

TAG_VALUE_BANDS_SQL = "WITH " + DAY_CELLS_CTE + """, v AS (
  SELECT CAST(uid AS BIGINT) AS member, CAST(tag_value AS DECIMAL(38, 10)) AS x FROM cells
  WHERE tag_code = '{tag_code}' AND tag_value IS NOT NULL)
SELECT CASE WHEN x < 0 THEN 'negative' WHEN x < 100 THEN '0-100' WHEN x < 500 THEN '100-500'
            WHEN x < 1000 THEN '500-1000' WHEN x < 5000 THEN '1000-5000' ELSE '5000+' END AS band,
       count(DISTINCT member) AS users
FROM v GROUP BY 1"""


def tag_freshness(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """Per enabled tag: the last stored day with rows, its row count and the days since ``as_of``."""
    codes = enabled_codes(spark, base)
    rows = stored_tags(spark, base).where(F.col("tag_code").isin(*codes))
    per_day = rows.groupBy("tag_code", "dt").agg(F.count("*").alias("rows"))
    last = per_day.groupBy("tag_code").agg(F.max(F.struct("dt", "rows")).alias("_l"))
    grid = spark.createDataFrame([(c,) for c in codes], "tag_code string")
    return grid.join(last, "tag_code", "left").select(
        "tag_code", F.col("_l.dt").alias("last_day"), F.col("_l.rows").alias("rows_on_last_day"),
        F.datediff(F.lit(as_of).cast("date"), F.col("_l.dt").cast("date")).alias("days_since"))


TAG_FRESHNESS_SQL = "WITH " + ENABLED_CODES_CTE + """,
d AS (SELECT tag_code, dt, count(*) AS rows FROM tag_rows WHERE tag_code IN (SELECT code FROM enabled)
      GROUP BY 1, 2),
l AS (SELECT tag_code, max(dt) AS last_day FROM d GROUP BY 1)
SELECT e.code AS tag_code, l.last_day, d.rows AS rows_on_last_day,
       CAST(date_diff('day', CAST(l.last_day AS DATE), DATE '{as_of}') AS INTEGER) AS days_since
FROM enabled e LEFT JOIN l ON l.tag_code = e.code LEFT JOIN d ON d.tag_code = l.tag_code AND d.dt = l.last_day"""


# Shares below this are raised to it, so a value missing on one day keeps the index finite.
DRIFT_FLOOR = 1e-4


def tag_value_drift(spark: SparkSession, base: str) -> DataFrame:
    """Population stability index of every enabled tag between each stored day and the day before.

    Shares are users per value over users with any value of the tag that day
    (both floored at :data:`DRIFT_FLOOR`); the index sums (p - q) * ln(p / q)
    over the values seen on either day.  A large index flags a tag whose
    distribution jumped, usually a broken task.
    """
    codes = enabled_codes(spark, base)
    rows = stored_tags(spark, base)
    counts = cut_lineage(value_counts(P.all_days_profile_long(rows, codes), ("dt", "tag_code", "tag_value")),
                         "drift-counts")
    totals = counts.groupBy("dt", "tag_code").agg(F.sum("users").alias("_total"))
    shares = counts.join(totals, ["dt", "tag_code"]).select(
        "dt", "tag_code", "tag_value", (F.col("users") / F.col("_total")).alias("share"))
    # One row per stored day, so ordering the days in a single task is cheap.
    days = rows.select("dt").distinct().withColumn("prev_dt", F.lag("dt").over(Window.orderBy("dt"))) \
        .where(F.col("prev_dt").isNotNull())
    now = shares.join(days, "dt").select("dt", "prev_dt", "tag_code", "tag_value", F.col("share").alias("p"))
    before = shares.select(F.col("dt").alias("prev_dt"), "tag_code", "tag_value", F.col("share").alias("q"))
    pairs = now.join(before, ["prev_dt", "tag_code", "tag_value"], "full")
    # Values only seen on the previous day take their day from the day list.
    pairs = pairs.join(days.select(F.col("prev_dt"), F.col("dt").alias("_next")), "prev_dt", "left") \
        .withColumn("dt", F.coalesce("dt", "_next")).where(F.col("dt").isNotNull())
    p = F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(DRIFT_FLOOR))
    q = F.greatest(F.coalesce("q", F.lit(0.0)), F.lit(DRIFT_FLOOR))
    return pairs.groupBy("dt", "tag_code").agg(
        F.sum((p - q) * F.log(p / q)).alias("psi"), F.count("*").cast("int").alias("values"))


TAG_VALUE_DRIFT_SQL = "WITH " + ALL_DAYS_CELLS_CTE + """, counts AS (
  SELECT dt, tag_code, tag_value, count(DISTINCT CAST(uid AS BIGINT)) AS users
  FROM cells WHERE tag_value IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT dt, tag_code, tag_value, users / sum(users) OVER (PARTITION BY dt, tag_code) AS share FROM counts),
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM tag_rows)),
keys AS (
  SELECT DISTINCT d.dt, d.prev_dt, s.tag_code, s.tag_value
  FROM days d JOIN shares s ON s.dt IN (d.dt, d.prev_dt) WHERE d.prev_dt IS NOT NULL),
pairs AS (
  SELECT k.dt, k.tag_code, k.tag_value,
         greatest(coalesce(a.share, 0), 0.0001) AS p, greatest(coalesce(b.share, 0), 0.0001) AS q
  FROM keys k
  LEFT JOIN shares a ON a.dt = k.dt AND a.tag_code = k.tag_code AND a.tag_value = k.tag_value
  LEFT JOIN shares b ON b.dt = k.prev_dt AND b.tag_code = k.tag_code AND b.tag_value = k.tag_value)
SELECT dt, tag_code, sum((p - q) * ln(p / q)) AS psi, CAST(count(*) AS INTEGER) AS "values"
FROM pairs GROUP BY dt, tag_code"""

TAG_HISTORY_SPANS_SQL = "WITH " + ALL_DAYS_CELLS_CTE + """,
days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS place, max(dt) OVER () AS last FROM (SELECT DISTINCT dt FROM tag_rows)),
runs AS (
  SELECT c.*, last, place - row_number() OVER (PARTITION BY uid, tag_code, tag_value ORDER BY dt) AS run
  FROM cells c JOIN days USING (dt) WHERE tag_value IS NOT NULL)
SELECT uid, tag_code, tag_value, min(dt) AS start_date, CASE WHEN max(dt) = last THEN '9999-12-31' ELSE max(dt) END AS end_date
FROM runs GROUP BY uid, tag_code, tag_value, run, last"""
