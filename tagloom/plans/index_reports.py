"""Index and audience jobs over the stored tag rows of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.values import BUCKET_SIZE, bucket_of, member_of
from tagloom.operators import audience as A
from tagloom.operators import index as X
from tagloom.operators import profile as P
from tagloom.operators.catalog import check_catalog, enabled_defs
from tagloom.plans import jobs
from tagloom.plans.context import enabled_codes, new_store, open_catalog, stored_tags
from tagloom.plans.profile_reports import ALL_DAYS_CELLS_CTE, DAY_CELLS_CTE, value_counts
from tagloom.plans.storage import TagStore
from tagloom.session import cut_lineage, fresh_dir

# HyperLogLog sketch size (log2 of registers): about 1.6% relative standard error.
SKETCH_LG_K = 12


def profile_cells(spark: SparkSession, base: str, dt: str, only: set[str] | None = None) -> DataFrame:
    """The day's non-NULL profile cells (uid, tag_code, tag_value) with their integer member.

    With ``only``, just those tags are read: a tag's cells do not depend on the
    other tags, so an audience over three tags never scans the rest.
    """
    codes = enabled_codes(spark, base)
    if only is not None:
        codes = [c for c in codes if c in only]
    cells = P.tag_conflict_max(P.tag_day(stored_tags(spark, base), dt, codes))
    return X.with_member(cells.where(F.col("tag_value").isNotNull()), strict=True)


def day_index(spark: SparkSession, base: str, dt: str, only: set[str] | None = None) -> DataFrame:
    """The day's bitmap index built from the profile cells."""
    return X.bitmap_index(profile_cells(spark, base, dt, only))


def bitmap_index(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Users per (tag, value, bucket) with the bucket's member extremes, for one day."""
    return day_index(spark, base, dt).select(
        "tag_code", "tag_value", "bucket", "users", "min_member", "max_member", F.lit(dt).alias("dt"))


def bitmap_cardinality(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Exact users per tag value on the day, counted from the bitmaps."""
    return X.bitmap_cardinality(day_index(spark, base, dt))


def bitmap_members(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Every member of every index entry of the day, decoded from the bitmaps."""
    return X.bitmap_members(day_index(spark, base, dt))


def member_tags(spark: SparkSession, base: str, dt: str, members: list[int]) -> DataFrame:
    """All tag values held by the given members on the day, probed in the index of their buckets."""
    probe = spark.createDataFrame([(int(m),) for m in members], "member bigint")
    buckets = sorted({int(m) // BUCKET_SIZE for m in members})
    cells = profile_cells(spark, base, dt).where(bucket_of(F.col("member")).isin(buckets))
    return X.member_lookup(X.bitmap_index(cells), probe)


def uid_to_integer(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct uid text with its bitmap member, or why it cannot be one."""
    uids = stored_tags(spark, base).select("uid").distinct()
    return uids.select("uid", member_of(F.col("uid")).alias("member")) \
        .withColumn("valid", F.col("member").isNotNull())


def _indexed_day(spark: SparkSession, base: str, dt: str) -> TagStore:
    """A new store with the day's profile and its four typed indexes."""
    snap = open_catalog(spark, base)
    check_catalog(snap, runs_sql=False)
    defs = enabled_defs(snap)
    codes = [d.table_name for d in defs]
    store = new_store(spark, "indexes")
    store.write_profile(jobs.build_profile(stored_tags(spark, base), codes, dt), dt)
    jobs.build_indexes(store, store.read_profile(dt), defs, dt)
    return store


def build_indexes(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Build and store the day's four typed indexes, then read them back."""
    return jobs.read_indexes(_indexed_day(spark, base, dt), dt).select("index_type", "tag_code", "tag_value", "bucket", "users")


def export_bitmaps(spark: SparkSession, base: str, dt: str, output: str | None = None) -> DataFrame:
    """Publish the day's indexes as one portable Roaring bitmap for each tag value, and read the day back."""
    published = jobs.export_bitmaps(_indexed_day(spark, base, dt), output or fresh_dir(spark, "bitmaps"), dt)
    return published.where(F.col("dt") == dt)


def audience_select(spark: SparkSession, base: str, dt: str, cond: A.Condition) -> DataFrame:
    """The members matching a condition on the day."""
    index = day_index(spark, base, dt, A.tags_used(cond))
    return A.audience_members(index, cond)


def audience_count(spark: SparkSession, base: str, dt: str, audiences: dict[str, A.Condition]) -> DataFrame:
    """Exact sizes of several audiences, one row each."""
    used = set().union(*(A.tags_used(c) for c in audiences.values()))
    # Built once and shared by every audience.
    index = cut_lineage(day_index(spark, base, dt, used), "audience-index")
    parts = [A.audience_size(index, cond).select(F.lit(label).alias("audience"), "users")
             for label, cond in audiences.items()]
    return P.union_all(parts)


def audience_export(spark: SparkSession, base: str, dt: str, cond: A.Condition,
                    path: str | None = None) -> DataFrame:
    """Write an audience's member ids to a folder (replaced on rerun) and read it back."""
    target = path or fresh_dir(spark, "audience")
    audience_select(spark, base, dt, cond).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def audience_overlap(spark: SparkSession, base: str, dt: str, tag_a: str, tag_b: str) -> DataFrame:
    """Users holding each pair of values of two tags on the day."""
    cells = profile_cells(spark, base, dt, {tag_a, tag_b})
    a = cells.where(F.col("tag_code") == tag_a).select("member", F.col("tag_value").alias("value_a"))
    b = cells.where(F.col("tag_code") == tag_b).select("member", F.col("tag_value").alias("value_b"))
    return a.join(b, "member").groupBy("value_a", "value_b") \
        .agg(F.count_distinct("member").alias("users"))


def audience_size_history(spark: SparkSession, base: str, cond: A.Condition) -> DataFrame:
    """The size of one audience on every stored day (0 on days nobody matches)."""
    codes = [c for c in enabled_codes(spark, base) if c in A.tags_used(cond)]
    rows = stored_tags(spark, base)
    cells = rows.where(F.col("tag_code").isin(*codes)).groupBy("dt", "uid", "tag_code") \
        .agg(F.max("tag_value").alias("tag_value")).where(F.col("tag_value").isNotNull())
    index = X.bitmap_index(X.with_member(cells, strict=True), keys=("dt", "tag_code", "tag_value"))
    sizes = A.audience_size(index, cond, by=("dt",))
    days = rows.select("dt").distinct()
    return days.join(sizes, "dt", "left").select("dt", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def approx_tag_value_counts(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Estimated users per tag value from HyperLogLog sketches."""
    cells = profile_cells(spark, base, dt)
    return cells.groupBy("tag_code", "tag_value").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("member", SKETCH_LG_K))).cast("bigint")
        .alias("users_estimate"))


def value_sketches(cells: DataFrame) -> DataFrame:
    """One mergeable HyperLogLog sketch of members per (tag_code, tag_value)."""
    return cells.groupBy("tag_code", "tag_value").agg(F.hll_sketch_agg("member", SKETCH_LG_K).alias("sketch"))


def approx_audience_size(spark: SparkSession, base: str, dt: str,
                         audiences: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Estimated sizes of OR-audiences (lists of (tag, value)) by merging value sketches."""
    used = {t for pairs in audiences.values() for t, _ in pairs}
    sketches = cut_lineage(value_sketches(profile_cells(spark, base, dt, used)), "sketches")
    parts = []
    for label, pairs in audiences.items():
        hit = None
        for tag, value in pairs:
            cond = (F.col("tag_code") == tag) & (F.col("tag_value") == value)
            hit = cond if hit is None else hit | cond
        parts.append(sketches.where(hit).agg(
            F.coalesce(F.round(F.hll_sketch_estimate(F.hll_union_agg("sketch"))), F.lit(0))
            .cast("bigint").alias("users_estimate")).select(F.lit(label).alias("audience"), "users_estimate"))
    return P.union_all(parts)


def tag_value_counts_exact(spark: SparkSession, base: str, dt: str) -> DataFrame:
    """Exact distinct members per tag value (what the estimates approximate)."""
    return value_counts(profile_cells(spark, base, dt), ("tag_code", "tag_value"))


# Expected results as SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return as plain set algebra over the day's profile cells;
# the tests compare each job with it.

MEMBER_CELLS_CTE = DAY_CELLS_CTE + """, m AS (
  SELECT uid, CAST(uid AS BIGINT) AS member, tag_code, tag_value FROM cells
  WHERE tag_value IS NOT NULL)"""

BITMAP_INDEX_SQL = "WITH " + MEMBER_CELLS_CTE + """
SELECT tag_code, tag_value, member // 32768 AS bucket, count(DISTINCT member) AS users,
       min(member) AS min_member, max(member) AS max_member, '{dt}' AS dt
FROM m GROUP BY tag_code, tag_value, member // 32768"""

BITMAP_CARDINALITY_SQL = "WITH " + MEMBER_CELLS_CTE + """
SELECT tag_code, tag_value, count(DISTINCT member) AS users FROM m GROUP BY tag_code, tag_value"""

BITMAP_MEMBERS_SQL = "WITH " + MEMBER_CELLS_CTE + """
SELECT DISTINCT tag_code, tag_value, member FROM m"""

MEMBER_TAGS_SQL = "WITH " + MEMBER_CELLS_CTE + """
SELECT DISTINCT member, tag_code, tag_value FROM m WHERE member IN ({members})"""

UID_TO_INTEGER_SQL = """
SELECT uid, member, member IS NOT NULL AS valid FROM (
  SELECT DISTINCT uid,
         CASE WHEN regexp_full_match(uid, '[0-9]+') THEN TRY_CAST(uid AS BIGINT) END AS member
  FROM tag_rows)"""

BUILD_INDEXES_SQL = "WITH " + MEMBER_CELLS_CTE + """, typed AS (
  SELECT m.member, m.tag_code,
         CASE g.tag_value_type WHEN '1' THEN 'long' WHEN '2' THEN 'decimal' WHEN '3' THEN 'string'
              WHEN '4' THEN 'date' END AS index_type,
         CASE g.tag_value_type WHEN '1' THEN CAST(CAST(m.tag_value AS BIGINT) AS VARCHAR)
              WHEN '2' THEN CAST(CAST(m.tag_value AS DECIMAL(6, 2)) AS VARCHAR)
              WHEN '4' THEN CAST(CAST(m.tag_value AS DATE) AS VARCHAR)
              ELSE m.tag_value END AS tag_value
  FROM m JOIN enabled e ON e.code = m.tag_code JOIN tag_info g ON g.id = e.tag_id)
SELECT index_type, tag_code, tag_value, member // 32768 AS bucket, count(DISTINCT member) AS users
FROM typed GROUP BY ALL"""

# The example audiences over the day's cells, written as set algebra.
AUDIENCE_SELECT_SQL = "WITH " + MEMBER_CELLS_CTE + """
SELECT member FROM m WHERE tag_code = 'tg_base_gender' AND tag_value = 'female'
INTERSECT
SELECT member FROM m WHERE tag_code = 'tg_trade_consume_level' AND tag_value IN ('mid', 'high')
EXCEPT
SELECT member FROM m WHERE tag_code = 'tg_base_user_level' AND tag_value = 'bronze'"""

AUDIENCE_COUNT_SQL = "WITH " + MEMBER_CELLS_CTE + """,
male AS (SELECT member FROM m WHERE tag_code = 'tg_base_gender' AND tag_value = 'male'),
one AS (SELECT member FROM m WHERE tag_code = 'tg_trade_order_count' AND tag_value = '1'),
card AS (SELECT member FROM m WHERE tag_code = 'tg_trade_pay_way' AND tag_value = 'card'),
high AS (SELECT member FROM m WHERE tag_code = 'tg_trade_consume_level' AND tag_value = 'high'),
apple AS (SELECT member FROM m WHERE tag_code = 'tg_behavior_os' AND tag_value = 'Apple user'),
bronze AS (SELECT member FROM m WHERE tag_code = 'tg_base_user_level' AND tag_value = 'bronze')
SELECT 'a' AS audience, (SELECT count(*) FROM (SELECT * FROM male INTERSECT SELECT * FROM one)) AS users
UNION ALL SELECT 'b', (SELECT count(*) FROM (SELECT * FROM male UNION SELECT * FROM one))
UNION ALL SELECT 'c', (SELECT count(*) FROM (SELECT * FROM card INTERSECT SELECT * FROM high
                                             INTERSECT SELECT * FROM apple))
UNION ALL SELECT 'd', (SELECT count(*) FROM (SELECT * FROM male EXCEPT SELECT * FROM bronze))"""

AUDIENCE_OVERLAP_SQL = "WITH " + MEMBER_CELLS_CTE + """
SELECT a.tag_value AS value_a, b.tag_value AS value_b, count(DISTINCT a.member) AS users
FROM m a JOIN m b ON a.member = b.member
WHERE a.tag_code = '{tag_a}' AND b.tag_code = '{tag_b}'
GROUP BY 1, 2"""

AUDIENCE_SIZE_HISTORY_SQL = "WITH " + ALL_DAYS_CELLS_CTE + """, m AS (
  SELECT dt, CAST(uid AS BIGINT) AS member, tag_code, tag_value FROM cells WHERE tag_value IS NOT NULL),
aud AS (
  SELECT dt, member FROM m WHERE tag_code = 'tg_base_gender' AND tag_value = 'male'
  EXCEPT
  SELECT dt, member FROM m WHERE tag_code = 'tg_base_user_level' AND tag_value = 'bronze')
SELECT d.dt, (SELECT count(*) FROM aud WHERE aud.dt = d.dt) AS users
FROM (SELECT DISTINCT dt FROM tag_rows) d"""


def audience_insight(spark: SparkSession, base: str, dt: str, cond: A.Condition) -> DataFrame:
    """How an audience differs from all profile users, value by value.

    For every (tag, value) of the day: members of the audience holding it, their
    share of the audience, the same share among all users with any value that
    day, and the ratio of the two (lift).
    """
    cells = cut_lineage(profile_cells(spark, base, dt), "insight-cells")
    members = A.audience_members(X.bitmap_index(cells.where(F.col("tag_code").isin(*A.tags_used(cond)))), cond)
    # Two totals, each one number computed by the cluster.
    audience_users = members.count()
    all_users = cells.agg(F.count_distinct("member")).first()[0]
    inside = cells.join(members, "member", "left_semi").groupBy("tag_code", "tag_value") \
        .agg(F.count_distinct("member").alias("members"))
    overall = cells.groupBy("tag_code", "tag_value").agg(F.count_distinct("member").alias("base_users"))
    return (
        inside.join(overall, ["tag_code", "tag_value"])
        .select("tag_code", "tag_value", "members",
                (F.col("members") / F.lit(audience_users)).alias("share"), "base_users",
                (F.col("base_users") / F.lit(all_users)).alias("base_share"))
        .withColumn("lift", F.col("share") / F.col("base_share"))
    )


AUDIENCE_INSIGHT_SQL = "WITH " + MEMBER_CELLS_CTE + """,
aud AS (
  SELECT member FROM m WHERE tag_code = 'tg_base_gender' AND tag_value = 'female'
  INTERSECT
  SELECT member FROM m WHERE tag_code = 'tg_trade_consume_level' AND tag_value IN ('mid', 'high')
  EXCEPT
  SELECT member FROM m WHERE tag_code = 'tg_base_user_level' AND tag_value = 'bronze'),
inside AS (SELECT tag_code, tag_value, count(DISTINCT member) AS members FROM m
           WHERE member IN (SELECT member FROM aud) GROUP BY 1, 2),
overall AS (SELECT tag_code, tag_value, count(DISTINCT member) AS base_users FROM m GROUP BY 1, 2)
SELECT i.tag_code, i.tag_value, i.members, i.members / (SELECT count(*) FROM aud) AS share, o.base_users,
       o.base_users / (SELECT count(DISTINCT member) FROM m) AS base_share,
       (i.members / (SELECT count(*) FROM aud)) / (o.base_users / (SELECT count(DISTINCT member) FROM m)) AS lift
FROM inside i JOIN overall o USING (tag_code, tag_value)"""


def audience_churn(spark: SparkSession, base: str, cond: A.Condition, old_dt: str, new_dt: str) -> DataFrame:
    """Members who joined or left an audience between two stored days.

    Both days are evaluated in one pass over an index addressed by (dt, bucket);
    the two differences are taken bucket by bucket and only they are decoded.
    """
    codes = [c for c in enabled_codes(spark, base) if c in A.tags_used(cond)]
    rows = stored_tags(spark, base).where(F.col("dt").isin(old_dt, new_dt))
    cells = rows.where(F.col("tag_code").isin(*codes)).groupBy("dt", "uid", "tag_code") \
        .agg(F.max("tag_value").alias("tag_value")).where(F.col("tag_value").isNotNull())
    index = X.bitmap_index(X.with_member(cells, strict=True), keys=("dt", "tag_code", "tag_value"))
    both = cut_lineage(A.evaluate(index, cond, ("dt", "bucket")), "churn")
    old = both.where(F.col("dt") == old_dt).select("bucket", "us")
    new = both.where(F.col("dt") == new_dt).select("bucket", "us")

    def decoded(bitmaps: DataFrame, change: str) -> DataFrame:
        rows_ = bitmaps.withColumn("_k", F.lit(change)).withColumn("members", F.lit(None).cast("array<bigint>"))
        return X.bitmap_members(rows_, keys=("_k",)).select("member", F.col("_k").alias("change"))

    return decoded(X.and_not(new, old), "joined").unionByName(decoded(X.and_not(old, new), "left"))


AUDIENCE_CHURN_SQL = "WITH " + ALL_DAYS_CELLS_CTE + """, m AS (
  SELECT dt, CAST(uid AS BIGINT) AS member, tag_code, tag_value FROM cells WHERE tag_value IS NOT NULL),
aud AS (
  SELECT dt, member FROM m WHERE tag_code = 'tg_base_gender' AND tag_value = 'male'
  EXCEPT
  SELECT dt, member FROM m WHERE tag_code = 'tg_base_user_level' AND tag_value = 'bronze'),
a AS (SELECT member FROM aud WHERE dt = '{old_dt}'),
b AS (SELECT member FROM aud WHERE dt = '{new_dt}')
SELECT member, 'joined' AS change FROM (SELECT member FROM b EXCEPT SELECT member FROM a)
UNION ALL
SELECT member, 'left' FROM (SELECT member FROM a EXCEPT SELECT member FROM b)"""
