"""Removing users from everything that a store holds, as a deletion request demands."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.values import bucket_of, member_of
from tagloom.operators.index import bitmap_index, bitmap_members
from tagloom.operators.profile import union_all
from tagloom.plans.jobs import TAG_JOB_THREADS, export_folder, export_profile_files
from tagloom.plans.storage import INDEX_TYPES, TagStore
from tagloom.session import cut_lineage, discard, stage


def _flagged(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` with ``_gone``: whether their uid reads as one of ``users``."""
    found = users.select(F.col("member").alias("_member"))
    return rows.join(found, member_of(F.col("uid")) == F.col("_member"), "left") \
        .withColumn("_gone", F.col("_member").isNotNull()).drop("_member")


def _counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count_if("_gone").alias("removed"), F.count_if(~F.col("_gone")).alias("remaining"))


def erase_users(store: TagStore, members: DataFrame, exports: str | None = None) -> DataFrame:
    """Remove the users whose integer ids ``members`` holds from all stored days.

    Tag tables of any tag lose every row whose uid reads as one of the ids, whatever its leading zeros; profiles,
    their exports below ``exports`` and the four indexes follow.  Only days that hold one of the users are
    written again, and each is complete before it takes the old one's place, so a stopped run loses nobody else
    and is finished by running it again.  Returns the rows ``removed`` and ``remaining`` by ``store`` ('tags',
    'profile', 'export' or 'index') and ``dt``; an index row is one member of one value.
    """
    users = cut_lineage(members.select(F.col("member").cast("long").alias("member")).where("member IS NOT NULL").distinct(), "erased")
    spark, tables = store.spark, store.tag_tables()
    reports = []

    def run(job, parts) -> None:
        with ThreadPoolExecutor(max_workers=TAG_JOB_THREADS) as pool:
            for done in [pool.submit(job, *part) for part in parts]:
                done.result()

    if tables:
        # One row for each stored day of each tag.
        rows = union_all([store.read_table(t).select("uid", "dt", F.lit(t).alias("name")) for t in tables])
        counts = cut_lineage(_counts(_flagged(rows, users), "name", "dt"), "erasure-counts")
        reports.append(counts.groupBy("dt").agg(F.sum("removed").alias("removed"), F.sum("remaining").alias("remaining"))
                       .withColumn("store", F.lit("tags")))

        def tag_day(table: str, dt: str) -> None:
            kept = _flagged(store.read_day(table, dt), users).where("NOT _gone")
            store.replace_day(table, kept, dt, ["uid", "tag_value"])

        run(tag_day, [(r["name"], r["dt"]) for r in counts.where("removed > 0").select("name", "dt").collect()])

    def profile_day(dt: str) -> None:
        files = export_folder(exports, dt) if exports else None
        held = {"profile": store.read_profile(dt)}
        if files and store.has_files(f"{files}/_SUCCESS"):
            held["export"] = spark.read.parquet(files)
        rows = _flagged(union_all([found.select("uid", F.lit(name).alias("store")) for name, found in held.items()]), users)
        # One row for each store, also for one that is empty.
        report = cut_lineage(rows.agg(*(F.struct(
            F.lit(name).alias("store"), F.lit(dt).alias("dt"), F.count_if((F.col("store") == name) & F.col("_gone")).alias("removed"),
            F.count_if((F.col("store") == name) & ~F.col("_gone")).alias("remaining")).alias(name) for name in held))
            .select(F.inline(F.array(*held))), "erasure-counts")
        reports.append(report)
        clean = {r["store"]: r["removed"] == 0 for r in report.collect()}
        if not clean["profile"]:
            store.write_profile(_flagged(store.read_profile(dt), users).where("NOT _gone").drop("_gone"), dt)
        if files and not clean.get("export"):
            export_profile_files(store.read_profile(dt), files)

    run(profile_day, [(dt,) for dt in store.profile_days()])

    buckets = users.select(bucket_of(F.col("member")).alias("bucket")).distinct()
    columns = ["tag_code", "tag_value", "bucket", "users", "us", "members"]
    sizes = []

    def index(index_type: str) -> None:
        table = store.index_table(index_type)
        stored, keys = store.read_table(table), ("dt", "tag_code", "tag_value")
        members = bitmap_members(stored.join(buckets, "bucket", "left_semi"), keys)
        found = cut_lineage(members.join(users, "member", "left_semi").withColumn("bucket", bucket_of(F.col("member"))), "erased-members")
        removed = found.groupBy("dt").agg(F.count("*").alias("removed"))
        size = cut_lineage(stored.groupBy("dt").agg(F.sum("users").alias("all")).join(removed, "dt", "left").select(
            "dt", F.coalesce("removed", F.lit(0)).alias("removed"), "all"), "erasure-counts")

        def touched(rows: DataFrame, how: str) -> DataFrame:
            return rows.join(found, [rows[c].eqNullSafe(found[c]) for c in (*keys, "bucket")], how)

        # Only the index rows that hold one of the users are built anew.
        rebuilt = cut_lineage(bitmap_index(
            bitmap_members(touched(stored, "left_semi"), keys).join(users, "member", "left_anti"), keys), "rebuilt")
        for row in size.where("removed > 0").collect():
            kept = touched(store.read_day(table, row["dt"]), "left_anti").select(*columns)
            # Complete before the write, which would have to sort a union by its day.
            day, path = stage(kept.unionByName(rebuilt.where(F.col("dt") == row["dt"]).select(*columns)), "index")
            store.replace_day(table, day, row["dt"], columns)
            discard(spark, path)
        sizes.append(size)

    run(index, [(t,) for t in INDEX_TYPES])
    reports.append(union_all(sizes).groupBy("dt").agg(
        F.sum("removed").alias("removed"), (F.sum("all") - F.sum("removed")).alias("remaining")).withColumn("store", F.lit("index")))
    return union_all([r.select("store", "dt", F.col("removed").cast("long").alias("removed"),
                               F.col("remaining").cast("long").alias("remaining")) for r in reports])
