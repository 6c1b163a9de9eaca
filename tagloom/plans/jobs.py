"""The daily jobs: compute tags, merge the profile, publish it and index it.

Each job takes a catalog snapshot (read once per run), a :class:`TagStore`
and a day.  Every write replaces that day only, so a job can be rerun or
resumed after a failure at any stage and ends in the same tables.
"""

from __future__ import annotations

from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.values import cast_or_fail
from tagloom.operators.catalog import (VALUE_TYPES, TagDef, check_catalog, definition_for_task,
                                       effective_rules, enabled_defs)
from tagloom.operators.index import index_from_lists, member_lists, with_member
from tagloom.operators.profile import profile_pivot, profile_unpivot, tag_day, union_all
from tagloom.operators.roaring import roaring_bitmaps
from tagloom.operators.tagging import compute_tag_rows, tag_long_form
from tagloom.plans.chains import reading_order, show, views
from tagloom.plans.storage import INDEX_TYPES, INDEX_VALUE_TYPES, TagStore, index_table_name
from tagloom.session import discard, stage
from tagloom.sources.catalog import Catalog

# Independent tag tasks run as concurrent Spark jobs from this many driver threads.
TAG_JOB_THREADS = 8
REPAIR_DAYS_AT_ONCE = 3


def task_rules(cat: Catalog, task_id: int) -> tuple[DataFrame, int]:
    """The task's effective rules as (query_value, rule_id, sub_tag_value) and their count."""
    rules = effective_rules(replace(cat, rules=cat.rules.where(F.col("task_id") == task_id))) \
        .select("query_value", "rule_id", "sub_tag_value")
    return rules, rules.count()


def tag_rows_for_day(spark: SparkSession, cat: Catalog, tag: TagDef, dt: str,
                     lenient: bool = False) -> DataFrame:
    """The typed (uid, tag_value) rows one tag yields for a day, not yet stored."""
    rules, count = task_rules(cat, tag.task_id)
    return compute_tag_rows(spark, tag, rules, count, dt, lenient)


def compute_tag(spark: SparkSession, cat: Catalog, store: TagStore, task_id: int, dt: str,
                lenient: bool = False) -> str:
    """Compute the tag of ``task_id`` for ``dt`` and replace that day of its table.

    A missing task or tag, or an unknown value type, fails before any write.
    """
    return store_tag_day(spark, cat, store, definition_for_task(cat, task_id), dt, lenient)


def store_tag_day(spark: SparkSession, cat: Catalog, store: TagStore, tag: TagDef, dt: str,
                  lenient: bool = False) -> str:
    """Compute one tag for ``dt`` and replace that day of its table.

    SQL that names an unknown table or column fails before any write.
    """
    rows = tag_rows_for_day(spark, cat, tag, dt, lenient)
    table = store.tag_table(tag)
    store.replace_day(table, rows, dt, ["uid", "tag_value"])
    return table


def compute_all_tags(spark: SparkSession, cat: Catalog, store: TagStore, dt: str,
                     threads: int = TAG_JOB_THREADS) -> list[TagDef]:
    """Compute every enabled tag for ``dt``; the catalog and all SQL are validated before any write."""
    check_catalog(cat)
    defs = enabled_defs(cat)
    compute_tags(spark, cat, store, defs, defs, dt, threads)
    return defs


def compute_tags(spark: SparkSession, cat: Catalog, store: TagStore, tags: list[TagDef], known: list[TagDef], dt: str,
                 threads: int = TAG_JOB_THREADS) -> None:
    """Compute ``tags`` for ``dt``, and before them all ``known`` tags whose tables their SQL reads.

    SQL sees such a table, named by the lower-cased code, as ``uid`` and ``tag_value`` of the day just computed.
    All SQL is validated, and circles are refused, before any write.
    """
    needed, reads = reading_order(spark, tags, known, dt)
    read_by_others = set().union(*reads.values())
    for tag in needed.values():
        store.tag_table(tag)
    order = TopologicalSorter(reads)
    order.prepare()
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool, views(spark) as shown:
        running: dict[Future, str] = {}
        while order.is_active():
            for code in order.get_ready():
                running[pool.submit(store_tag_day, spark, cat, store, needed[code], dt)] = code
            for done in wait(running, return_when=FIRST_COMPLETED).done:
                code, table = running.pop(done), done.result()
                if code in read_by_others:
                    show(shown, code, store.read_day(table, dt).select("uid", "tag_value"))
                order.done(code)


def stored_long_rows(store: TagStore, defs: list[TagDef], dt: str) -> DataFrame:
    """The day's stored rows of the given tags in long text form (uid, tag_value, tag_code, dt)."""
    parts = []
    for tag in defs:
        day = store.read_day(tag.table_name, dt)
        parts.append(tag_long_form(day, tag.tag_code).withColumn("dt", F.lit(dt)))
    return union_all(parts).select("uid", "tag_value", "tag_code", "dt")


def build_profile(rows: DataFrame, codes: list[str], dt: str) -> DataFrame:
    """The day's wide profile from long rows: uid and one string column per code, in order."""
    wide = profile_pivot(tag_day(rows, dt, codes), codes)
    return wide.select("uid", *codes)


def index_cells(wide: DataFrame, defs: list[TagDef], strict: bool = True) -> DataFrame:
    """Non-NULL profile cells with their index type, canonical typed text and integer member.

    A user id that can't be a member fails the job when ``strict``, or else its cells are left out.
    """
    cells = profile_unpivot(wide, [d.table_name for d in defs])
    same_type: dict[tuple[str, str], list[str]] = {}
    for d in defs:
        same_type.setdefault((VALUE_TYPES[d.value_type][0], d.declared_type), []).append(d.table_name)
    index_type, value = F.lit(None).cast("string"), F.col("tag_value")
    for (name, declared), codes in same_type.items():
        index_type = F.when(F.col("tag_code").isin(codes), name).otherwise(index_type)
        if declared != "string":
            typed_text = cast_or_fail(F.col("tag_value"), declared).cast("string")
            value = F.when(F.col("tag_code").isin(codes), typed_text).otherwise(value)
    typed = cells.select("uid", "tag_code", index_type.alias("index_type"), value.alias("tag_value"))
    return with_member(typed, strict)


def build_indexes(store: TagStore, wide: DataFrame, defs: list[TagDef], dt: str) -> DataFrame:
    """Replace day ``dt`` in all four typed indexes (a type without tags is emptied).

    The members of every index row are materialised before the first write, so a bad user id
    stops the job with every index untouched.  Returns the stored rows.
    """
    columns = ["tag_code", "tag_value", "bucket", "users", "us", "members"]
    lists, path = stage(member_lists(index_cells(wide, defs), ("index_type", "tag_code", "tag_value")), "index")

    def refresh(index_type: str) -> None:
        rows = index_from_lists(lists.where(F.col("index_type") == index_type)) \
            .withColumn("tag_value", F.col("tag_value").cast(INDEX_VALUE_TYPES[index_type]))
        store.replace_day(store.index_table(index_type), rows, dt, columns)

    with ThreadPoolExecutor(max_workers=len(INDEX_TYPES)) as pool:
        for done in [pool.submit(refresh, t) for t in INDEX_TYPES]:
            done.result()
    discard(store.spark, path)
    return read_indexes(store, dt)


def read_indexes(store: TagStore, dt: str) -> DataFrame:
    """All four typed indexes of a day as (index_type, tag_code, tag_value text, bucket, users, us, members).

    Decimals have two places, or as many more as their value needs.
    """
    parts = []
    for index_type in INDEX_TYPES:
        table = store.index_table(index_type)
        text = F.col("tag_value").cast("string")
        if index_type == "decimal":
            text = F.regexp_replace(text, r"(\.\d\d\d*?)0+$", "$1")
        parts.append(store.read_day(table, dt).select(
            F.lit(index_type).alias("index_type"), "tag_code", text.alias("tag_value"), "bucket", "users", "us", "members"))
    return union_all(parts)


BITMAP_EXPORT = "index_name string, tag_code string, tag_value string, users bigint, us binary, dt string"


def export_bitmaps(store: TagStore, path: str, dt: str) -> DataFrame:
    """Publish a day's four indexes below ``path``, one Roaring bitmap of all users for each tag value.

    The day's rows are complete before they replace those of an earlier run; other days stay.
    Returns all published days, so that a reader can pick one by ``dt``.
    """
    entries = roaring_bitmaps(read_indexes(store, dt), ("index_type", "tag_code", "tag_value"))
    rows, staged = stage(entries.select(F.concat(F.lit(index_table_name("")), "index_type").alias("index_name"),
                                        "tag_code", "tag_value", "users", "us"), "bitmaps")
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/dt={dt}")
    discard(store.spark, staged)
    return store.spark.read.schema(BITMAP_EXPORT).parquet(path)


def export_profile_files(wide: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the profile as Parquet files range-partitioned and sorted by uid text.

    Reading the files in name order and rows in file order gives non-decreasing uid,
    and each uid lies in one file.  The folder is replaced.
    """
    n = partitions or int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide.repartitionByRange(n, "uid").sortWithinPartitions("uid").write.mode("overwrite").parquet(path)


def export_profile_jdbc(wide: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                        null_as: str | None = None, batch_size: int = 500, writers: int = 4) -> None:
    """Recreate ``table`` in a database and fill it with the profile.

    The table is dropped and created again (so its columns follow the catalog),
    rows go in batches of ``batch_size`` without a transaction from at most
    ``writers`` connections.  With ``null_as`` every NULL is written as that text.
    """
    out = wide if null_as is None else wide.fillna(null_as)
    (
        out.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "NONE")
        .option("numPartitions", str(writers))
        .jdbc(url, table, properties=dict(properties or {}))
    )


def merge_profile(store: TagStore, defs: list[TagDef], dt: str, export_path: str | None = None) -> DataFrame:
    """Merge the day's stored tags into its profile, and export it when a folder is given.

    No tag is computed, so this is how a repaired tag reaches the profile.
    """
    for tag in defs:
        store.tag_table(tag)
    store.write_profile(build_profile(stored_long_rows(store, defs, dt), [d.table_name for d in defs], dt), dt)
    profile = store.read_profile(dt)
    if export_path is not None:
        export_profile_files(profile, export_path)
    return profile


def daily_run(spark: SparkSession, cat: Catalog, store: TagStore, dt: str,
              export_path: str) -> DataFrame:
    """Compute all tags, merge and store the profile, export it and rebuild the indexes for ``dt``.

    Every step replaces only its own day, so running it again after a stop at
    any stage leaves the same tables as one uninterrupted run.
    """
    defs = compute_all_tags(spark, cat, store, dt)
    profile = merge_profile(store, defs, dt, export_path)
    build_indexes(store, profile, defs, dt)
    return profile


def repair_days(spark: SparkSession, cat: Catalog, store: TagStore, task_id: int, days: list[str],
                exports: str) -> None:
    """Recompute one corrected tag for ``days`` and renew these days' profiles, exports and indexes.

    All other tags keep their stored rows and their SQL isn't run.  Each day is exported to
    its own folder below ``exports``.  A stopped repair is finished by running it again.
    """
    check_catalog(cat, runs_sql=False)
    defs = enabled_defs(cat)
    backfill(spark, cat, store, task_id, days)
    for tag in defs:
        store.tag_table(tag)
    for index_type in INDEX_TYPES:
        store.index_table(index_type)

    def renew(day: str) -> None:
        build_indexes(store, merge_profile(store, defs, day, export_folder(exports, day)), defs, day)

    with ThreadPoolExecutor(max_workers=REPAIR_DAYS_AT_ONCE) as pool:
        list(pool.map(renew, days))


def export_folder(exports: str, dt: str) -> str:
    """Where a day's profile files lie below the folder of all exports."""
    return f"{exports.rstrip('/')}/{dt}"


def backfill(spark: SparkSession, cat: Catalog, store: TagStore, task_id: int,
             days: list[str]) -> str:
    """Recompute one tag for each of ``days`` (its SQL sees the day as ``:dt``)."""
    table = ""
    for day in days:
        table = compute_tag(spark, cat, store, task_id, day)
    return table
