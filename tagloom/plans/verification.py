"""Checking that stored profiles, exports and indexes agree with the tag tables that they were made from."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.catalog import TagDef
from tagloom.operators.index import bitmap_members
from tagloom.operators.profile import union_all
from tagloom.plans.jobs import (REPAIR_DAYS_AT_ONCE, build_profile, export_folder, index_cells, read_indexes,
                                stored_long_rows)
from tagloom.plans.storage import INDEX_TYPES, TagStore
from tagloom.session import cut_lineage, discard, stage

def stored_days(store: TagStore, defs: list[TagDef]) -> list[str]:
    """The days that any of the tags, a profile or an index has."""
    tables = [store.tag_table(t) for t in defs] + [store.index_table(t) for t in INDEX_TYPES]
    days = set(store.profile_days())
    # A day that was emptied keeps its partition, so rows are looked for where there is no profile.
    for dt in set().union(*map(store.partition_days, tables)) - days:
        if not union_all([store.read_day(t, dt).select("dt") for t in tables]).isEmpty():
            days.add(dt)
    return sorted(days)


def _row_differences(wide: DataFrame, held: dict[str, DataFrame | None]) -> DataFrame:
    """How many more of each entry ``wide`` has (``_n``) than each store that should hold the same rows.

    An entry is a user, under ``uid``, or a value that a user has.  Equal rows cancel out whole, so only the
    others are taken apart into entries.
    """
    sides = [wide.select(F.explode(F.array(*map(F.lit, held))).alias("_store"), "*", F.lit(1).alias("_n"))]
    sides += [rows.select(F.lit(name).alias("_store"), "*", F.lit(-1).alias("_n")) for name, rows in held.items() if rows is not None]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    columns = [c for c in both.columns if c not in ("_store", "_n")]
    unlike = both.groupBy("_store", *(F.col(f"`{c}`") for c in columns)).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    cells = [F.struct(F.lit(c).alias("tag_code"), (F.lit("") if c == "uid" else F.col(f"`{c}`")).alias("tag_value"))
             for c in columns]
    entries = unlike.select("_store", F.col("uid").alias("user"), F.inline(F.array(*cells)), "_n").where("tag_value IS NOT NULL")
    return entries.groupBy("_store", "tag_code", "tag_value", "user").agg(F.sum("_n").alias("_n"))


def _index_differences(wide: DataFrame, defs: list[TagDef], index: DataFrame) -> DataFrame:
    """How many more of each value's members ``wide`` gives (``_n``) than ``index`` holds."""
    entry = ["tag_code", "tag_value", "member"]
    both = index_cells(wide, defs, strict=False).select(*entry, F.lit(1).alias("_n")) \
        .unionByName(bitmap_members(index).select(*entry, F.lit(-1).alias("_n")))
    # Ids such as '7' and '007' are one member, which an index holds once.
    return both.groupBy(*entry).agg((F.greatest(F.max("_n"), F.lit(0)) - F.count_if(F.col("_n") < 0)).alias("_n"))


def verify_day(store: TagStore, defs: list[TagDef], dt: str, exports: str | None = None) -> DataFrame:
    """The differences of one day, as :func:`verify_stores` returns them."""
    held = {"profile": store.read_profile(dt) if dt in store.profile_days() else None}
    if exports:
        files = export_folder(exports, dt)
        held["export"] = store.spark.read.parquet(files) if store.has_files(f"{files}/_SUCCESS") else None
    # All stores are compared with the same profile, so it is merged from the tags once.
    wide, merged = stage(build_profile(stored_long_rows(store, defs, dt), [d.table_name for d in defs], dt), "expected")
    index = _index_differences(wide, defs, read_indexes(store, dt)).withColumn("_store", F.lit("index"))
    balance = union_all([rows.select("_store", "tag_code", "_n").where("_n <> 0") for rows in (_row_differences(wide, held), index)])
    differences = cut_lineage(balance.groupBy(F.col("_store").alias("store"), "tag_code").agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("extra"))
        .select(F.lit(dt).alias("dt"), "store", "tag_code", "missing", "extra"), "differences")
    discard(store.spark, merged)
    return differences


def verify_stores(store: TagStore, defs: list[TagDef], exports: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Compare every stored day's profile, export and indexes with what its tag tables give; nothing is changed.

    One row for each day, ``store`` ('profile', 'export' or 'index') and tag that differs, with the entries that
    the store lacks (``missing``) and holds beyond them (``extra``).  An entry is a user's value or, under
    ``uid``, the user; in an index it is one member of a value.  A day that a store hasn't got lacks them all.
    """
    days = stored_days(store, defs) if days is None else days
    with ThreadPoolExecutor(max_workers=REPAIR_DAYS_AT_ONCE) as pool:
        reports = list(pool.map(lambda dt: verify_day(store, defs, dt, exports), days))
    nothing = store.spark.createDataFrame([], "dt string, store string, tag_code string, missing bigint, extra bigint")
    return union_all([nothing, *reports])
