"""Day replacement, text round trips, stream restarts and the physical plans that scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagloom.operators.catalog import TagDef
from tagloom.plans import jobs
from tagloom.plans.storage import TagStore
from tagloom.session import fresh_dir
from tagloom.sources.text import read_delimited, write_delimited
from tagloom.sources.warehouse import read_table
from tagloom.streaming import action_stream as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def store(spark):
    return TagStore(spark, fresh_dir(spark, "store"), "store_" + os.urandom(4).hex())


def test_replacing_a_day_keeps_the_others(spark, store):
    tag = TagDef(1, "T_COUNT", "count", "1", 1, None, "1")
    table = store.tag_table(tag)
    rows = spark.createDataFrame([("1", 5), ("2", 6)], "uid string, tag_value bigint")
    for day in ("d1", "d2"):
        store.replace_day(table, rows, day, ["uid", "tag_value"])
    store.replace_day(table, rows.limit(0), "d2", ["uid", "tag_value"])
    got = sorted((r.dt, r.uid) for r in store.read_table(table).collect())
    assert got == [("d1", "1"), ("d1", "2")]
    # A failing cast stops before the table is touched.
    bad = spark.createDataFrame([("3", "x")], "uid string, tag_value string")
    with pytest.raises(Exception):
        store.replace_day(table, bad.select("uid", F.col("tag_value").cast("bigint").alias("tag_value")), "d1",
                          ["uid", "tag_value"])
    assert store.read_day(table, "d1").count() == 2


def _jobs(spark, write) -> int:
    """How many Spark jobs ``write`` runs."""
    group = fresh_dir(spark, "jobs")
    spark.sparkContext.setJobGroup(group, "")
    write()
    spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_days_and_new_profiles_are_written_once(spark, store):
    table = store.tag_table(TagDef(1, "T_ONCE", "once", "3", 1, None, "1"))
    columns = ["uid", "tag_value"]
    rows = spark.createDataFrame([("1", None), ("1", None), (None, ""), ("2", "b")], "uid string, tag_value string")
    for day in ("d1", "d2"):
        assert _jobs(spark, lambda: store.replace_day(table, rows, day, columns)) == 1
    assert _jobs(spark, lambda: store.write_profile(rows, "2026-11-30")) == 1
    for found in (store.read_day(table, "d1"), store.read_profile("2026-11-30")):
        assert sorted(map(str, found.select(*columns).collect())) == sorted(map(str, rows.collect()))
    # Rows may come from the day that they replace, and a day that never had any stays without.
    store.replace_day(table, store.read_day(table, "d1").where("uid = '1'"), "d1", columns)
    store.replace_day(table, rows.limit(0), "d3", columns)
    assert {r["dt"]: r["count"] for r in store.read_table(table).groupBy("dt").count().collect()} == {"d1": 2, "d2": 4}


def test_a_new_session_sees_stored_days(spark, store):
    tag = TagDef(1, "T_TEXT", "text", "3", 1, None, "1")
    table = store.tag_table(tag)
    store.replace_day(table, spark.createDataFrame([("1", "a")], "uid string, tag_value string"), "d1",
                      ["uid", "tag_value"])
    again = TagStore(spark, store.root, store.database + "_again")
    again.tag_table(tag)
    assert again.read_day(table, "d1").count() == 1


def test_day_scan_prunes_partitions(spark, store):
    tag = TagDef(1, "T_PRUNE", "t", "3", 1, None, "1")
    table = store.tag_table(tag)
    store.replace_day(table, spark.createDataFrame([("1", "a")], "uid string, tag_value string"), "d1",
                      ["uid", "tag_value"])
    plan = _plan(store.read_day(table, "d1"))
    assert "PartitionFilters: [isnotnull(dt" in plan and "d1" in plan


def test_profile_table_is_replaced_with_its_schema(spark, store):
    store.write_profile(spark.createDataFrame([("1", "a", "b")], "uid string, x string, y string"), "2026-11-30")
    store.write_profile(spark.createDataFrame([("2", "c")], "uid string, x string"), "2026-11-30")
    back = store.read_profile("2026-11-30")
    assert back.columns == ["uid", "x"] and [tuple(r) for r in back.collect()] == [("2", "c")]


def test_text_round_trip_keeps_null_and_odd_values(spark):
    # Made-up values with tabs, newlines, quotes, padding, non-ASCII and a literal \N.
    values = [None, "", " padded ", "tab\there", "line\nbreak", 'say "hi"', "naïve — ok", "\\N", '"', "a,b"]
    df = spark.createDataFrame([(str(i), v, "code") for i, v in enumerate(values)],
                               "uid string, tag_value string, tag_code string")
    path = fresh_dir(spark, "text")
    write_delimited(df, path)
    back = read_delimited(spark, path, "uid string, tag_value string, tag_code string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_stream_restart_gives_the_same_table(spark, sf01):
    log = read_table(spark, sf01, "action_log")
    landing = fresh_dir(spark, "landing")
    out, progress = fresh_dir(spark, "ingest"), fresh_dir(spark, "progress")
    first, second = log.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{landing}/part1")
    S.streaming_action_ingest(spark, f"{landing}/*", out, progress, files_per_batch=1)
    second.repartition(2).write.parquet(f"{landing}/part2")
    first.limit(50).write.parquet(f"{landing}/part3")  # repeated rows arriving again
    S.streaming_action_ingest(spark, f"{landing}/*", out, progress, files_per_batch=2)
    got = S.ingested_log(spark, out)
    want = log.withColumn("event_day", F.to_date("ts")).groupBy(*S.EVENT_KEY).agg(F.min("dt").alias("dt"))
    assert got.count() == want.count()
    assert got.select(*S.EVENT_KEY, "dt").exceptAll(want.select(*S.EVENT_KEY, "dt")).isEmpty()


def test_profile_plan_has_one_exchange_and_no_python(spark):
    rows = spark.createDataFrame([("1", "a", "x", "d")], "uid string, tag_value string, tag_code string, dt string")
    plan = _plan(jobs.build_profile(rows, ["x", "y"], "d"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rules_are_broadcast(spark):
    from tagloom.operators.tagging import tag_rule_map

    source = spark.range(1000).selectExpr("id as uid", "cast(id % 7 as string) as query_value")
    rules = spark.createDataFrame([("1", 1, "one")], "query_value string, rule_id bigint, sub_tag_value string")
    plan = _plan(tag_rule_map(source, rules, 1))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan



def test_export_files_are_in_uid_order(spark, sf01):
    import glob

    import pyarrow.parquet as pq

    from tagloom.plans.profile_reports import export_profile_files

    path = fresh_dir(spark, "export")
    back = export_profile_files(spark, sf01, "2026-11-30", path)
    uids, per_file = [], []
    for name in sorted(glob.glob(f"{path.replace('file:', '')}/part-*.parquet")):
        column = pq.read_table(name, columns=["uid"]).column("uid").to_pylist()
        uids += column
        per_file.append(set(column))
    assert uids == sorted(uids) and len(uids) == back.count()
    assert sum(len(s) for s in per_file) == len(set().union(*per_file))
    # A rerun replaces the folder rather than adding to it.
    export_profile_files(spark, sf01, "2026-11-30", path)
    assert spark.read.parquet(path).count() == len(uids)
