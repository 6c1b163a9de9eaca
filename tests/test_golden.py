"""A hand-built catalog and user dimension run through tags, profile, indexes and audiences.

The rows are made up for the test; ids sit on bitmap bucket edges and above 2^32.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagloom.operators import audience as A
from tagloom.operators.catalog import enabled_defs
from tagloom.operators.index import bitmap_index, bitmap_members, index_from_lists, member_lists, with_member
from tagloom.operators.profile import profile_unpivot
from tagloom.plans import jobs
from tagloom.plans.storage import TagStore
from tagloom.session import fresh_dir
from tagloom.sources.catalog import Catalog, snapshot
from tagloom.sources.warehouse import DIM_USER_ZIP, TAG_INFO, TASK_INFO, TASK_TAG_RULE

DAY = "2026-11-30"
TS = dt.datetime(2026, 1, 1)

GENDER_SQL = ("select id as uid, if(gender <> '', gender, 'U') as query_value "
              "from golden_dim where dt = '9999-12-31'")
ORDERS_SQL = ("select uid, query_value from values (0, 9), (0, 10), (1, 9), (1, 9), (5, 2) "
              "as t(uid, query_value)")
BALANCE_SQL = "select uid, query_value from values (0, 12.50), (1, 9999.99) as t(uid, query_value)"
SEEN_SQL = ("select uid, query_value from values (0, '2020-06-01'), (32768, '2020-06-01') "
            "as t(uid, query_value)")


def _task(i, status, sql):
    return (i, f"task {i}", status, None, None, None, None, None, None, sql, None, TS)


def _tag(i, code, name, vtype, task, level=2, parent=None):
    return (i, code, name, level, parent, "2", vtype, task, None, TS, TS)


@pytest.fixture(scope="module")
def golden(spark):
    dim = [
        (0, "M", "9999-12-31"), (1, "F", "9999-12-31"), (1, "M", "2020-06-13"), (2, "", "9999-12-31"),
        (3, None, "9999-12-31"), (4, "X", "9999-12-31"), (32767, "M", "9999-12-31"),
        (32768, "M", "9999-12-31"), (4294967297, "F", "9999-12-31"),
    ]
    rows = [(i, None, None, None, None, None, None, None, g, TS, None, None, None, d) for i, g, d in dim]
    spark.createDataFrame(rows, DIM_USER_ZIP).createOrReplaceTempView("golden_dim")
    tasks = [_task(1, "1", GENDER_SQL), _task(2, "1", ORDERS_SQL), _task(3, "1", BALANCE_SQL),
             _task(4, "1", SEEN_SQL), _task(5, "0", GENDER_SQL)]
    tags = [_tag(11, "GENDER", "gender", "3", 1), _tag(12, "ORDERS", "orders", "1", 2),
            _tag(13, "BALANCE", "balance", "2", 3), _tag(14, "LAST_SEEN", "last seen", "4", 4),
            _tag(15, "RETIRED", "retired", "3", 5),
            _tag(101, "GENDER_M", "男", None, None, 3, 11), _tag(102, "GENDER_F", "女", None, None, 3, 11),
            _tag(103, "GENDER_U", "未知", None, None, 3, 11)]
    rules = [(1, 11, 1, "M", 101), (2, 11, 1, "F", 102), (3, 11, 1, "U", 103), (4, 11, 1, "M", 102)]
    cat = Catalog(spark.createDataFrame(tasks, TASK_INFO), spark.createDataFrame(tags, TAG_INFO),
                  spark.createDataFrame(rules, TASK_TAG_RULE))
    snap = snapshot(cat)
    store = TagStore(spark, fresh_dir(spark, "golden"), "golden_store")
    defs = jobs.compute_all_tags(spark, snap, store, DAY)
    codes = [d.table_name for d in defs]
    wide = jobs.build_profile(jobs.stored_long_rows(store, defs, DAY), codes, DAY)
    index = jobs.build_indexes(store, wide, defs, DAY)
    return snap, store, defs, wide, index


def test_enabled_tags_skip_disabled_task(golden):
    snap, *_ = golden
    assert [d.table_name for d in enabled_defs(snap)] == ["gender", "orders", "balance", "last_seen"]


def test_profile_matches_fixture(golden):
    _, _, _, wide, _ = golden
    got = {r.uid: (r.gender, r.orders, r.balance, r.last_seen) for r in wide.collect()}
    assert got == {
        "0": ("男", "9", "12.50", "2020-06-01"),
        "1": ("女", "9", "9999.99", None),
        "2": ("未知", None, None, None),
        "3": ("未知", None, None, None),
        "4": (None, None, None, None),
        "5": (None, "2", None, None),
        "32767": ("男", None, None, None),
        "32768": ("男", None, None, "2020-06-01"),
        "4294967297": ("女", None, None, None),
    }


def test_index_members_and_buckets(golden, spark):
    _, store, _, _, index = golden
    members = bitmap_members(index)
    got = {}
    for r in members.collect():
        got.setdefault((r.tag_code, r.tag_value), set()).add(r.member)
    assert got == {
        ("gender", "男"): {0, 32767, 32768}, ("gender", "女"): {1, 4294967297},
        ("gender", "未知"): {2, 3}, ("orders", "9"): {0, 1}, ("orders", "2"): {5},
        ("balance", "12.50"): {0}, ("balance", "9999.99"): {1}, ("last_seen", "2020-06-01"): {0, 32768},
    }
    buckets = {(r.tag_code, r.tag_value): set() for r in index.collect()}
    for r in index.collect():
        buckets[(r.tag_code, r.tag_value)].add(r.bucket)
    assert buckets[("gender", "女")] == {0, 131072}
    assert buckets[("gender", "男")] == {0, 1}
    assert index.where("index_type = 'date'").count() == 2


def test_audience_and_needs_the_bucket_on_both_sides(golden):
    _, _, _, _, index = golden
    both = A.all_of(A.has("gender", "男"), A.has("orders", "9"))
    either = A.any_of(A.has("gender", "男"), A.has("orders", "9"))
    assert A.audience_size(index, both).first().users == 1
    assert A.audience_size(index, either).first().users == 4
    not_nine = A.all_of(A.has("gender", "男"), A.Not(A.has("orders", "9")))
    assert sorted(r.member for r in A.audience_members(index, not_nine).collect()) == [32767, 32768]


def test_rerun_changes_nothing(golden, spark):
    snap, store, defs, _, _ = golden
    before = sorted(map(tuple, store.read_day("gender", DAY).collect()))
    jobs.compute_tag(spark, snap, store, 1, DAY)
    assert sorted(map(tuple, store.read_day("gender", DAY).collect())) == before


def test_unpivot_law(golden):
    _, _, defs, wide, _ = golden
    long = profile_unpivot(wide, [d.table_name for d in defs])
    assert long.count() == 14


def test_round_trip_of_members_across_buckets(spark):
    ids = [0, 1, 7, 32767, 32768, 65535, 65536, 2**32 + 1, 2**63 - 1, 123456789]
    cells = spark.createDataFrame([(str(i), "t", "v") for i in ids] + [("007", "t", "v"), ("7", "t", "v")],
                                  "uid string, tag_code string, tag_value string")
    for limit in (0, 2, 512):  # all bitmaps, mixed, all sorted lists
        index = bitmap_index(with_member(cells), sparse_limit=limit)
        got = sorted(r.member for r in bitmap_members(index).collect())
        assert got == sorted(set(ids))
        assert index.agg(F.sum("users")).first()[0] == len(set(ids))
        stored = index_from_lists(member_lists(with_member(cells)), sparse_limit=limit)
        assert sorted(map(str, stored.collect())) == sorted(map(str, index.select(stored.columns).collect()))


def test_stored_indexes_build_bitmaps_for_dense_groups_only(golden, monkeypatch):
    _, store, defs, wide, _ = golden
    staged = []
    stage = jobs.stage
    monkeypatch.setattr(jobs, "stage", lambda df, label: staged.append(df) or stage(df, label))
    jobs.build_indexes(store, wide, defs, DAY)
    # A bitmap takes 4 KiB, so one for each of the many small groups would outgrow the users themselves.
    assert len(staged) == 1 and "bitmap_construct_agg" not in staged[0]._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("bad", ["abc", "-1", "9223372036854775808", " 7", "1.5"])
def test_index_rejects_invalid_uid(spark, bad):
    cells = spark.createDataFrame([(bad, "t", "v"), ("1", "t", "v")], "uid string, tag_code string, tag_value string")
    with pytest.raises(Exception):
        bitmap_index(with_member(cells)).collect()


@pytest.mark.parametrize("limit", [0, 1, 512])
def test_audiences_do_not_depend_on_the_encoding(golden, limit):
    _, _, defs, wide, _ = golden
    cells = with_member(profile_unpivot(wide, [d.table_name for d in defs]))
    index = bitmap_index(cells, sparse_limit=limit)
    both = A.all_of(A.has("gender", "男"), A.has("orders", "9"))
    either = A.any_of(A.has("gender", "男", "女"), A.has("orders", "9"))
    not_nine = A.all_of(A.has("gender", "男"), A.Not(A.has("orders", "9")))
    assert A.audience_size(index, both).first().users == 1
    assert A.audience_size(index, either).first().users == 5
    assert sorted(r.member for r in A.audience_members(index, not_nine).collect()) == [32767, 32768]
