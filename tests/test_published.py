"""Indexes as Roaring bitmaps, checked stores, chained tags, the user dimension and the compacted log.

All rows are made up for the test.
"""

from __future__ import annotations

import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tagloom.operators.catalog import TagDef
from tagloom.operators.index import bitmap_index
from tagloom.operators.roaring import roaring_bitmaps
from tagloom.plans import jobs, user_history, verification
from tagloom.plans.context import new_store
from tagloom.plans.user_history import merge_user_records, user_dimension
from tagloom.plans.verification import verify_stores
from tagloom.session import fresh_dir
from tagloom.sources.catalog import Catalog
from tagloom.sources.warehouse import TAG_INFO, TASK_INFO, TASK_TAG_RULE
from tagloom.streaming import compaction
from tagloom.streaming.action_stream import add_ingest_batch, ingested_log

DAYS = ("2026-11-28", "2026-11-29", "2026-11-30")


def _decoded(data: bytes) -> list[int]:
    """The ids of a portable 64-bit Roaring bitmap without run-length containers."""
    found, (groups,), at = [], struct.unpack_from("<Q", data), 8
    for _ in range(groups):
        upper, cookie, n = struct.unpack_from("<III", data, at)
        assert cookie == 12346
        start = at + 4
        described = struct.unpack_from(f"<{2 * n}H", data, start + 8)
        positions = struct.unpack_from(f"<{n}I", data, start + 8 + 4 * n)
        for key, less, position in zip(described[::2], described[1::2], positions):
            at, base = start + position, (upper << 32) + (key << 16)
            if less < 4096:
                low = struct.unpack_from(f"<{less + 1}H", data, at)
                at += 2 * len(low)
            else:
                bits = int.from_bytes(data[at:at + 8192], "little")
                low = [i for i in range(65536) if bits >> i & 1]
                at += 8192
            assert len(low) == less + 1
            found += [base + i for i in low]
    assert at == len(data)
    return found


def test_roaring_bitmaps_hold_exactly_the_users(spark):
    sets = {
        "one": [5], "edges": [0, 32767, 32768, 65535, 65536, 2 ** 32 - 1, 2 ** 32, 3 * 2 ** 32 + 7, 2 ** 63 - 1],
        "most of a list": list(range(0, 8192, 2)), "one more": list(range(0, 8194, 2)),
        "dense half": list(range(40000, 60000)), "full": list(range(2 ** 33, 2 ** 33 + 65536)),
        "half sparse": [*range(20000), 40000, 40003], "two halves": [*range(31000, 34000)],
    }
    cells = spark.createDataFrame([("t", name, m) for name, ids in sets.items() for m in ids], "tag_code string, tag_value string, member long")
    rows = roaring_bitmaps(bitmap_index(cells.unionByName(cells.limit(50))), ("tag_code", "tag_value")).collect()
    assert {r["tag_value"]: _decoded(r["us"]) for r in rows} == sets
    assert {r["tag_value"]: r["users"] for r in rows} == {k: len(v) for k, v in sets.items()}


def _tags(spark, **sql: str) -> list[TagDef]:
    return [TagDef(0, code, code, "3", 0, text, "1") for code, text in sql.items()]


def test_tags_are_computed_after_those_they_read(spark):
    """Whatever the order they are given in, and from the day just computed, not from an older table."""
    tags = _tags(spark, T_LAST="SELECT uid, concat(tag_value, '!') AS query_value FROM T_Middle",
                 T_MIDDLE="WITH t_last AS (SELECT 1) SELECT uid, 't_last' AS query_value FROM t_first WHERE tag_value = :dt",
                 T_FIRST="SELECT id AS uid, :dt AS query_value FROM range(3)")
    empty = Catalog(spark.createDataFrame([], TASK_INFO), spark.createDataFrame([], TAG_INFO), spark.createDataFrame([], TASK_TAG_RULE))
    store = new_store(spark, "chains")
    for day in DAYS[:2]:
        jobs.compute_tags(spark, empty, store, tags[:1], tags, day)
        assert sorted(tuple(r) for r in store.read_day("t_last", day).collect()) == [(str(k), "t_last!", day) for k in range(3)]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("t_")]


def test_tags_in_a_circle_stop_before_any_write(spark):
    tags = _tags(spark, T_A="SELECT uid, 'a' AS query_value FROM t_b", T_B="SELECT uid, 'b' AS query_value FROM t_a",
                 T_C="SELECT 1 AS uid, 'c' AS query_value")
    store = new_store(spark, "chains")
    with pytest.raises(ValueError, match="circle"):
        jobs.compute_tags(spark, None, store, tags, tags, DAYS[0])
    assert store.tag_tables() == []


RECORDS = "id long, gender string, user_level string, birthday string, operate_time string, start_date string"


def _versions(spark, path):
    return sorted((r["id"], r["start_date"], r["end_date"], r["gender"]) for r in user_dimension(spark, path).collect())


def test_user_records_merge_in_any_order(spark, monkeypatch):
    loads = [
        [(1, "M", "a", None, "1", "2026-01-05"), (2, None, "a", None, None, "2026-01-05"), (2, "F", None, None, None, "2026-01-05")],
        [(1, "F", "a", None, "1", "2026-03-01"), (3, "F", "a", None, "1", "2026-02-30"), (None, "F", "a", None, "1", "2026-02-03")],
        [(1, "U", "a", None, "1", "2026-02-01"), (1, "M", "a", None, "0", "2026-03-01")],
    ]
    want = [(1, "2026-01-05", "2026-01-31", "M"), (1, "2026-02-01", "2026-02-28", "U"), (1, "2026-03-01", "9999-12-31", "F"),
            (2, "2026-01-05", "9999-12-31", "F")]
    for order in ((0, 1, 2), (2, 1, 0, 1)):
        path = fresh_dir(spark, "users")
        for k in order:
            merge_user_records(spark.createDataFrame(loads[k], RECORDS), path)
        assert _versions(spark, path) == want
    late = spark.createDataFrame([(2, "M", "a", None, "1", "2026-02-01")], RECORDS)
    with monkeypatch.context() as stop:
        stop.setattr(user_history, "_put_in_place", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            merge_user_records(late, path)
    want[-1:] = [(2, "2026-01-05", "2026-01-31", "F"), (2, "2026-02-01", "9999-12-31", "M")]
    assert _versions(spark, path) == want
    merge_user_records(late, path)
    assert _versions(spark, path) == want
    assert sorted(spark.read.parquet(path).groupBy("id").count().collect()) == [(1, 3), (2, 2)]


def _log(spark, rows):
    return spark.createDataFrame([(m, u, "home", None, None, datetime(2026, 11, day, 12), dt) for m, u, day, dt in rows],
                                 "mid string, user_id long, page_id string, action_id string, item string, ts timestamp_ntz, dt string")


def test_compaction_keeps_every_row_and_the_stream_goes_on(spark, monkeypatch):
    path = fresh_dir(spark, "log") + "/with space"
    for batch in range(4):
        add_ingest_batch(_log(spark, [(f"m{batch}", 1, 28, "b"), ("same", 2, 28, "cdab"[batch]), (f"m{batch}", None, 29, "b")]), batch, path)
    rows = sorted(map(str, ingested_log(spark, path).collect()))
    with monkeypatch.context() as stop:
        stop.setattr(compaction, "replaced_list", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            compaction.compact_log(spark, path)
    assert sorted(map(str, ingested_log(spark, path).collect())) == rows
    for _ in range(2):
        report = {r["event_day"].day: (r["rows"], r["files"]) for r in compaction.compact_log(spark, path).collect()}
        assert report == {28: (5, 1), 29: (4, 1)}
        assert sorted(map(str, ingested_log(spark, path).collect())) == rows
    stored = len(spark.read.parquet(path).inputFiles())
    compaction.compact_log(spark, path)
    assert len(spark.read.parquet(path).inputFiles()) == stored
    # A batch that is written once more after the compaction, and a new one.
    add_ingest_batch(_log(spark, [("m3", 1, 28, "b"), ("late", 1, 28, "b")]), 3, path)
    add_ingest_batch(_log(spark, [("new", 1, 29, "b")]), 4, path)
    assert ingested_log(spark, path).count() == len(rows) + 2
    large = {r["event_day"].day: r["files"] for r in compaction.compact_log(spark, path, file_bytes=2000).collect()}
    assert large[28] > 1 and ingested_log(spark, path).count() == len(rows) + 2


def test_differences_of_stores_are_counted(spark):
    tags = _tags(spark, T_NAME="SELECT id AS uid, concat('v', id % 3) AS query_value FROM range(40)")
    empty = Catalog(spark.createDataFrame([], TASK_INFO), spark.createDataFrame([], TAG_INFO), spark.createDataFrame([], TASK_TAG_RULE))
    store, exports = new_store(spark, "verified"), fresh_dir(spark, "exports")
    for day in DAYS[:2]:
        jobs.compute_tags(spark, empty, store, tags, tags, day)
        jobs.build_indexes(store, jobs.merge_profile(store, tags, day, jobs.export_folder(exports, day)), tags, day)
    assert verify_stores(store, tags, exports).collect() == []
    profile = store.read_profile(DAYS[1])
    jobs.export_profile_files(profile.where("uid <> '7'").unionByName(profile.where("uid = '8'")), jobs.export_folder(exports, DAYS[1]))
    store.write_profile(profile.withColumn("t_name", F.when(F.col("uid") != "3", F.col("t_name"))).withColumn("t_old", F.lit("x")), DAYS[1])
    jobs.compute_tags(spark, empty, store, tags, tags, DAYS[2])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in verify_stores(store, tags, exports).collect()}
    lacking = {(DAYS[2], s, c): (40, 0) for s, c in (("profile", "uid"), ("profile", "t_name"), ("export", "uid"), ("export", "t_name"), ("index", "t_name"))}
    assert found == lacking | {
        (DAYS[1], "export", "uid"): (1, 1), (DAYS[1], "export", "t_name"): (1, 1),
        (DAYS[1], "profile", "t_name"): (1, 0), (DAYS[1], "profile", "t_old"): (0, 40)}


def test_a_day_is_compared_with_tags_that_are_read_once(spark, monkeypatch):
    tags = _tags(spark, T_NAME="SELECT * FROM VALUES ('7', 'a'), ('007', 'a'), ('8', NULL), ('9', ''), ('9', '') AS t(uid, query_value)")
    empty = Catalog(spark.createDataFrame([], TASK_INFO), spark.createDataFrame([], TAG_INFO), spark.createDataFrame([], TASK_TAG_RULE))
    store, exports = new_store(spark, "verified"), fresh_dir(spark, "exports")
    jobs.compute_tags(spark, empty, store, tags, tags, DAYS[0])
    jobs.build_indexes(store, jobs.merge_profile(store, tags, DAYS[0], jobs.export_folder(exports, DAYS[0])), tags, DAYS[0])
    # A day that was emptied, and one that only an index has.
    store.replace_day("t_name", store.read_day("t_name", DAYS[0]).limit(0), DAYS[1], ["uid", "tag_value"])
    columns = ["tag_code", "tag_value", "bucket", "users", "us", "members"]
    twice = store.read_day(store.index_table("string"), DAYS[0]).where("tag_value = 'a'")
    store.replace_day("user_tag_value_string", twice.unionByName(twice), DAYS[2], columns)
    assert verification.stored_days(store, tags) == [DAYS[0], DAYS[2]]

    compared, cut = [], verification.cut_lineage
    monkeypatch.setattr(verification, "cut_lineage", lambda rows, label: compared.extend(rows.inputFiles()) or cut(rows, label))
    assert [tuple(r) for r in verify_stores(store, tags, exports).collect()] == [(DAYS[2], "index", "t_name", 0, 2)]
    assert compared and not [name for name in compared if "/t_name/" in name]


def test_published_days_are_replaced_one_by_one(spark):
    store, path = new_store(spark, "published"), fresh_dir(spark, "bitmaps")
    tags = _tags(spark, T_NAME="SELECT 1")
    for day, user in ((DAYS[0], "1"), (DAYS[1], "2"), (DAYS[1], "3")):
        jobs.build_indexes(store, spark.createDataFrame([(user, "v")], "uid string, t_name string"), tags, day)
        rows = jobs.export_bitmaps(store, path, day).orderBy("dt").collect()
    assert [(r["index_name"], r["dt"], _decoded(r["us"])) for r in rows] == [
        ("user_tag_value_string", DAYS[0], [1]), ("user_tag_value_string", DAYS[1], [3])]
