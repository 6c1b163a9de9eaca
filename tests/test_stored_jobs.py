"""Repairs, erasure, histories and order streams: stops, repeats and any order end in the same tables.

All rows are made up for the test.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tagloom.operators.catalog import TagDef
from tagloom.operators.tagging import tag_typed_value
from tagloom.plans import erasure, history, jobs
from tagloom.plans.context import new_store
from tagloom.session import fresh_dir
from tagloom.sources.catalog import Catalog
from tagloom.sources.warehouse import ORDER_INFO, TAG_INFO, TASK_INFO, TASK_TAG_RULE
from tagloom.streaming.order_stream import streaming_order_tags

DAYS = ("2026-11-28", "2026-11-29", "2026-11-30")


def _catalog(spark, tasks: dict[str, tuple[str, str]], **more) -> Catalog:
    """An enabled tag for every code, given as its value type and SQL."""
    info = [(k, None, "1", *[None] * 6, sql, None, None) for k, (_, sql) in enumerate(tasks.values())]
    tags = [(k, code, code, 2, None, None, kind, k, None, None, None) for k, (code, (kind, _)) in enumerate(tasks.items())]
    return Catalog(spark.createDataFrame(info, TASK_INFO), spark.createDataFrame(tags, TAG_INFO),
                   spark.createDataFrame([], TASK_TAG_RULE), **more)


@pytest.fixture()
def filled(spark):
    """A store with two tags, profiles, exports and indexes on three days."""
    cat = _catalog(spark, {"T_NAME": ("3", "SELECT id AS uid, concat('v', id % 3) AS query_value FROM range(40)"),
                           "T_COUNT": ("1", "SELECT id AS uid, id % 7 AS query_value FROM range(30)")})
    store, exports = new_store(spark, "stored-jobs"), fresh_dir(spark, "exports")
    for day in DAYS:
        profile = jobs.daily_run(spark, cat, store, day, jobs.export_folder(exports, day))
        jobs.build_indexes(store, profile, jobs.enabled_defs(cat), day)
    return cat, store, exports


def _everything(spark, store, exports, days=DAYS) -> dict:
    found = {}
    for day in days:
        for table in store.tag_tables():
            found[table, day] = sorted(map(str, store.read_day(table, day).collect()))
        found["profile", day] = sorted(map(str, store.read_profile(day).collect()))
        found["export", day] = sorted(map(str, spark.read.parquet(jobs.export_folder(exports, day)).collect()))
        found["index", day] = sorted(map(str, jobs.read_indexes(store, day).collect()))
    return found


def test_repair_renews_one_tag_and_only_its_days(spark, filled):
    cat, store, exports = filled
    before = _everything(spark, store, exports)
    mended = _catalog(spark, {"T_NAME": ("3", "SELECT broken SQL"), "T_COUNT": ("1", "SELECT id AS uid, 5 AS query_value FROM range(50)")})
    for _ in range(2):
        jobs.repair_days(spark, mended, store, 1, list(DAYS[1:]), exports)
        after = _everything(spark, store, exports)
        assert {k: v for k, v in after.items() if k[1] == DAYS[0] or k[0] == "t_name"} == \
            {k: v for k, v in before.items() if k[1] == DAYS[0] or k[0] == "t_name"}
        profile = {r["uid"]: (r["t_name"], r["t_count"]) for r in store.read_profile(DAYS[2]).collect()}
        assert profile["3"] == ("v0", "5") and profile["45"] == (None, "5") and len(profile) == 50
        longs = jobs.read_indexes(store, DAYS[1]).where("index_type = 'long'").collect()
        assert [(r["tag_value"], r["users"]) for r in longs] == [("5", 50)]


def test_erasure_finds_every_copy_and_a_stopped_run_is_finished(spark, filled, monkeypatch):
    cat, store, exports = filled
    dropped = store.tag_table(TagDef(9, "T_DROPPED", "dropped", "3", 9, None, "0"))
    store.replace_day(dropped, spark.createDataFrame([("007", "x"), ("7", "y"), ("8", None)], "uid string, tag_value string"),
                      DAYS[0], ["uid", "tag_value"])
    before = _everything(spark, store, exports)
    gone = spark.createDataFrame([(7,), (35,), (999,), (7,)], "member long")
    with monkeypatch.context() as stop:
        stop.setattr(erasure, "export_profile_files", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            erasure.erase_users(store, gone, exports)
    report = {(r["store"], r["dt"]): (r["removed"], r["remaining"]) for r in erasure.erase_users(store, gone, exports).collect()}
    assert report["index", DAYS[1]] == (3, 67) and report["export", DAYS[1]] == (2, 38)
    after = _everything(spark, store, exports)
    assert after["t_dropped", DAYS[0]] == ["Row(uid='8', tag_value=None, dt='2026-11-28')"]
    for key, rows in before.items():
        if key[0] != "index":
            assert after[key] == [r for r in rows if not any(f"uid='{u}'" in r for u in ("7", "007", "35"))]
    again = erasure.erase_users(store, gone, exports).collect()
    assert {r["removed"] for r in again} == {0} and len(again) == 12


def test_erasure_builds_only_index_rows_of_the_erased_anew(spark, monkeypatch):
    store = new_store(spark, "erased")
    tags = [TagDef(0, "T_NAME", "name", "3", 0, None, "1")]
    wide = spark.createDataFrame([("7", "a"), ("007", "a"), ("8", "a"), ("9", "b"), ("7", "c"), ("10", None)], "uid string, t_name string")
    store.replace_day(store.tag_table(tags[0]), spark.createDataFrame([(None, "a"), ("x", None), ("07", "a"), ("7", "a")],
                                                                    "uid string, tag_value string"), DAYS[0], ["uid", "tag_value"])
    jobs.build_indexes(store, wide, tags, DAYS[0])
    # An index row without a value, and a profile without users.
    table, columns = store.index_table("string"), ["tag_code", "tag_value", "bucket", "users", "us", "members"]
    odd = store.read_day(table, DAYS[0]).where("tag_value = 'a'").withColumn("tag_value", F.lit(None).cast("string"))
    store.replace_day(table, store.read_day(table, DAYS[0]).unionByName(odd), DAYS[0], columns)
    store.write_profile(wide.limit(0), DAYS[1])

    built, build = [], erasure.bitmap_index
    monkeypatch.setattr(erasure, "bitmap_index", lambda cells, *keys: built.extend(cells.collect()) or build(cells, *keys))
    report = erasure.erase_users(store, spark.createDataFrame([(7,), (None,)], "member long"))
    assert {tuple(r) for r in report.collect()} == {("tags", DAYS[0], 2, 2), ("profile", DAYS[1], 0, 0), ("index", DAYS[0], 3, 3)}
    assert {(r["tag_value"], r["member"]) for r in built} == {("a", 8), (None, 8)}
    left = store.read_day(table, DAYS[0]).select("tag_value", "users", "us", "members").collect()
    assert sorted(map(tuple, left), key=str) == [("a", 1, None, [8]), ("b", 1, None, [9]), (None, 1, None, [8])]


def test_a_stopped_profile_write_leaves_one_to_read(spark, filled):
    _, store, _ = filled
    old = store.read_profile(DAYS[0]).count()
    new = spark.createDataFrame([("1", "a")], "uid string, t_new string")
    bad = new.select("uid", F.raise_error(F.lit("stopped")).cast("string").alias("t_new"))
    with pytest.raises(Exception):
        store.write_profile(bad, DAYS[0])
    assert store.read_profile(DAYS[0]).count() == old
    # The old profile is gone and its successor complete when the run stops here.
    table = "tg_merge_profile_20261128"
    new.write.parquet(f"{store.location(table)}_next", mode="overwrite")
    new.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.location(table), mode="overwrite")
    assert store.read_profile(DAYS[0]).columns == ["uid", "t_new"]
    assert DAYS[0] in store.profile_days()


def test_large_totals_are_kept_and_other_tags_have_their_precision(spark):
    big, small = "SELECT 1 AS uid, 1234567.891 AS query_value", "SELECT 1 AS uid, 12.345 AS query_value"
    cat = _catalog(spark, {"T_BIG": ("2", big), "T_SMALL": ("2", small)}, precisions={"t_big": (26, 2)})
    store = new_store(spark, "precision")
    profile = jobs.daily_run(spark, cat, store, DAYS[0], fresh_dir(spark, "export"))
    jobs.build_indexes(store, profile, jobs.enabled_defs(cat), DAYS[0])
    assert dict(store.read_table("t_big").dtypes)["tag_value"] == "decimal(26,2)"
    assert dict(store.read_table("t_small").dtypes)["tag_value"] == "decimal(6,2)"
    assert profile.first().asDict() == {"uid": "1", "t_big": "1234567.89", "t_small": "12.35"}
    assert sorted(r["tag_value"] for r in jobs.read_indexes(store, DAYS[0]).collect()) == ["12.35", "1234567.89"]
    with pytest.raises(Exception):
        jobs.daily_run(spark, _catalog(spark, {"T_BIG": ("2", big)}), new_store(spark), DAYS[0], fresh_dir(spark, "export"))


def test_values_that_do_not_fit_fail_under_either_setting(spark):
    rows = spark.createDataFrame([("1", "12345.6")], "uid string, tag_value string")
    former = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="can't be stored"):
                tag_typed_value(rows, "2").collect()
            assert tag_typed_value(rows, "2", lenient=True).first()["tag_value"] is None
            assert tag_typed_value(rows, "2", precision=(8, 1)).first()["tag_value"] == Decimal("12345.6")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", former)


def test_unknown_tables_stop_a_run_before_any_write(spark):
    cat = _catalog(spark, {"T_GOOD": ("1", "SELECT 1 AS uid, 1 AS query_value"),
                           "T_LOST": ("1", "SELECT 1 AS uid, 1 AS query_value FROM no_such_table")})
    store = new_store(spark)
    for run in (lambda: jobs.compute_tag(spark, cat, store, 1, DAYS[0]), lambda: jobs.compute_all_tags(spark, cat, store, DAYS[0])):
        with pytest.raises(Exception, match="no_such_table"):
            run()
        assert store.tag_tables() == []


def test_histories_do_not_depend_on_the_order_of_days(spark):
    draw, days = random.Random(2), [f"2026-11-0{d}" for d in range(1, 7)]
    cells = {d: [(str(u), t, draw.choice("ab")) for u in range(12) for t in ("t1", "t2") if draw.random() < 0.8] for d in days}

    def frame(day):
        return spark.createDataFrame(cells[day], "uid string, tag_code string, tag_value string")

    expected = set()
    for user, tag in {(u, t) for d in days for u, t, _ in cells[d]}:
        values = [next((v for u, t, v in cells[d] if (u, t) == (user, tag)), None) for d in days]
        start = 0
        for k in range(1, len(days) + 1):
            if k == len(days) or values[k] != values[start]:
                if values[start] is not None:
                    expected.add((user, tag, values[start], days[start], days[k - 1] if k < len(days) else history.OPEN))
                start = k
    for order in (days + days[-1:], [days[k] for k in (3, 0, 5, 1, 4, 2, 1)]):
        store = new_store(spark, "history")
        for day in order:
            spans = history.add_day(store, frame(day), day)
        found = list(map(tuple, spans.collect()))
        assert len(found) == len(set(found)) and set(found) == expected


def _order(n, user, status, amount, created, changed, dt):
    row = {"id": n, "user_id": user, "order_status": status, "total_amount": None if amount is None else Decimal(amount),
           "create_time": created, "operate_time": changed, "dt": dt}
    return tuple(row.get(f.name) for f in ORDER_INFO.fields)


def test_order_tags_take_back_what_later_changes_undo(spark, tmp_path):
    day = lambda d, h=9: datetime(2026, 11, d, h)
    loads = [
        _order(1, 7, "1002", "10.50", day(1), None, "2026-11-01"), _order(1, 7, "1006", "10.50", day(1), day(3), "2026-11-03"),
        _order(2, 7, "1004", "5.25", day(2), None, "2026-11-02"), _order(3, 7, "1002", "1.00", day(5), day(5), "2026-11-05"),
        _order(3, 8, "1002", "1.00", day(5), day(6), "2026-11-06"), _order(4, 9, "1002", "3.00", day(4), None, "2026-11-04"),
        _order(4, None, "1002", "3.00", day(4), day(5), "2026-11-05"), _order(5, 8, "1002", None, day(4), None, "2026-11-04"),
    ]
    expected = {7: (2, Decimal("5.25"), day(2)), 8: (2, Decimal("1.00"), day(5))}
    for k, seed in enumerate((1, 2)):
        rows = loads + loads[:4]
        random.Random(seed).shuffle(rows)
        source, out = f"{tmp_path}/in{k}", f"file://{tmp_path}/out{k}"
        for at in range(0, len(rows), 4):
            spark.createDataFrame(rows[at:at + 4], ORDER_INFO).repartition(2).write.mode("append").parquet(source)
            # Every call is a restart from the saved progress.
            tags = streaming_order_tags(spark, source, out, f"{out}_progress", files_per_batch=1)
        assert {r["user_id"]: (r["orders"], r["paid_amount"], r["last_order_time"]) for r in tags.collect()} == expected


def test_order_stream_stores_changed_orders_only_and_holds_none_in_memory(spark, tmp_path):
    day = lambda d: datetime(2026, 11, d, 9)
    first = [_order(n, n % 3, "1002", "2.50", day(2), day(3), "2026-11-03") for n in range(20)]
    older = [_order(n, 9, "1001", "2.50", day(2), None, "2026-11-02") for n in range(20)]
    refund = [_order(4, 1, "1006", "2.50", day(2), day(4), "2026-11-04")]
    source, out = f"{tmp_path}/in", f"file://{tmp_path}/out"
    for rows in (first, first[:5] + older + refund):
        spark.createDataFrame(rows, ORDER_INFO).write.mode("append").parquet(source)
        tags = streaming_order_tags(spark, source, out, f"{out}_progress")
    assert {r["user_id"]: (r["orders"], r["paid_amount"]) for r in tags.collect()} == {
        0: (7, Decimal("17.50")), 1: (7, Decimal("15.00")), 2: (6, Decimal("15.00"))}
    stored = spark.read.parquet(out)
    assert [r["id"] for r in stored.where("batch = 1").collect()] == [4] and stored.count() == 21
    # Orders kept as stream state would fill the executors' memory as their number grows.
    assert not (tmp_path / "out_progress" / "state").exists()
