"""Exact time gaps, late rows, reloaded days and text values that need escapes, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from tagloom.operators import activity, ingest
from tagloom.operators.catalog import validate_catalog
from tagloom.sources.catalog import Catalog
from tagloom.sources.text import read_delimited, write_delimited
from tagloom.sources.warehouse import ACTION_LOG, TAG_INFO, TASK_INFO, TASK_TAG_RULE
from tagloom.streaming.action_stream import add_activity_batch, add_ingest_batch, ingested_log


def _log(spark, rows):
    names = [f.name for f in ACTION_LOG.fields] if hasattr(ACTION_LOG, "fields") else \
        [c.split()[0] for c in ACTION_LOG.split(", ")]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, ACTION_LOG)


def _row(ts, dt="2026-11-01", **more):
    return {"mid": "m", "user_id": 1, "page_id": "home", "action_id": "view", "ts": ts, "dt": dt} | more


def test_sessions_split_after_more_than_thirty_minutes(spark):
    noon, later = datetime(2026, 11, 1, 12), datetime(2026, 11, 1, 12, 30)
    assert activity.user_sessions(_log(spark, [_row(noon), _row(later)])).count() == 1
    half = later.replace(microsecond=500_000)
    assert activity.user_sessions(_log(spark, [_row(noon), _row(half)])).count() == 2


def test_very_late_rows_are_merged(spark, tmp_path):
    path = f"file://{tmp_path}/log"
    add_ingest_batch(_log(spark, [_row(datetime(2026, 11, 1), dt="2026-11-11")]), 0, path)
    assert [r["dt"] for r in ingested_log(spark, path).collect()] == ["2026-11-11"]


def test_a_stopped_batch_costs_no_row_of_another(spark, tmp_path):
    path, rows, counts = (f"file://{tmp_path}/{n}" for n in ("log", "rows", "counts"))
    first = _log(spark, [_row(datetime(2026, 11, 1, h)) for h in range(3)])
    second = _log(spark, [_row(datetime(2026, 11, 1, h), user_id=2) for h in range(2, 6)])
    # The second batch stops after half of its rows and is replayed whole.
    for n, batch in enumerate((first, second.limit(2), second)):
        add_ingest_batch(batch, min(n, 1), path)
        add_activity_batch(batch, min(n, 1), rows, counts)
        assert ingested_log(spark, path).where("user_id = 1").count() == 3
    assert ingested_log(spark, path).count() == 7
    assert [(r.active_users, r.events) for r in spark.read.parquet(counts).collect()] == [(2, 7)]


def test_a_rule_without_a_label_shadows_no_other(spark):
    rules = spark.createDataFrame([(1, 9, 5, "a", 404), (2, 9, 5, "a", 11), (3, 9, 5, "a", 12)], TASK_TAG_RULE)
    labels = spark.createDataFrame([(n, *[None] * 10) for n in (11, 12)], TAG_INFO)
    found = validate_catalog(Catalog(spark.createDataFrame([], TASK_INFO), labels, rules)).collect()
    assert [r.rule_id for r in found if r.problem == "shadowed_rule"] == [3]


def test_loading_a_day_keeps_the_quarantine_of_others(spark, tmp_path):
    path = f"file://{tmp_path}/loaded"
    for day in ("2026-11-01", "2026-11-02"):
        rows = _log(spark, [_row(datetime(2026, 11, 1), dt=day), _row(None, dt=day)])
        table = ingest.load_by_day(ingest.checked(rows, ingest.action_log_rules()), path)
    assert table.where("reason IS NOT NULL").count() == 2
    assert dict(table.dtypes)["dt"] == "string"


def test_quarantined_rows_keep_an_empty_day(spark, tmp_path):
    rows = _log(spark, [_row(datetime(2026, 11, 1), dt=day) for day in ("", None, "2026-11-01", "no day")])
    table = ingest.load_by_day(ingest.checked(rows, ingest.action_log_rules()), f"file://{tmp_path}/loaded")
    assert {(r["dt"], r["reason"]) for r in table.collect()} == \
        {("", "bad_dt"), (None, "missing_dt"), ("2026-11-01", None), ("no day", "bad_dt")}


def test_text_tables_keep_every_value(spark, tmp_path):
    values = ["a\rb", "a\r\nb", "\t", "\\", "\\t", "\\\\n", "\\N", "", None, " x ", '"q"', "\n"]
    path = f"file://{tmp_path}/text"
    write_delimited(spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string"), path)
    back = {r["k"]: r["v"] for r in read_delimited(spark, path, "k int, v string").collect()}
    assert [back[k] for k in range(len(values))] == values
