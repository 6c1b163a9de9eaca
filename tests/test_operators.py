"""Operators on small rows built here, including odd ones, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from tagloom.operators import activity as ACT
from tagloom.operators import catalog as C
from tagloom.operators import tagging as TG
from tagloom.operators.profile import profile_pivot
from tagloom.sources.catalog import Catalog
from tagloom.sources.warehouse import ACTION_LOG, TAG_INFO, TASK_INFO, TASK_TAG_RULE

TS = dt.datetime(2026, 1, 1)


def rules_df(spark, rows):
    return spark.createDataFrame(rows, "query_value string, rule_id bigint, sub_tag_value string")


def test_rule_keys_are_read_as_the_raw_type(spark):
    source = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 7)], "uid bigint, query_value bigint")
    rules = rules_df(spark, [("01", 1, "one"), ("2", 2, "two's"), ("02", 3, "loser"), ("z", 4, "zed")])
    got = {r.uid: r.tag_value for r in TG.tag_rule_map(source, rules, 4).collect()}
    assert got == {"1": "one", "2": "two's", "3": None, "4": None}


def test_string_rules_match_exactly(spark):
    source = spark.createDataFrame([(1, "M"), (2, "m"), (3, " M"), (4, "M")], "uid int, query_value string")
    rules = rules_df(spark, [("M", 1, "male"), ("M", 4, "female")])
    got = sorted((r.uid, r.tag_value) for r in TG.tag_rule_map(source, rules, 2).collect())
    assert got == [("1", "male"), ("2", None), ("3", None), ("4", "male")]


def test_decimal_rounding_and_overflow(spark):
    rows = spark.createDataFrame([("a", "9999.994"), ("b", "12.345"), ("c", None)], "uid string, tag_value string")
    got = {r.uid: r.tag_value for r in TG.tag_typed_value(rows, "2").collect()}
    assert got == {"a": decimal.Decimal("9999.99"), "b": decimal.Decimal("12.35"), "c": None}
    over = spark.createDataFrame([("a", "9999.995")], "uid string, tag_value string")
    with pytest.raises(Exception):
        TG.tag_typed_value(over, "2").collect()
    assert TG.tag_typed_value(over, "2", lenient=True).first().tag_value is None
    with pytest.raises(ValueError):
        TG.tag_typed_value(over, "9")


def test_long_tag_rejects_labels_in_strict_mode(spark):
    rows = spark.createDataFrame([("a", "male")], "uid string, tag_value string")
    with pytest.raises(Exception):
        TG.tag_typed_value(rows, "1").collect()


def test_tag_sql_must_expose_uid_and_value(spark):
    with pytest.raises(ValueError):
        TG.tag_sql_source(spark, "select 1 as id, 2 as query_value")
    df = TG.tag_sql_source(spark, "select 1 as uid, :dt as query_value", "2026-11-30")
    assert df.first().query_value == "2026-11-30"


def _catalog(spark, tags, tasks=None, rules=()):
    tasks = tasks or [(1, "t", "1", None, None, None, None, None, None, "select 1 as uid, 1 as query_value", None, TS)]
    return Catalog(spark.createDataFrame(tasks, TASK_INFO), spark.createDataFrame(tags, TAG_INFO),
                   spark.createDataFrame(list(rules), TASK_TAG_RULE))


def _tag(i, code, vtype="3", task=1, parent=None):
    return (i, code, code, 2, parent, "2", vtype, task, None, TS, TS)


def test_validate_catalog_reports_each_defect(spark):
    tags = [_tag(1, "GOOD"), _tag(2, "BAD-CODE"), _tag(3, "Uid"), _tag(4, "dup"), _tag(5, "DUP"),
            _tag(6, "TYPED", vtype="7"), (7, "LABEL", "x", 3, 1, "3", None, None, None, TS, TS)]
    rules = [(1, 1, 1, "a", 7), (2, 1, 1, "a", 1), (3, 1, 1, "b", 99), (4, 1, 9, "c", 7)]
    got = sorted((r.problem, r.tag_id, r.rule_id) for r in C.validate_catalog(_catalog(spark, tags, rules=rules)).collect())
    assert got == sorted([
        ("bad_code", 2, None), ("reserved_code", 3, None), ("code_collision", 4, None),
        ("code_collision", 5, None), ("bad_type", 6, None), ("shadowed_rule", None, 2),
        ("missing_label", None, 3), ("missing_task", None, 4),
    ])


def test_validate_catalog_without_enabled_tags(spark):
    tasks = [(1, "t", "0", None, None, None, None, None, None, "select 1", None, TS)]
    got = [tuple(r) for r in C.validate_catalog(_catalog(spark, [_tag(1, "A")], tasks)).collect()]
    assert got == [("no_enabled_tags", None, None)]


def test_tag_tree_paths_with_cycle_and_missing_parent(spark):
    tags = [_tag(1, "ROOT"), _tag(2, "MID", parent=1), _tag(3, "LEAF", parent=2), _tag(4, "ORPHAN", parent=99),
            _tag(5, "CYC_A", parent=6), _tag(6, "CYC_B", parent=5), _tag(7, "INTO_CYCLE", parent=5)]
    tags += [_tag(100 + k, f"DEEP{k}", parent=(100 + k - 1) if k else 1) for k in range(40)]
    got = {r.id: (r.root_id, r.depth, r.path) for r in C.tag_tree_paths(_catalog(spark, tags).tags).collect()}
    assert got[3] == (1, 2, "ROOT/MID/LEAF")
    assert got[4] == (4, 0, "ORPHAN")
    assert got[5] == got[6] == got[7] == (None, None, None)
    assert got[139][0:2] == (1, 40) and got[139][2].startswith("ROOT/DEEP0/DEEP1/")


def test_pivot_keeps_catalog_columns_and_string_max(spark):
    rows = spark.createDataFrame([("1", "9", "a"), ("1", "10", "a"), ("2", None, "a"), ("3", "x", "gone")],
                                 "uid string, tag_value string, tag_code string")
    wide = profile_pivot(rows, ["a", "b"])
    got = {r.uid: (r.a, r.b) for r in wide.collect()}
    assert got == {"1": ("9", None), "2": (None, None)}


def _log(spark, rows):
    full = [(m, u, p, None, a, None, None, None, None, None, None, None, ts, ts.strftime("%Y-%m-%d"))
            for m, u, p, a, ts in rows]
    return spark.createDataFrame(full, ACTION_LOG)


def _sessions_by_hand(events, gap=1800):
    out = {}
    for user in {u for _, u, *_ in events if u is not None}:
        times = sorted((ts, p) for _, u, p, _, ts in events if u == user)
        sessions, cur = [], [times[0]]
        for t, p in times[1:]:
            if (t - cur[-1][0]).total_seconds() > gap:
                sessions.append(cur)
                cur = []
            cur.append((t, p))
        sessions.append(cur)
        for s in sessions:
            out[(user, s[0][0])] = (s[-1][0], len(s), len({p for _, p in s}))
    return out


def test_sessions_equal_a_sequential_scan(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 11, 1, 23, 0)
    events = []
    for user in (1, 2, 3):
        t = base
        for _ in range(60):
            t += dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 3600, 7200]))
            events.append(("m", user, rng.choice(["home", "cart", "search"]), None, t))
    events.append(("m", None, "home", None, base))  # anonymous rows are ignored
    got = {(r.user_id, r.session_start): (r.session_end, r.events, r.pages)
           for r in ACT.user_sessions(_log(spark, events)).collect()}
    want = _sessions_by_hand(list({e: None for e in events}))  # exact repeats collapse
    assert got == want


def test_cart_abandonment_window_edges(spark):
    t0 = dt.datetime(2026, 11, 3, 23, 30)
    events = [
        ("m", 1, "cart", "cart_add", t0),
        ("m", 1, "trade", "order_submit", t0 + dt.timedelta(hours=24)),  # exactly 24 hours: followed
        ("m", 2, "cart", "cart_add", t0),
        ("m", 2, "trade", "order_submit", t0 + dt.timedelta(hours=24, seconds=1)),
        ("m", 3, "cart", "cart_add", t0),
        ("m", 3, "trade", "order_submit", t0),  # the same instant is not after
        ("m", 4, "cart", "cart_add", t0),
        ("m", 4, "cart", "cart_add", t0 + dt.timedelta(minutes=10)),
        ("m", 4, "trade", "order_submit", t0 + dt.timedelta(minutes=5)),
    ]
    got = {r.user_id: (r.cart_adds, r.abandoned) for r in ACT.cart_abandonment(_log(spark, events)).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 1), 4: (2, 1)}


def test_identity_components_follow_long_chains(spark):
    t = dt.datetime(2026, 11, 1)
    chain = [(f"d{k}", k + 10, "home", None, t) for k in range(12)] + \
            [(f"d{k + 1}", k + 10, "home", None, t) for k in range(12)]
    events = chain + [("lonely", None, "home", None, t), ("solo", 5, "home", None, t)]
    got = {(r.node_type, r.node): r.identity_id for r in ACT.identity_components(_log(spark, events)).collect()}
    assert got[("mid", "d12")] == 10 and got[("user", "21")] == 10
    assert got[("mid", "lonely")] is None
    assert got[("user", "5")] == 5 and got[("mid", "solo")] == 5


def test_keyword_normalisation(spark):
    # Made-up search texts with odd spacing and case.
    df = spark.createDataFrame([("  Red　SHOES\t ",), ("red shoes",), (" ",)], "item string")
    got = [r.k for r in df.select(ACT.normalized_keyword(F.col("item")).alias("k")).collect()]
    assert got == ["red shoes", "red shoes", ""]


def _log_rows(n):
    row = {"page_id": "home", "item_type": "sku_id", "dt": "2026-01-01"}
    return [tuple((row | {"mid": f"m{k % 7}", "user_id": k % 40, "item": str(k % 11), "ts": TS + dt.timedelta(hours=k % 300)}).get(f.name)
                  for f in ACTION_LOG.fields) for k in range(n)]


def test_a_longer_log_is_deduplicated_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tagloom.session.ROWS_PER_TASK", 100, raising=False)
    rows = _log_rows(2000)
    found = ACT.dedup(spark.createDataFrame(rows + rows[:500], ACTION_LOG))
    assert found.rdd.getNumPartitions() == 25
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)


def test_a_longer_log_gets_its_weekly_tags_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tagloom.session.ROWS_PER_TASK", 100, raising=False)
    rows = _log_rows(2000)
    found = ACT.last_week_tags(spark.createDataFrame(rows + rows[:500], ACTION_LOG))
    assert found.rdd.getNumPartitions() == 25
    at = {f.name: k for k, f in enumerate(ACTION_LOG.fields)}
    seen = {(r[at["user_id"]], r[at["ts"]].date(), r[at["mid"]], r[at["item"]]) for r in rows}
    expected = set()
    for day in (TS.date() + dt.timedelta(days=k) for k in range(13)):
        week = [r for r in seen if 0 <= (day - r[1]).days < 7]
        for user in {r[0] for r in week}:
            own = [r for r in week if r[0] == user]
            expected.add((user, day, len({r[1] for r in own}), len({r[2] for r in own}), 0, len({r[3] for r in own})))
    assert set(map(tuple, found.collect())) == expected
