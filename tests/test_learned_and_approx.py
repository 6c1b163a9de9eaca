"""Jobs without a single exact answer, checked by brute force, error bounds or held-out quality."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tagloom.operators.audience import all_of, has
from tagloom.plans import index_reports as X
from tagloom.plans import tag_runs
from tagloom.plans import warehouse_reports as W
from tagloom.plans.context import open_catalog
from tagloom.operators.catalog import enabled_defs
from tagloom.sources.warehouse import read_table

DAY = "2026-11-30"


def test_sketch_counts_are_close_and_small_ones_exact(spark, sf01):
    exact = {(r.tag_code, r.tag_value): r.users for r in X.tag_value_counts_exact(spark, sf01, DAY).collect()}
    approx = {(r.tag_code, r.tag_value): r.users_estimate
              for r in X.approx_tag_value_counts(spark, sf01, DAY).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_merged_sketches_size_an_or_audience(spark, sf01):
    pairs = [("tg_base_gender", "male"), ("tg_trade_order_count", "1")]
    est = X.approx_audience_size(spark, sf01, DAY, {"b": pairs}).first().users_estimate
    cells = X.profile_cells(spark, sf01, DAY, {"tg_base_gender", "tg_trade_order_count"})
    hit = (((F.col("tag_code") == pairs[0][0]) & (F.col("tag_value") == pairs[0][1]))
           | ((F.col("tag_code") == pairs[1][0]) & (F.col("tag_value") == pairs[1][1])))
    exact = cells.where(hit).select("member").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_amount_quantiles_rank_error(spark, sf01):
    amounts = np.sort(np.array([float(r[0]) for r in W.order_latest_state(spark, sf01)
                                .where("total_amount is not null").select("total_amount").collect()]))
    n = len(amounts)
    for r in W.approx_amount_quantiles(spark, sf01).collect():
        lo = np.searchsorted(amounts, r.amount, side="left")
        hi = np.searchsorted(amounts, r.amount, side="right")
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, r


def test_compute_all_tags_is_every_enabled_tag(spark, sf01):
    got = tag_runs.compute_all_tags(spark, sf01, DAY)
    snap = open_catalog(spark, sf01)
    parts = []
    for tag in enabled_defs(snap):
        rows = tag_runs.catalog_tag(spark, sf01, tag.task_id)
        parts.append(rows.select("uid", F.lit(tag.table_name).alias("tag_code"),
                                 F.col("tag_value").cast("string").alias("tag_value")))
    want = parts[0]
    for p in parts[1:]:
        want = want.unionByName(p)
    assert got.select("uid", "tag_code", "tag_value").exceptAll(want).isEmpty()
    assert want.exceptAll(got.select("uid", "tag_code", "tag_value")).isEmpty()
    assert {r.dt for r in got.select("dt").distinct().collect()} == {DAY}


def test_daily_run_profile_is_built_from_computed_tags(spark, sf01):
    profile = tag_runs.daily_tag_run(spark, sf01, DAY)
    rows = tag_runs.compute_all_tags(spark, sf01, DAY)
    cells = rows.groupBy("uid", "tag_code").agg(F.max("tag_value").alias("v"))
    assert profile.count() == rows.select("uid").distinct().count()
    long = profile.unpivot("uid", profile.columns[1:], "tag_code", "v").where("v is not null")
    assert long.exceptAll(cells.where("v is not null").select("uid", "tag_code", "v")).isEmpty()


def test_unmatched_values_by_brute_force(spark, sf01):
    got = {(r.task_id, r.raw_value): (r.rows, r.users) for r in tag_runs.unmatched_raw_values(spark, sf01).collect()}
    src = [(r.uid, r.query_value) for r in tag_runs.tag_sql_source(spark, sf01, task_id=501).collect()]
    keys = {"M", "F", "U"}
    want = {}
    for uid, raw in src:
        if raw not in keys:
            rows, users = want.get(raw, (0, set()))
            want[raw] = (rows + 1, users | {uid})
    assert {k[1]: v for k, v in got.items() if k[0] == 501} == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_identity_components_by_union_find(spark, sf01):
    log = read_table(spark, sf01, "action_log")
    edges = [(r.mid, r.user_id) for r in log.where("user_id is not null").select("mid", "user_id").distinct().collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for mid, user in edges:
        parent[find(("m", mid))] = find(("u", user))
    best = {}
    for _, user in edges:
        root = find(("u", user))
        best[root] = min(best.get(root, user), user)
    got = {(r.node_type, r.node): r.identity_id for r in W.identity_stitch(spark, sf01).collect()}
    for mid, user in edges:
        assert got[("mid", mid)] == best[find(("m", mid))]
        assert got[("user", str(user))] == best[find(("u", user))]
    lonely = {r.mid for r in log.select("mid").distinct().collect()} - {m for m, _ in edges}
    assert all(got[("mid", m)] is None for m in lonely)


def _tables(spark, sf01):
    return read_table(spark, sf01, "action_log"), read_table(spark, sf01, "order_info")


def _held_out(scores):
    return scores.where("held_out AND gender IN ('M', 'F')").toPandas()


def test_dimension_problems_by_brute_force(spark, sf01):
    rows = {tuple(r) for r in read_table(spark, sf01, "dim_user_zip").collect()}
    fields = read_table(spark, sf01, "dim_user_zip").columns
    col = {name: i for i, name in enumerate(fields)}
    by_id = {}
    for r in rows:
        by_id.setdefault(r[col["id"]], []).append(r)
    want = {}
    for uid, versions in by_id.items():
        current = [v for v in versions if v[col["dt"]] == "9999-12-31"]
        if not current:
            want[(uid, "no_current")] = len(versions)
        if len(current) > 1:
            want[(uid, "many_current")] = len(current)
        mismatch = [v for v in versions if v[col["dt"]] != v[col["end_date"]]]
        if mismatch:
            want[(uid, "dt_mismatch")] = len(mismatch)
        overlapping = [v for v in versions if any(
            w is not v and v[col["start_date"]] <= w[col["end_date"]] and w[col["start_date"]] <= v[col["end_date"]]
            for w in versions)]
        if overlapping:
            want[(uid, "overlap")] = len(overlapping)

        def real(day):
            import datetime
            try:
                return day is not None and len(day) == 10 and bool(datetime.date.fromisoformat(day))
            except ValueError:
                return False

        bad = [v for v in current if not real(v[col["birthday"]])]
        if bad:
            want[(uid, "bad_birthday")] = len(bad)
    got = {(r.id, r.problem): r.rows for r in W.ingest_dim_user_zip(spark, sf01).collect()}
    assert got == want
