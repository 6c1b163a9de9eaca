"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from tagloom.plans import index_reports as X
from tagloom.plans import profile_reports as P
from tagloom.plans import warehouse_reports as W

DAY = "2026-11-30"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_and_codes_reach_the_scan(spark, sf01):
    plan = _plan(P.tag_value_counts(spark, sf01, DAY))
    assert "EqualTo(dt,2026-11-30)" in plan and "In(tag_code" in plan
    assert "ReadSchema: struct<uid:string,tag_value:string,tag_code:string,dt:string>" in plan


def test_index_needs_two_shuffles_and_no_python(spark, sf01):
    plan = _plan(X.bitmap_index(spark, sf01, DAY))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_keywords_limit_each_day_before_the_shuffle(spark, sf01):
    plan = _plan(W.top_search_keywords(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_log_filters_are_pushed_below_deduplication(spark, sf01):
    plan = _plan(W.top_search_keywords(spark, sf01))
    assert "PushedFilters: [IsNotNull(page_id), IsNotNull(item_type), EqualTo(page_id,search)" in plan
