"""The command line runs the daily jobs against a warehouse folder."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tagloom.__main__ import main
from tagloom.session import fresh_dir
from tagloom.sources.warehouse import ACTION_LOG
from tagloom.streaming.action_stream import add_ingest_batch


def test_validate_reports_rule_defects(spark, sf01, capsys):
    assert main(["validate", "--warehouse", sf01]) == 1
    out = capsys.readouterr().out
    assert "missing_label" in out and "shadowed_rule" in out


def test_compute_tag_and_backfill(spark, sf01):
    store = fresh_dir(spark, "cli-store")
    database = "cli_" + uuid.uuid4().hex[:8]
    args = ["--warehouse", sf01, "--store", store, "--database", database]
    assert main(["compute-tag", *args, "--task-id", "501", "--dt", "2026-11-30"]) == 0
    assert main(["backfill", *args, "--task-id", "504", "--start", "2026-11-29", "--end", "2026-11-30"]) == 0
    days = {r.dt for r in spark.table(f"{database}.tg_trade_order_count").select("dt").distinct().collect()}
    assert days == {"2026-11-29", "2026-11-30"}
    assert spark.table(f"{database}.tg_base_gender").count() > 0


def test_a_repaired_tag_reaches_profile_and_indexes(spark, sf01):
    store = fresh_dir(spark, "cli-store")
    database = "cli_" + uuid.uuid4().hex[:8]
    args = ["--warehouse", sf01, "--store", store, "--database", database, "--dt", "2026-11-30"]
    assert main(["compute-tag", *args, "--task-id", "501"]) == 0
    assert main(["merge", *args]) == 0 and main(["index", *args]) == 0
    profile = spark.table(f"{database}.tg_merge_profile_20261130")
    indexed = spark.table(f"{database}.user_tag_value_string").agg(F.sum("users")).first()[0]
    assert profile.where("tg_base_gender IS NOT NULL").count() == indexed > 0
    assert profile.where("tg_trade_pay_way IS NOT NULL").isEmpty()


def test_repair_and_erase(spark, sf01, capsys):
    """A later session, which knows none of the tables, erases what an earlier one stored."""
    store, exports = fresh_dir(spark, "cli-store"), fresh_dir(spark, "cli-exports")
    args = ["--warehouse", sf01, "--store", store, "--database"]
    first, second = (f"cli_{uuid.uuid4().hex[:8]}" for _ in range(2))
    assert main(["repair", *args, first, "--decimal", "TG_TRADE_AVG_AMOUNT=12,3", "--task-id", "505", "--start", "2026-11-30",
                 "--end", "2026-11-30", "--exports", exports]) == 0
    amounts = spark.table(f"{first}.tg_trade_avg_amount")
    assert dict(amounts.dtypes)["tag_value"] == "decimal(12,3)"
    user, users = amounts.orderBy("uid").first()["uid"], amounts.count()
    capsys.readouterr()
    assert main(["erase", *args, second, "--users", user, "--exports", exports]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == 4 and all("removed=1" in line for line in out)
    assert f"profile\t2026-11-30\tremoved=1\tremaining={users - 1}" in out


def test_stores_are_verified_and_published(spark, sf01, capsys):
    store, exports, output = (fresh_dir(spark, f"cli-{name}") for name in ("store", "exports", "bitmaps"))
    args = ["--warehouse", sf01, "--store", store, "--database", "cli_" + uuid.uuid4().hex[:8]]
    assert main(["repair", *args, "--task-id", "501", "--start", "2026-11-30", "--end", "2026-11-30", "--exports", exports]) == 0
    assert main(["bitmaps", *args, "--dt", "2026-11-30", "--output", output]) == 0
    assert {r["tag_code"] for r in spark.read.parquet(output).collect()} == {"tg_base_gender"}
    assert main(["verify", *args, "--exports", exports]) == 0
    assert main(["compute-tag", *args, "--task-id", "504", "--dt", "2026-11-30"]) == 0
    capsys.readouterr()
    assert main(["verify", *args, "--exports", exports]) == 1
    assert "2026-11-30\tindex\ttg_trade_order_count\tmissing=" in capsys.readouterr().out


def test_users_and_log_are_kept_up(spark, sf01, capsys):
    users, log = fresh_dir(spark, "cli-users"), fresh_dir(spark, "cli-log")
    assert main(["merge-users", "--changes", f"{sf01}/dim_user_zip.parquet", "--users", users]) == 0
    dimension = spark.read.parquet(users)
    assert dimension.where("dt = '9999-12-31'").count() == dimension.select("id").distinct().count() > 0
    add_ingest_batch(spark.read.schema(ACTION_LOG).parquet(f"{sf01}/action_log.parquet").repartition(3), 0, log)
    capsys.readouterr()
    assert main(["compact-log", "--log", log]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines and all(line.endswith("files=1") for line in lines)
