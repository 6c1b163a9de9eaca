"""Command line for the daily jobs, for use with ``spark-submit`` or ``python -m tagloom``.

Examples::

    python -m tagloom daily --warehouse /data/wh --store /data/tags --database tags --dt 2026-11-30
    python -m tagloom compute-tag --warehouse /data/wh --store /data/tags --database tags \\
        --task-id 501 --dt 2026-11-30
    python -m tagloom backfill --warehouse /data/wh --store /data/tags --database tags \\
        --task-id 501 --start 2026-11-01 --end 2026-11-30
    python -m tagloom merge --warehouse /data/wh --store /data/tags --database tags --dt 2026-11-30
    python -m tagloom index --warehouse /data/wh --store /data/tags --database tags --dt 2026-11-30
    python -m tagloom repair --warehouse /data/wh --store /data/tags --database tags \\
        --task-id 501 --start 2026-11-01 --end 2026-11-30 --exports /data/serving
    python -m tagloom erase --warehouse /data/wh --store /data/tags --database tags \\
        --users 17,29 --exports /data/serving
    python -m tagloom bitmaps --warehouse /data/wh --store /data/tags --database tags \\
        --dt 2026-11-30 --output /data/bitmaps
    python -m tagloom verify --warehouse /data/wh --store /data/tags --database tags --exports /data/serving
    python -m tagloom validate --warehouse /data/wh
    python -m tagloom merge-users --changes /data/changed-users/2026-11-30 --users /data/users
    python -m tagloom compact-log --log /data/log

The session is taken from ``spark-submit`` when there is one; otherwise a local
session is started.  Intermediate data goes below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from tagloom.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagloom", description="Daily user tags, profiles and indexes.")
    sub = parser.add_subparsers(dest="command", required=True)

    def job(name: str, help_text: str, store: bool = True) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--warehouse", required=True, help="folder holding the warehouse and catalog tables")
        if store:
            p.add_argument("--store", required=True, help="folder of the tag, profile and index tables")
            p.add_argument("--database", required=True, help="catalog database for those tables")
            p.add_argument("--decimal", action="append", default=[], metavar="CODE=DIGITS,PLACES",
                           help="a decimal tag that needs another precision than 6,2")
        return p

    daily = job("daily", "compute all enabled tags, merge, export and index one day")
    daily.add_argument("--dt", required=True)
    daily.add_argument("--export", required=True, help="folder for the uid-sorted profile files")
    one = job("compute-tag", "compute one tag for one day")
    one.add_argument("--task-id", type=int, required=True)
    one.add_argument("--dt", required=True)
    one.add_argument("--lenient", action="store_true", help="unrepresentable values become NULL")
    back = job("backfill", "recompute one tag for a range of days")
    back.add_argument("--task-id", type=int, required=True)
    back.add_argument("--start", required=True)
    back.add_argument("--end", required=True)
    merge = job("merge", "merge one day's stored tags into its profile, without computing any")
    merge.add_argument("--dt", required=True)
    merge.add_argument("--export", help="folder for the uid-sorted profile files")
    index = job("index", "rebuild one day's indexes from its stored profile")
    index.add_argument("--dt", required=True)
    repair = job("repair", "recompute one tag for a range of days and renew their profiles, exports and indexes")
    repair.add_argument("--task-id", type=int, required=True)
    repair.add_argument("--start", required=True)
    repair.add_argument("--end", required=True)
    repair.add_argument("--exports", required=True, help="folder that holds one export for each day")
    erase = job("erase", "remove users from all stored days")
    erase.add_argument("--users", required=True, help="integer user ids with commas between")
    erase.add_argument("--exports", help="folder that holds one export for each day")
    bitmaps = job("bitmaps", "publish one day's indexes as a Roaring bitmap for each tag value")
    bitmaps.add_argument("--dt", required=True)
    bitmaps.add_argument("--output", required=True, help="folder of all published days")
    verify = job("verify", "compare all stored days with their tag tables")
    verify.add_argument("--exports", help="folder that holds one export for each day")
    job("validate", "list catalog defects", store=False)
    users = sub.add_parser("merge-users", help="merge changed user records into the versioned user dimension")
    users.add_argument("--changes", required=True, help="Parquet files of changed records with id and start_date")
    users.add_argument("--users", required=True, help="folder of the dimension")
    compact = sub.add_parser("compact-log", help="merge the small files of the ingested log")
    compact.add_argument("--log", required=True, help="folder of the ingested log")
    args = parser.parse_args(argv)

    from tagloom.operators.catalog import check_catalog, enabled_defs, validate_catalog
    from tagloom.plans import jobs
    from tagloom.plans.context import open_catalog
    from tagloom.plans.erasure import erase_users
    from tagloom.plans.storage import TagStore
    from tagloom.plans.tag_runs import day_range
    from tagloom.plans.user_history import merge_user_records
    from tagloom.plans.verification import verify_stores
    from tagloom.sources.warehouse import register_warehouse, stored_tables
    from tagloom.streaming.compaction import compact_log

    spark = _session()
    if args.command == "merge-users":
        merge_user_records(spark.read.parquet(args.changes), args.users)
        return 0
    if args.command == "compact-log":
        for row in compact_log(spark, args.log).orderBy("event_day").collect():
            print(f"{row.event_day}\trows={row.rows}\tfiles={row.files}")
        return 0
    snap = open_catalog(spark, args.warehouse)
    if args.command == "validate":
        problems = validate_catalog(snap).collect()
        for row in problems:
            print(f"{row.problem}\ttag={row.tag_id}\trule={row.rule_id}")
        return 1 if problems else 0
    precisions = {code: tuple(map(int, p.split(","))) for code, p in (d.split("=") for d in args.decimal)}
    snap = replace(snap, precisions=precisions)
    store = TagStore(spark, args.store, args.database)
    if args.command == "erase":
        users = spark.createDataFrame([(int(u),) for u in args.users.split(",")], "member long")
        for row in erase_users(store, users, args.exports).orderBy("store", "dt").collect():
            print(f"{row.store}\t{row.dt}\tremoved={row.removed}\tremaining={row.remaining}")
        return 0
    if args.command == "verify":
        differences = verify_stores(store, enabled_defs(snap), args.exports).orderBy("dt", "store", "tag_code").collect()
        for row in differences:
            print(f"{row.dt}\t{row.store}\t{row.tag_code}\tmissing={row.missing}\textra={row.extra}")
        return 1 if differences else 0
    if args.command == "bitmaps":
        jobs.export_bitmaps(store, args.output, args.dt)
        return 0
    if args.command in ("merge", "index"):
        check_catalog(snap, runs_sql=False)
        if args.command == "merge":
            jobs.merge_profile(store, enabled_defs(snap), args.dt, args.export)
        else:
            jobs.build_indexes(store, store.read_profile(args.dt), enabled_defs(snap), args.dt)
        return 0
    register_warehouse(spark, args.warehouse, stored_tables(spark, args.warehouse))
    if args.command == "daily":
        jobs.daily_run(spark, snap, store, args.dt, args.export)
    elif args.command == "compute-tag":
        jobs.compute_tag(spark, snap, store, args.task_id, args.dt, lenient=args.lenient)
    elif args.command == "backfill":
        jobs.backfill(spark, snap, store, args.task_id, day_range(args.start, args.end))
    elif args.command == "repair":
        jobs.repair_days(spark, snap, store, args.task_id, day_range(args.start, args.end), args.exports)
    return 0


if __name__ == "__main__":
    sys.exit(main())
