"""The history of all tags as spans of days with an unchanged value, kept up day by day.

Spans lie in one table, partitioned by their last day; those that reach the last stored day are open and
end on ``9999-12-31``.  Adding a new day so only rewrites the open spans and those that it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.plans.storage import HISTORY_TABLES, TagStore
from tagloom.session import cut_lineage

SPANS, DAYS = HISTORY_TABLES
OPEN = "9999-12-31"
COLUMNS = ["uid", "tag_code", "tag_value", "start_date"]


def merged_spans(spans: DataFrame, cells: DataFrame, day: str, before: str | None, after: str | None) -> DataFrame:
    """``spans`` with ``cells`` as the values of ``day``, whatever they said about that day.

    ``before`` and ``after`` are the stored days next to it, and ``spans`` those that touch any of the three.  Each span
    is cut at the day, and what remains on either side is joined with the day's own value if that is the same.
    """
    pieces = cells.select("uid", "tag_code", "tag_value", F.lit(day).alias("start_date"),
                          F.lit(day if after else OPEN).alias("end_date"), F.lit(1).alias("_side"))
    if before:
        pieces = pieces.unionByName(spans.where(F.col("start_date") <= before).withColumns(
            {"end_date": F.least("end_date", F.lit(before)), "_side": F.lit(0)}))
    if after:
        pieces = pieces.unionByName(spans.where(F.col("end_date") >= after).withColumns(
            {"start_date": F.greatest("start_date", F.lit(after)), "_side": F.lit(2)}))
    cell = Window.partitionBy("uid", "tag_code").orderBy("_side")
    joins = (F.lag("tag_value").over(cell) == F.col("tag_value")) & (F.lag("_side").over(cell) == F.col("_side") - 1)
    # A stop between two partitions may have left a span in both; the pieces are equal then.
    runs = pieces.distinct().withColumn("_new", F.when(joins, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(cell))
    return runs.groupBy("uid", "tag_code", "_run").agg(
        F.first("tag_value").alias("tag_value"), F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")).drop("_run")


def add_day(store: TagStore, cells: DataFrame, day: str) -> DataFrame:
    """Merge the profile cells (uid, tag_code, tag_value, none NULL) of one day into the stored spans and return all of them.

    Days may come in any order, and a day that comes again replaces what it said before.
    """
    store.partitioned_table(SPANS, "uid STRING, tag_code STRING, tag_value STRING, start_date STRING",
                            "days with an unchanged value, by their last day")
    store.partitioned_table(DAYS, "cells BIGINT", "days that the spans cover")
    # One row for each day of the history.
    days = sorted({r[0] for r in store.read_table(DAYS).select("dt").distinct().collect()} - {day})
    before = max((d for d in days if d < day), default=None)
    after = min((d for d in days if d > day), default=None)
    stored = store.read_table(SPANS).withColumnRenamed("dt", "end_date")
    touched = (F.col("end_date") >= (before or day)) & (F.col("start_date") <= (after or day))
    merged = cut_lineage(merged_spans(stored.where(touched), cells, day, before, after), "spans")
    rest = stored.where(~touched)
    ends = {r[0] for r in merged.select("end_date").distinct().unionByName(stored.where(touched).select("end_date").distinct()).collect()}
    for end in sorted(ends):
        store.replace_day(SPANS, rest.unionByName(merged).where(F.col("end_date") == end), end, COLUMNS)
    store.replace_day(DAYS, merged.agg(F.count("*").alias("cells")), day, ["cells"])
    return store.read_table(SPANS).select(*COLUMNS, F.col("dt").alias("end_date"))
