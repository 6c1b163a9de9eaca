"""Tags whose SQL reads other tags: which tables of tags it names, and in what order they can be computed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from graphlib import CycleError, TopologicalSorter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.catalog import TagDef
from tagloom.operators.tagging import tag_sql_source


@contextmanager
def views(spark: SparkSession) -> Iterator[dict[str, DataFrame]]:
    """A dictionary of tables to show to SQL; leaving the block drops their views."""
    shown: dict[str, DataFrame] = {}
    try:
        yield shown
    finally:
        for name in shown:
            spark.catalog.dropTempView(name)


def show(shown: dict[str, DataFrame], name: str, rows: DataFrame) -> None:
    rows.createOrReplaceTempView(name)
    shown[name] = rows


def tags_read(spark: SparkSession, tag: TagDef, known: dict[str, TagDef], dt: str) -> set[str]:
    """The codes of ``known`` tags whose tables the tag's SQL reads; any other fault in it is raised.

    Spark names the missing tables itself, so a code in a text or as a column isn't taken for one.
    """
    words = set(re.findall(r"\w+", (tag.task_sql or "").lower())) & set(known)
    # A table of that name in the current database would hide that it is missing.
    found = {code for code in words if spark.catalog.tableExists(code)}
    with views(spark) as shown:
        while True:
            for code in found - set(shown):
                show(shown, code, spark.createDataFrame([], f"uid string, tag_value {known[code].stored_type}"))
            try:
                tag_sql_source(spark, tag.task_sql, dt)
                return found
            except AnalysisException as fault:
                name = (fault.getMessageParameters() or {}).get("relationName", "").replace("`", "").lower()
                if fault.getCondition() != "TABLE_OR_VIEW_NOT_FOUND" or name not in words - found:
                    raise
                found.add(name)


def reading_order(spark: SparkSession, tags: list[TagDef], known: list[TagDef], dt: str) -> tuple[dict[str, TagDef], dict[str, set[str]]]:
    """``tags`` and all tags that they read, by code, with the codes that each reads.

    ``known`` are the tags that may be read besides them.  Tags that read each other in a circle are an error.
    """
    by_code = {t.table_name: t for t in [*known, *tags]}
    reads: dict[str, set[str]] = {}
    waiting = [t.table_name for t in tags]
    while waiting:
        code = waiting.pop()
        if code not in reads:
            reads[code] = tags_read(spark, by_code[code], by_code, dt)
            waiting.extend(reads[code])
    try:
        TopologicalSorter(reads).prepare()
    except CycleError as fault:
        raise ValueError(f"tags read each other in a circle: {' <- '.join(fault.args[1])}") from None
    return {code: by_code[code] for code in reads}, reads
