"""The tag catalog: tasks, tags and value rules, copied once per run.

The catalog is configuration, not user data: it decides which SQL runs and
which columns the profile has.  A run copies it once into the shared folder, so
that all of its stages see the same enabled tags.  Only the definitions of
enabled tags, as many as the profile has columns, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tagloom.session import cut_lineage
from tagloom.sources.warehouse import TAG_INFO, TASK_INFO, TASK_TAG_RULE, read_table


@dataclass(frozen=True)
class Catalog:
    """The three tables, and the digits and places of decimal tags that need others than the default."""

    tasks: DataFrame
    tags: DataFrame
    rules: DataFrame
    precisions: dict[str, tuple[int, int]] = field(default_factory=dict)

    def precision(self, tag_code: str | None) -> tuple[int, int]:
        return {code.lower(): p for code, p in self.precisions.items()}.get((tag_code or "").lower(), (6, 2))

    @property
    def spark(self) -> SparkSession:
        return self.tasks.sparkSession


def catalog_from_files(spark: SparkSession, base: str) -> Catalog:
    """The three catalog tables stored as Parquet under ``base``."""
    return Catalog(
        tasks=read_table(spark, base, "task_info"),
        tags=read_table(spark, base, "tag_info"),
        rules=read_table(spark, base, "task_tag_rule"),
    )


def catalog_from_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                      tables: tuple[str, str, str] = ("task_info", "tag_info", "task_tag_rule")) -> Catalog:
    """The catalog kept in a relational database, cast to the fixed schemas."""
    props = dict(properties or {})

    def load(table: str, schema) -> DataFrame:
        df = spark.read.jdbc(url, table, properties=props)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    return Catalog(load(tables[0], TASK_INFO), load(tables[1], TAG_INFO), load(tables[2], TASK_TAG_RULE))


def snapshot(catalog: Catalog) -> Catalog:
    """Copy the catalog once; all later stages of a run use this copy only."""
    tasks, tags, rules = (cut_lineage(table.select(schema.fieldNames()), "catalog") for table, schema in (
        (catalog.tasks, TASK_INFO), (catalog.tags, TAG_INFO), (catalog.rules, TASK_TAG_RULE)))
    return replace(catalog, tasks=tasks, tags=tags, rules=rules)
