"""Opening a warehouse folder: catalog snapshot, stored tag rows and a fresh tag store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.catalog import profile_codes
from tagloom.plans.storage import TagStore
from tagloom.session import fresh_dir
from tagloom.sources.catalog import Catalog, catalog_from_files, snapshot
from tagloom.sources.warehouse import WAREHOUSE_TABLES, read_table, register_warehouse, stored_tables


def open_catalog(spark: SparkSession, base: str) -> Catalog:
    """Copy the catalog under ``base`` once."""
    return snapshot(catalog_from_files(spark, base))


def stored_tags(spark: SparkSession, base: str) -> DataFrame:
    """The stored daily tag values of all tags, long form (uid, tag_value, tag_code, dt)."""
    return read_table(spark, base, "tag_rows")


def enabled_codes(spark: SparkSession, base: str) -> list[str]:
    """The profile's tag columns by the catalog under ``base``, for reports that need nothing else of it."""
    return profile_codes(catalog_from_files(spark, base))


def new_store(spark: SparkSession, label: str = "tag-store") -> TagStore:
    """A new, empty tag store below the session's shared folder."""
    return TagStore(spark, fresh_dir(spark, label), f"tagloom_{uuid.uuid4().hex[:12]}")


def with_warehouse(spark: SparkSession, base: str, tasks: DataFrame) -> None:
    """Make the warehouse tables that the SQL of ``tasks`` names visible to it, and the usual ones."""
    names = stored_tables(spark, base)
    named = tasks.agg(*(F.max(F.lower("task_sql").contains(name.lower())) for name in names)).first()
    register_warehouse(spark, base, tuple(n for n, found in zip(names, named) if found or n in WAREHOUSE_TABLES))
