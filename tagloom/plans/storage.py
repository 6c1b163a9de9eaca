"""Where tag tables, daily profiles and the typed indexes are kept.

A :class:`TagStore` is one database in the session catalog whose tables live
in folders below one root.  Every write of a day is a replacement: the rows
are written once, beside the stored day, and put in its place when all are
complete (so a failing cast or an invalid id stops the run with the table
untouched), leaving the other days intact and emptying the day when there are no
rows.  Reruns are therefore idempotent and a stopped run is repaired by running it again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.catalog import TagDef
from tagloom.session import discard, has_files, move

INDEX_TYPES = ("string", "long", "decimal", "date")
INDEX_VALUE_TYPES = {"string": "string", "long": "bigint", "decimal": "decimal(38,10)", "date": "date"}
HISTORY_TABLES = ("tag_value_spans", "tag_value_span_days")
_NAME = re.compile(r"^[A-Za-z0-9_]+$")
_PROFILE = re.compile(r"^tg_merge_profile_(\d{4})(\d\d)(\d\d)(?:_next)?$")


def profile_table_name(dt: str) -> str:
    """The day's wide table, such as ``tg_merge_profile_20261130``."""
    return "tg_merge_profile_" + dt.replace("-", "")


def index_table_name(index_type: str) -> str:
    return f"user_tag_value_{index_type}"


class TagStore:
    """Tag tables, profiles and indexes in database ``database`` under folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        if not _NAME.match(database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :loc", args={"loc": self.root})
        self._turns: dict[str, Lock] = defaultdict(Lock)

    def qualified(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"not a plain table name: {table!r}")
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def has_files(self, path: str) -> bool:
        return has_files(self.spark, path)

    def _tables(self) -> list[str]:
        """All tables below the store's folder, also those of earlier sessions."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in found.listStatus(folder)] if found.exists(folder) else []
        return sorted(n for n in names if _NAME.match(n))

    def profile_days(self) -> list[str]:
        """The days that have a stored profile."""
        found = {m.groups() for m in (_PROFILE.match(n) for n in self._tables()) if m}
        return ["-".join(parts) for parts in sorted(found)]

    def tag_tables(self) -> list[str]:
        """The tables of all tags that were ever stored, whether the catalog still has them or not."""
        others = {index_table_name(t) for t in INDEX_TYPES} | set(HISTORY_TABLES)
        tables = [n for n in self._tables() if n not in others and not _PROFILE.match(n)]
        for table in tables:
            if not self.exists(table):
                files = self.spark.read.option("recursiveFileLookup", True).parquet(self.location(table))
                self.partitioned_table(table, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema), table)
        return tables

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def partitioned_table(self, table: str, columns: str, comment: str) -> str:
        """Create a table of one partition ``dt`` for each day if it is absent."""
        name = self.qualified(table)
        if not self.exists(table):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}, dt STRING) USING parquet "
                f"PARTITIONED BY (dt) COMMENT :c LOCATION :loc",
                args={"c": comment, "loc": self.location(table)},
            )
            # The folder may already hold days written by an earlier session.
            if self.has_files(self.location(table)):
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return table

    def tag_table(self, tag: TagDef) -> str:
        """Create the tag's table (``uid``, typed ``tag_value``, partition ``dt``) if absent."""
        return self.partitioned_table(tag.table_name, f"uid STRING, tag_value {tag.stored_type}",
                                        tag.tag_name or tag.tag_code)

    def replace_day(self, table: str, rows: DataFrame, dt: str, columns: list[str]) -> None:
        """Replace partition ``dt`` of ``table`` with ``rows``.

        They are written beside the stored day and take its place when all are complete, so a failure leaves
        it as it was, and they may be read from that day.
        """
        old = set(self.read_day(table, dt).inputFiles())
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {self.qualified(table)} WITH (partitionOverwriteMode = 'dynamic') SELECT * FROM {{rows}}",
            rows=rows.select(*columns, F.lit(dt).alias("dt")))
        self.spark.catalog.refreshTable(self.qualified(table))
        if old & set(self.read_day(table, dt).inputFiles()):
            self._empty_day(table, dt)  # there were no rows to take the old ones' place

    def _empty_day(self, table: str, dt: str) -> None:
        """Remove all rows of partition ``dt``.

        Such writers of one table would use the same temporary folder, so they take turns.
        """
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in self.read_table(table).schema.fields if f.name != "dt")
        with self._turns[table]:
            self.spark.sql(f"INSERT OVERWRITE {self.qualified(table)} PARTITION (dt = :d) SELECT {nothing} WHERE false",
                           args={"d": dt})
        self.spark.catalog.refreshTable(self.qualified(table))

    def read_day(self, table: str, dt: str) -> DataFrame:
        """One day of a partitioned table; the ``dt`` filter prunes partitions."""
        return self.spark.table(self.qualified(table)).where(F.col("dt") == F.lit(dt))

    def partition_days(self, table: str) -> set[str]:
        """The days that have a partition, which may be empty; no row is read."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return {unquote(r["partition"].removeprefix("dt=")) for r in found}

    def read_table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    # Profiles: one table per day, replaced with its schema.
    def write_profile(self, wide: DataFrame, dt: str) -> str:
        """Replace the day's profile with its schema.

        The new one is complete beside the old one before that goes, so a stop at any point leaves one to read.
        """
        table = profile_table_name(dt)
        following = self._following(table)
        wide.write.mode("overwrite").parquet(following)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        if not self.has_files(self.location(table)):
            # There is no old profile to replace, so the new one's files only need their name.
            move(self.spark, following, self.location(table))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wide.schema)
            self.spark.sql(f"CREATE TABLE {self.qualified(table)} ({columns}) USING parquet LOCATION :loc",
                           args={"loc": self.location(table)})
            return table
        self.spark.read.schema(wide.schema).parquet(following).write.mode("overwrite") \
            .option("path", self.location(table)).format("parquet").saveAsTable(f"{self.database}.{table}")
        discard(self.spark, following)
        return table

    def _following(self, table: str) -> str:
        return self.location(table) + "_next"

    def read_profile(self, dt: str) -> DataFrame:
        """The day's profile, also when an earlier session stored it or was stopped while it did."""
        table = profile_table_name(dt)
        whole = [path for path in (self.location(table), self._following(table)) if self.has_files(f"{path}/_SUCCESS")]
        if whole and whole[0] != self.location(table):
            return self.spark.read.parquet(whole[0])
        return self.spark.table(self.qualified(table)) if self.exists(table) \
            else self.spark.read.parquet(self.location(table))

    # Typed indexes: four tables partitioned by day.
    def index_table(self, index_type: str) -> str:
        value_type = INDEX_VALUE_TYPES[index_type]
        return self.partitioned_table(
            index_table_name(index_type),
            f"tag_code STRING, tag_value {value_type}, bucket BIGINT, users BIGINT, us BINARY, "
            "members ARRAY<BIGINT>",
            f"users per {index_type} tag value and bucket of 32768 ids, as a bitmap or a sorted id list",
        )
