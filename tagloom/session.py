"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task is given where it must hold them all to tell repeats apart.
ROWS_PER_TASK = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stream progress and lineage cuts live here so that
    any executor can read them after another one is lost.  A session on a
    cluster must name one; a local session, whose executor shares the machine
    with the driver, gets a new temporary folder when it names none.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found or tempfile.mkdtemp(prefix="tagloom-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str = "stage") -> tuple[DataFrame, str]:
    """Like :func:`cut_lineage`, also returning the new folder so the caller can discard it."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def spread(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns`` to tasks of about :data:`ROWS_PER_TASK` rows, ``size`` being the number of all.

    More rows make more tasks, not larger ones, so the memory that a task needs doesn't grow with the table.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // ROWS_PER_TASK))
    return rows.repartition(tasks, *columns)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def move(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder that this run created a new name, which nothing may have yet."""
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, to))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"can't rename {path} to {to}")


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created with :func:`stage` once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and continue from it.

    The rows are computed exactly once (an eager RDD checkpoint would compute
    them twice), any error in them surfaces here, and later stages read a
    compact columnar copy that survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_session(cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the engine expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tagloom")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
