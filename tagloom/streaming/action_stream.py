"""Structured Streaming jobs over the app action log.

Each job reads log files as they land (any order, any batch size), keeps its
progress in a checkpoint folder so a restart resumes where it stopped, and
writes every micro-batch to partitions of its own.  A batch that is replayed
after a failure replaces only what it wrote itself, so no stop can cost rows of
an earlier batch.  An output folder belongs to one progress folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import has_files
from tagloom.sources.warehouse import ACTION_LOG

EVENT_KEY = ("mid", "user_id", "page_id", "action_id", "item", "ts")


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The action log files under ``source`` (a folder or glob) as a stream with the fixed schema."""
    reader = spark.readStream.schema(ACTION_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace exactly the partitions present in ``df`` (others are untouched)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


INGEST_SCHEMA = ("mid string, user_id bigint, page_id string, action_id string, item string, "
                 "ts timestamp_ntz, dt string, event_day date, batch bigint")


def add_ingest_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch in partitions of its own, by event day, however late its rows are."""
    rows = batch.select(*EVENT_KEY, "dt", F.to_date("ts").alias("event_day"),
                        F.lit(batch_id).cast("bigint").alias("batch"))
    replace_partitions(rows, path, "event_day", "batch")


def stored_log(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """The rows of all stored batches, or of the given files, as they lie in the table."""
    reader = spark.read.schema(INGEST_SCHEMA).option("basePath", path)
    return reader.parquet(path) if files is None else reader.parquet(*files)


def without_repeats(stored: DataFrame) -> DataFrame:
    """One row per event key with its smallest ``dt``; a filter on ``event_day`` reads only the files of those days."""
    return stored.groupBy(*EVENT_KEY, "event_day").agg(F.min("dt").alias("dt")).select(*EVENT_KEY, "dt", "event_day")


def replaced_list(path: str) -> str:
    """Where the list of replaced files lies, hidden from readers of the table."""
    return f"{path.rstrip('/')}/_replaced"


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """The files (``file``) of the log at ``path`` that no reader opens any more."""
    if not has_files(spark, f"{replaced_list(path)}/_SUCCESS"):
        return spark.createDataFrame([], "file string")
    return spark.read.schema("file string").parquet(replaced_list(path))


def log_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that a reader opens, with their day, batch and size; none of them is opened for it."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return found.select(F.col("path").alias("file"), F.col("event_day").cast("date").alias("event_day"),
                        F.col("batch").cast("long").alias("batch"), "length") \
        .join(replaced_files(spark, path), "file", "left_anti")


def open_files(spark: SparkSession, path: str) -> list[str] | None:
    """The names of the files to read, or None where they are all that there are."""
    if not has_files(spark, f"{replaced_list(path)}/_SUCCESS"):
        return None
    return [r["file"] for r in log_files(spark, path).select("file").collect()]


def ingested_log(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated log over all stored batches, read from compacted files where it has any."""
    return without_repeats(stored_log(spark, path, open_files(spark, path)))


def streaming_action_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Ingest the log stream into a table partitioned by event day; returns its deduplicated rows."""
    stream = read_log_stream(spark, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(lambda df, n: add_ingest_batch(df, n, output)), checkpoint)
    return ingested_log(spark, output)


ACTIVITY_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACTION_LOG.fields) \
    + ", event_day date, batch bigint"
COUNTS_SCHEMA = "active_users bigint, events bigint, event_day date"


def add_activity_batch(batch: DataFrame, batch_id: int, rows_path: str, counts_path: str) -> None:
    """Store a micro-batch's rows in partitions of their own, then recount the event days that it touches."""
    rows = batch.distinct().withColumns({"event_day": F.to_date("ts"), "batch": F.lit(batch_id).cast("bigint")})
    replace_partitions(rows, rows_path, "event_day", "batch")
    stored = batch.sparkSession.read.schema(ACTIVITY_SCHEMA).parquet(rows_path)
    days = [r[0] for r in stored.where(F.col("batch") == batch_id).select("event_day").distinct().collect()]
    touched = F.col("event_day").isin([d for d in days if d is not None])
    if None in days:
        touched = F.col("event_day").isNull() | touched
    counts = stored.where(touched).drop("batch").distinct().groupBy("event_day").agg(
        F.count_distinct("user_id").alias("active_users"), F.count("*").alias("events"))
    replace_partitions(counts, counts_path, "event_day")


def streaming_active_users(spark: SparkSession, source: str, output: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running distinct logged-in users and distinct rows per event day, updated by late rows."""
    rows_path, counts_path = f"{output}/rows", f"{output}/counts"
    stream = read_log_stream(spark, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(lambda df, n: add_activity_batch(df, n, rows_path, counts_path)), checkpoint)
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).select("event_day", "active_users", "events")


def os_word(col):
    """Trimmed, lower-cased first word of a device system text."""
    return F.lower(F.split(F.trim(col), " ").getItem(0))


LAST_SEEN_SCHEMA = "user_id bigint, last_seen timestamp_ntz, os string, batch bigint"


def streaming_last_seen_tag(spark: SparkSession, source: str, output: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Each user's last activity time and device system, kept as streaming state per user.

    The per-user state (greatest (ts, os word)) lives in the checkpointed state
    store; every micro-batch writes the users it changed into its own partition,
    and the tag is the latest state per user.
    """
    stream = read_log_stream(spark, source, files_per_batch).where(F.col("user_id").isNotNull())
    state = stream.groupBy("user_id").agg(F.max(F.struct(F.col("ts"), os_word(F.col("os")).alias("os"))).alias("s"))

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.select("user_id", F.col("s.ts").alias("last_seen"), F.col("s.os").alias("os"),
                        F.lit(batch_id).cast("bigint").alias("batch"))
        replace_partitions(out, output, "batch")

    _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    changes = spark.read.schema(LAST_SEEN_SCHEMA).parquet(output)
    latest = changes.groupBy("user_id").agg(F.max(F.struct("last_seen", "os")).alias("s"))
    return latest.select("user_id", F.col("s.last_seen").alias("last_seen"), F.col("s.os").alias("os"))
