"""Merging the many small files that streaming ingest leaves for each day of the stored log.

A compacted day lies in a partition of its own beside those of the batches, and a list of replaced files,
written last, takes the old ones out of sight.  Until then readers see both, which gives the same rows, since reading
removes repeats.  So a stop at any point changes nothing, and the stream may write on meanwhile.
Replaced files are never deleted here, as a reader may still be in them; ``replaced_files`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import discard, stage
from tagloom.streaming.action_stream import (ingested_log, log_files, replace_partitions, replaced_list, stored_log,
                                             without_repeats)

#: A day's data is divided into files of about this size.
FILE_BYTES = 128 << 20


def compact_log(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite every day of the ingested log at ``path`` that lies in more files than it needs, without repeats.

    Returns ``rows`` and ``files`` of each ``event_day``.  A day that is compacted already isn't written again.
    """
    files, staged = stage(log_files(spark, path), "log-files")
    # A compacted day has files of one compaction only, however many its size needs.
    days = files.groupBy("event_day").agg(F.count("*").alias("files"), F.max("batch").alias("last"), F.min("batch").alias("first"),
                                          F.ceil(F.sum("length") / file_bytes).cast("int").alias("parts")) \
        .where("files > 1 AND (last >= 0 OR first < last)")
    replaced = files.join(days, files["event_day"].eqNullSafe(days["event_day"]), "left_semi")
    names = [r["file"] for r in replaced.select("file").collect()]
    if names:
        parts = {r["event_day"]: r["parts"] for r in days.collect()}
        share = F.coalesce(*[F.when(F.col("event_day").eqNullSafe(F.lit(day)), F.pmod(F.xxhash64("mid", "ts", "page_id"), F.lit(n)))
                             for day, n in parts.items()])
        batch = min(0, files.agg(F.min("batch")).first()[0]) - 1
        rows = without_repeats(stored_log(spark, path, names))
        merged = rows.withColumn("batch", F.lit(batch).cast("long")).repartition(sum(parts.values()), "event_day", share)
        replace_partitions(merged, path, "event_day", "batch")
        replaced.select("file").coalesce(1).write.mode("append").parquet(replaced_list(path))
    discard(spark, staged)
    counted = ingested_log(spark, path).groupBy("event_day").agg(F.count("*").alias("rows"))
    opened = log_files(spark, path).groupBy("event_day").agg(F.count("*").alias("files"))
    return counted.join(opened.withColumnRenamed("event_day", "_day"), F.col("event_day").eqNullSafe(F.col("_day"))).drop("_day")
