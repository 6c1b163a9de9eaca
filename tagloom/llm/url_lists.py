"""URL filter lists whose entries come and go: was a page listed when it was fetched?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of an absolute URL without its port or a final dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes into the intervals in which a domain is listed.

    ``entries`` has ``list_name``, ``domain``, ``at`` (timestamp) and ``listed``
    (true when the domain is added, false when it is taken off).  Returns
    ``list_name``, ``domain``, ``since`` and ``until``, which is exclusive and null
    while the entry stands.  Of changes at the same time the removal counts;
    changes that repeat the state before extend it.  Rows with a null are no change.
    """
    order = Window.partitionBy("list_name", "domain").orderBy("at")
    changes = entries.dropna(subset=["list_name", "domain", "at", "listed"]) \
        .groupBy("list_name", F.lower("domain").alias("domain"), "at").agg(F.min("listed").alias("listed"))
    return changes.withColumn("was", F.lag("listed", 1, False).over(order)).where("listed != was") \
        .withColumn("until", F.lead("at").over(order)).where("listed") \
        .select("list_name", "domain", F.col("at").alias("since"), "until")


def _domains(host: Column) -> Column:
    """The host and all domains above it: a.b.org, b.org, org."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def listed_when_fetched(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Join every capture with the entries that were active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  An entry covers its domain
    and all hosts below.  Returns one row per capture with its
    ``host``, ``blocked``, ``lists`` (sorted names of the lists) and ``domain`` (the
    longest one listed).  Captures without a host or time match nothing.  Captures that repeat are
    judged once for each partition of the input and returned as often as they occur.
    """
    capture = ["page_id", "url", "fetched_at", "host", "input", "times"]
    intervals = validity_intervals(entries)
    parts = captures.select("page_id", "url", "fetched_at", F.spark_partition_id().alias("input")) \
        .groupBy("page_id", "url", "fetched_at", "input").agg(F.count("*").alias("times")).withColumn("host", url_host(F.col("url")))
    asked = parts.select(*capture, F.explode_outer(_domains(F.col("host"))).alias("part"))
    active = (asked["part"] == intervals["domain"]) & (asked["fetched_at"] >= intervals["since"]) \
        & (intervals["until"].isNull() | (asked["fetched_at"] < intervals["until"]))
    return asked.join(intervals, active, "left").groupBy(*capture).agg(
        F.count("domain").alias("entries"), F.array_sort(F.collect_set("list_name")).alias("lists"),
        F.max(F.when(F.col("domain").isNotNull(), F.struct(F.length("domain").alias("length"), "domain"))).alias("longest")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))) \
        .select("page_id", "url", "fetched_at", "host", (F.col("entries") > 0).alias("blocked"), "lists", F.col("longest.domain").alias("domain"))
