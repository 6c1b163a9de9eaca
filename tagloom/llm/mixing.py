"""Mix sources to target sizes by entropy balancing.

Of all document rates that give every source its target number of words,
entropy balancing takes those closest to taking each document once.  They are
tilted exponentially by document size, with one multiplier per source, which is
the root of a convex dual's gradient.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import cut_lineage, discard, stage

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-6
ROUNDS = 60

_UNIT = 1 << 20


def count_words(text: Column) -> Column:
    """How many words a text has; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                   most: int = MOST_COPIES) -> DataFrame:
    """Each source's size and target: (``key``, ``source_size``, ``target``).

    Sources in code point order, null last, take the weights in turn and share
    ``total`` times all words.  No target exceeds ``most`` times its source's
    size: what is above is shared again by weight among the others.
    """
    order = Window.orderBy("key")
    sizes = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs")) \
        .withColumn("weight", F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))]) \
        .withColumn("cap", F.col("source_size") * float(most))
    # Taken by rising cap per weight, a source is full if the level at its turn is above its own.  The
    # first that isn't sets the level for all others; levels after it are lower.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total \
        - F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return sizes.withColumn("level", level) \
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("cap")) \
        .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everything)) \
        .select("key", "source_size", "source_docs", "full",
                F.when(F.col("full"), F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def _rate(most: int) -> Column:
    """A document's rate from its size and its source's multiplier; full sources give all they may."""
    tilt = F.col("multiplier") * F.col("size") * F.col("source_docs") / F.col("source_size")
    return F.when(F.col("full"), F.lit(float(most))).otherwise(F.least(F.exp(F.least(tilt, F.lit(50.0))), F.lit(float(most))))


def balance(sized: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``multiplier`` to ``targets`` by Newton steps on the dual.

    A step is one aggregate over the number of documents by source and size.
    Steps that leave the interval known to hold the root halve it instead.
    """
    bins = cut_lineage(sized.where("size > 0").groupBy("key", "size").count(), "sizes")
    rate, tilted = _rate(most), F.col("size") * F.col("count") * _rate(most)
    state, path = stage(targets.withColumns({"multiplier": F.lit(0.0), "low": F.lit(-64.0), "high": F.lit(64.0),
                                             "open": ~F.col("full")}), "multipliers")
    for _ in range(ROUNDS):
        sums = bins.join(state.where("open"), "key").groupBy("key").agg(
            F.sum(tilted).alias("taken"),
            F.sum(F.when(rate < most, tilted * F.col("size") * F.col("source_docs") / F.col("source_size"))
                  .otherwise(0.0)).alias("slope"))
        over = F.col("taken") - F.col("target")
        moved = state.join(sums, "key", "left") \
            .withColumn("high", F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))) \
            .withColumn("low", F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))) \
            .withColumn("open", F.coalesce(F.abs(over) > TOLERANCE * F.col("target"), F.lit(False))) \
            .withColumn("newton", F.col("multiplier") - F.try_divide(over, F.col("slope"))) \
            .withColumn("multiplier", F.when(~F.col("open"), F.col("multiplier")).when(
                (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2))
        after, after_path = stage(moved.select(state.columns), "multipliers")
        discard(sized.sparkSession, path)
        state, path = after, after_path
        if state.where("open").isEmpty():
            break
    return state.drop("low", "high", "open")


def _running_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition's number, the row's place in it and the total of units up to this row."""
    part, place, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sums = total + np.cumsum(batch["units"].to_numpy())
        places = np.arange(place, place + len(sums))
        total, place = int(sums[-1]) if len(sums) else total, place + len(sums)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sums), part, np.int32)), pa.array(places), pa.array(sums)],
            [*batch.schema.names, "part", "place", "running"])


def _settle(copied: DataFrame, most: int) -> DataFrame:
    """Give or take one copy of one document per source, the one whose size is nearest to what is missing."""
    missing = cut_lineage(copied.groupBy("key").agg(
        (F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")), "missing")
    off = F.abs(F.col("size") - F.abs("missing"))
    free = F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    chosen = copied.join(missing, "key").where(free & (off < F.abs("missing"))).groupBy("key").agg(
        F.min(F.struct(off, "lot", "part", "place", F.signum("missing").cast("int").alias("change"))).alias("best"))
    chosen = cut_lineage(chosen.select("best.part", "best.place", "best.change"), "chosen")
    return copied.join(chosen, ["part", "place"], "left") \
        .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: int = MOST_COPIES,
                row: str | None = None) -> DataFrame:
    """How often the mix takes each document: one row per document with its ``copies``.

    Returns ``id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` (0 to ``most``).  Documents are lined up by source and size and
    their rates summed; a document gets a copy for every whole number that the
    sum passes, and one document per source settles what is still missing.
    Reruns agree.  Documents without a word have size 0 and
    the copies that their rate gives them.  Rows that repeat an id are documents of their own; the column
    ``row``, if given, comes along to tell them apart.
    """
    place = F.col(f"`{row}`") if row else F.lit(None).cast("long")
    sized = cut_lineage(docs.select(
        F.col(id_column).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("key"), place.alias("row")), "sized")
    targets = cut_lineage(balance(sized, source_targets(sized, weights, total, most), most), "targets")
    rated = sized.join(targets, "key").withColumn(
        "units", F.coalesce(F.round(_rate(most) * _UNIT), F.lit(0.0)).cast("long")) \
        .select("id", "source", "key", "size", "source_size", "target", "units", F.xxhash64("id").alias("lot"), "row")
    order = ["key", "size", "lot", "id", "row"]
    lined = rated.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lined.schema) + ", part int, place long, running long"
    lined = cut_lineage(lined.mapInArrow(_running_total, schema), "running")
    before = cut_lineage(
        lined.groupBy("part").agg(F.sum("units").alias("sum"))
        .select("part", (F.sum("sum").over(Window.orderBy("part")) - F.col("sum")).alias("before")), "offsets")
    upto = F.col("before") + F.col("running") + _UNIT // 2
    copied = lined.join(before, "part").withColumn(
        "copies", (F.floor(upto / _UNIT) - F.floor((upto - F.col("units")) / _UNIT)).cast("int"))
    return _settle(cut_lineage(copied, "copies"), most) \
        .select("id", "source", "size", "source_size", "target", "copies", *(["row"] if row else []))


def repeat_by_mix(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns as they were.

    Rows are numbered first, so those that repeat an id, or have none, are taken each by itself.
    """
    row = "_row"
    while any(c.lower().startswith(row) for c in docs.columns):
        row += "_"
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    copies = mix_sources(numbered, id_column, source, text, row=row).where("copies > 0") \
        .select(F.col("row").alias(row), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(f"{row}copy"))
    return numbered.join(copies, row).drop(row, f"{row}copy")
