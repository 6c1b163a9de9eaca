"""Tags of each user's orders, kept current from the order stream.

The stream keeps one current row for each order.  When a load changes it, the micro-batch stores the former row
beside the new one: the former is taken back and the new one counts.  These changes only ever add up, so an order
that is refunded, or moves to another user, takes back exactly what it gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.orders import PAID_OR_SHIPPED
from tagloom.sources.warehouse import ORDER_INFO
from tagloom.streaming.action_stream import replace_partitions

#: The order's version: later loads are greater, and NULL is the least.
_VERSION = ("coalesce(operate_time, create_time) AS changed", "dt", "order_status", "total_amount", "user_id", "create_time")
_FIELDS = "struct<changed: timestamp_ntz, dt: string, order_status: string, total_amount: decimal(16,2), " \
          "user_id: bigint, create_time: timestamp_ntz>"
_STORED = f"id bigint, before {_FIELDS}, after {_FIELDS}, batch bigint"


def newer_orders(loads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The orders (``id``) whose current row changes by ``loads``: the row ``before``, if any, and the one ``after``."""
    rows = loads.select("id", F.lit(None).cast(_FIELDS).alias("before"), F.struct(*map(F.expr, _VERSION)).alias("after"))
    if stored is not None:
        rows = rows.unionByName(stored.select("id", F.col("after").alias("before"), "after"))
    return rows.groupBy("id").agg(F.max("before").alias("before"), F.max("after").alias("after")) \
        .where(~F.col("after").eqNullSafe(F.col("before")))


def user_order_tags(changes: DataFrame) -> DataFrame:
    """Every user's ``orders``, ``paid_amount`` and ``last_order_time`` from all changes so far."""
    counted = changes.select(F.explode(F.array(F.struct(F.lit(-1).alias("orders"), F.col("before").alias("row")),
                                               F.struct(F.lit(1).alias("orders"), F.col("after").alias("row")))).alias("c")) \
        .select("c.orders", "c.row.*").where("user_id IS NOT NULL")
    paid = F.when(F.col("order_status").isin(*PAID_OR_SHIPPED), F.col("total_amount") * F.col("orders"))
    times = counted.groupBy("user_id", "create_time").agg(F.sum("orders").alias("orders"), F.sum(paid).alias("paid"))
    tags = times.groupBy("user_id").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(26,2)").alias("paid_amount"),
        F.max(F.when(F.col("orders") > 0, F.col("create_time"))).alias("last_order_time"))
    return tags.where("orders > 0")


def streaming_order_tags(spark: SparkSession, source: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Read the orders that have arrived since the last run and return the current tags of all users.

    Rows may come in any order and repeatedly.  Progress is kept below ``checkpoint`` and the orders' rows below
    ``output``; a micro-batch that is replayed after a stop replaces only what it wrote itself.
    """
    reader = spark.readStream.schema(ORDER_INFO)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, number: int) -> None:
        # The first batch has nothing before it.
        stored = batch.sparkSession.read.schema(_STORED).parquet(output).where(F.col("batch") < number) if number else None
        replace_partitions(newer_orders(batch, stored).withColumn("batch", F.lit(number).cast("bigint")), output, "batch")

    query = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return user_order_tags(spark.read.schema(_STORED).parquet(output))
