"""Warehouse and catalog tables with fixed schemas.

Tables are stored as Parquet, one folder or file per table named
``<base>/<name>.parquet``.  Every read passes the declared schema, so types
never depend on what a file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TASK_INFO = _schema(
    ("id", _L), ("task_name", _S), ("task_status", _S), ("task_comment", _S), ("task_type", _S),
    ("exec_type", _S), ("main_class", _S), ("file_id", _L), ("task_args", _S), ("task_sql", _S),
    ("task_exec_level", _L), ("create_time", _TS),
)

TAG_INFO = _schema(
    ("id", _L), ("tag_code", _S), ("tag_name", _S), ("tag_level", _L), ("parent_tag_id", _L),
    ("tag_type", _S), ("tag_value_type", _S), ("tag_task_id", _L), ("tag_comment", _S),
    ("create_time", _TS), ("update_time", _TS),
)

TASK_TAG_RULE = _schema(
    ("id", _L), ("tag_id", _L), ("task_id", _L), ("query_value", _S), ("sub_tag_id", _L),
)

DIM_USER_ZIP = _schema(
    ("id", _L), ("login_name", _S), ("nick_name", _S), ("name", _S), ("phone_num", _S),
    ("email", _S), ("user_level", _S), ("birthday", _S), ("gender", _S), ("create_time", _TS),
    ("operate_time", _TS), ("start_date", _S), ("end_date", _S), ("dt", _S),
)

ORDER_INFO = _schema(
    ("id", _L), ("consignee", _S), ("consignee_tel", _S), ("total_amount", T.DecimalType(16, 2)),
    ("order_status", _S), ("user_id", _L), ("payment_way", _S), ("delivery_address", _S),
    ("order_comment", _S), ("province_id", _L), ("create_time", _TS), ("operate_time", _TS),
    ("dt", _S),
)

ACTION_LOG = _schema(
    ("mid", _S), ("user_id", _L), ("page_id", _S), ("last_page_id", _S), ("action_id", _S),
    ("item", _S), ("item_type", _S), ("category", _S), ("brand", _S), ("os", _S),
    ("channel", _S), ("during_time", _L), ("ts", _TS), ("dt", _S),
)

# Stored daily tag values of all tags in long form (one table standing for the tag tables).
TAG_ROWS = _schema(("uid", _S), ("tag_value", _S), ("tag_code", _S), ("dt", _S))

SCHEMAS: dict[str, T.StructType] = {
    "task_info": TASK_INFO,
    "tag_info": TAG_INFO,
    "task_tag_rule": TASK_TAG_RULE,
    "dim_user_zip": DIM_USER_ZIP,
    "order_info": ORDER_INFO,
    "action_log": ACTION_LOG,
    "tag_rows": TAG_ROWS,
}

# Tables that tag tasks read unless others are named.
WAREHOUSE_TABLES = ("dim_user_zip", "order_info", "action_log")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under ``base`` with its declared schema (inferred only for foreign tables)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stored_tables(spark: SparkSession, base: str) -> tuple[str, ...]:
    """The names of all tables under ``base``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in files]
    return tuple(sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet")))


def register_warehouse(spark: SparkSession, base: str, names: tuple[str, ...] = WAREHOUSE_TABLES) -> None:
    """Expose warehouse tables under their own names so stored tag SQL resolves them."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
