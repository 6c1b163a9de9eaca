"""Computing one tag: run its SQL, map raw values to labels, cast to the declared type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.values import cast_or_fail
from tagloom.operators.catalog import DECIMAL, VALUE_TYPES, TagDef

# Rule sets up to this many keys are broadcast to every task; larger ones are joined by shuffle.
BROADCAST_RULES = 200_000


def tag_sql_source(spark: SparkSession, task_sql: str, dt: str | None = None) -> DataFrame:
    """Run a tag task's SELECT and keep ``uid`` and ``query_value`` with their own types.

    The day may be used in the SQL as the named parameter ``:dt``.
    """
    if not task_sql or not task_sql.strip():
        raise ValueError("the tag task has no SQL")
    args = {"dt": dt} if dt is not None and ":dt" in task_sql else None
    df = spark.sql(task_sql, args=args) if args else spark.sql(task_sql)
    missing = {"uid", "query_value"} - set(df.columns)
    if missing:
        raise ValueError(f"tag SQL must return uid and query_value; missing {sorted(missing)}")
    return df.select("uid", "query_value")


def tag_passthrough(source: DataFrame) -> DataFrame:
    """A tag without rules: the raw value is the tag value."""
    return source.select(F.col("uid").cast("string").alias("uid"), F.col("query_value").alias("tag_value"))


def typed_rule_keys(source: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule keys read as the raw value's type, one label per key (lowest rule id wins).

    ``rules`` holds ``query_value`` (key text), ``rule_id`` and ``sub_tag_value``.  A key that
    cannot be read as that type matches nothing; keys that read as the same value (such as
    '02' and '2' against an integer) keep the first rule.
    """
    raw_type = source.schema["query_value"].dataType.simpleString()
    return (
        rules.select(F.col("query_value").try_cast(raw_type).alias("_key"), "rule_id", "sub_tag_value")
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min_by("sub_tag_value", "rule_id").alias("_label"))
    )


def tag_rule_map(source: DataFrame, rules: DataFrame, rule_count: int | None = None) -> DataFrame:
    """Map raw values to labels by equality; unmatched or NULL values give NULL, rows stay.

    ``rule_count`` is the known number of rules; below :data:`BROADCAST_RULES` the keys are
    broadcast so the (possibly skewed) source is never shuffled.
    """
    keys = typed_rule_keys(source, rules)
    if rule_count is not None and rule_count <= BROADCAST_RULES:
        keys = F.broadcast(keys)
    return (
        source.join(keys, source["query_value"] == keys["_key"], "left")
        .select(F.col("uid").cast("string").alias("uid"), F.col("_label").alias("tag_value"))
    )


def tag_typed_value(rows: DataFrame, value_type: str, lenient: bool = False,
                    precision: tuple[int, int] = DECIMAL) -> DataFrame:
    """Cast ``tag_value`` to the declared type.

    '1' bigint, '2' decimal of the given precision rounded half up, '3' and '4' string.  In strict mode a value
    that cannot be represented fails the job; in lenient mode it becomes NULL.
    """
    if value_type not in VALUE_TYPES:
        raise ValueError(f"unknown tag value type {value_type!r}")
    target = {"1": "bigint", "2": "decimal({},{})".format(*precision)}.get(value_type, "string")
    value = F.col("tag_value")
    typed = value.try_cast(target) if lenient else cast_or_fail(value, target)
    return rows.select(F.col("uid").cast("string").alias("uid"), typed.alias("tag_value"))


def compute_tag_rows(spark: SparkSession, tag: TagDef, rules: DataFrame, rule_count: int,
                     dt: str | None = None, lenient: bool = False) -> DataFrame:
    """One tag's typed rows for a day: SQL, then rules (if any), then the declared type."""
    source = tag_sql_source(spark, tag.task_sql, dt)
    mapped = tag_rule_map(source, rules, rule_count) if rule_count > 0 else tag_passthrough(source)
    return tag_typed_value(mapped, tag.value_type, lenient, tag.precision)


def tag_long_form(rows: DataFrame, tag_code: str) -> DataFrame:
    """(uid, lower-cased tag code, value as text) for one tag's stored rows."""
    return rows.select(
        F.col("uid").cast("string").alias("uid"),
        F.lit(tag_code.lower()).alias("tag_code"),
        F.col("tag_value").cast("string").alias("tag_value"),
    )


def unmatched_raw_values(source: DataFrame, rules: DataFrame, task_id: int,
                         rule_count: int | None = None) -> DataFrame:
    """Raw values no rule maps (NULL included), with row and distinct user counts."""
    keys = typed_rule_keys(source, rules)
    if rule_count is not None and rule_count <= BROADCAST_RULES:
        keys = F.broadcast(keys)
    return (
        source.join(keys, source["query_value"] == keys["_key"], "left_anti")
        .groupBy(F.col("query_value").cast("string").alias("raw_value"))
        .agg(F.count("*").alias("rows"), F.count_distinct("uid").alias("users"))
        .select(F.lit(task_id).cast("bigint").alias("task_id"), "raw_value", "rows", "users")
    )
