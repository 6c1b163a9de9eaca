"""Catalog lookups: enabled tags, definitions, rules, validation and the tag tree.

All inputs are the small catalog tables; outputs are DataFrames so they can be
joined with user data, plus a few helpers that read the definitions of enabled
tags, which become the plan's column list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import cut_lineage
from tagloom.sources.catalog import Catalog

# Declared value types: code -> (name, stored Spark type, index table).
VALUE_TYPES = {
    "1": ("long", "bigint", "user_tag_value_long"),
    "2": ("decimal", "decimal(6,2)", "user_tag_value_decimal"),
    "3": ("string", "string", "user_tag_value_string"),
    "4": ("date", "date", "user_tag_value_date"),
}
# Digits and places of decimal tags that declare none.
DECIMAL = (6, 2)
ENABLED_STATUS = "1"
RESERVED_CODES = ("uid", "dt")
CODE_PATTERN = "^[A-Za-z0-9_]+$"

# Problems that stop a run before any write; the others are reported only.
FATAL_PROBLEMS = ("bad_type", "bad_code", "reserved_code", "code_collision", "missing_sql", "no_enabled_tags")


@dataclass(frozen=True)
class TagDef:
    tag_id: int
    tag_code: str
    tag_name: str | None
    value_type: str | None
    task_id: int
    task_sql: str | None
    task_status: str | None
    precision: tuple[int, int] = DECIMAL

    @property
    def table_name(self) -> str:
        return self.tag_code.lower()

    @property
    def declared_type(self) -> str:
        """The Spark type of the tag's values; its table keeps dates as text."""
        return "decimal({},{})".format(*self.precision) if self.value_type == "2" else VALUE_TYPES[self.value_type][1]

    @property
    def stored_type(self) -> str:
        """The Spark type of the values in the tag's table."""
        return "string" if self.declared_type == "date" else self.declared_type


def enabled_tags(cat: Catalog) -> DataFrame:
    """Tags whose task has status '1'; the tag's own columns, never the task's."""
    live = cat.tasks.where(F.col("task_status") == ENABLED_STATUS).select(F.col("id").alias("_task"))
    return (
        cat.tags.join(live, cat.tags["tag_task_id"] == live["_task"], "left_semi")
        .select("id", "tag_code", "tag_name", "tag_value_type", "tag_task_id")
    )


def tag_definition(cat: Catalog, task_id: int) -> DataFrame:
    """The task with ``task_id`` and its tag (lowest tag id if several), whatever the status."""
    task = cat.tasks.where(F.col("id") == F.lit(task_id)).select(
        F.col("id").alias("task_id"), "task_sql")
    tags = cat.tags.select(F.col("id").alias("tag_id"), "tag_code", "tag_name", "tag_value_type",
                           F.col("tag_task_id").alias("task_id"))
    joined = task.join(tags, "task_id")
    first = Window.partitionBy("task_id").orderBy("tag_id")
    return (
        joined.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
        .select("task_id", "tag_id", "tag_code", F.lower("tag_code").alias("table_name"),
                "tag_name", "tag_value_type", "task_sql")
    )


def rule_labels(cat: Catalog) -> DataFrame:
    """Rules with the name of their target label; rules pointing nowhere drop out."""
    labels = cat.tags.select(F.col("id").alias("_label"), F.col("tag_name").alias("sub_tag_value"))
    return (
        cat.rules.join(labels, cat.rules["sub_tag_id"] == labels["_label"], "inner")
        .select("id", "task_id", "query_value", "sub_tag_value")
    )


def effective_rules(cat: Catalog) -> DataFrame:
    """One label per (task, raw value text): the lowest rule id wins."""
    return (
        rule_labels(cat).groupBy("task_id", "query_value")
        .agg(F.min("id").alias("rule_id"), F.min_by("sub_tag_value", "id").alias("sub_tag_value"))
    )


def load_catalog(cat: Catalog) -> DataFrame:
    """Every enabled tag's full definition with its number of effective rules."""
    tasks = cat.tasks.select(F.col("id").alias("task_id"), "task_sql")
    counts = effective_rules(cat).groupBy("task_id").agg(F.count("*").alias("rule_count"))
    return (
        enabled_tags(cat)
        .select(F.col("id").alias("tag_id"), F.lower("tag_code").alias("tag_code"), "tag_name",
                F.col("tag_value_type").alias("value_type"), F.col("tag_task_id").alias("task_id"))
        .join(tasks, "task_id")
        .join(counts, "task_id", "left")
        .select("tag_id", "tag_code", "tag_name", "value_type", "task_id", "task_sql",
                F.coalesce("rule_count", F.lit(0)).cast("bigint").alias("rule_count"))
    )


def validate_catalog(cat: Catalog) -> DataFrame:
    """One row per catalog defect: (problem, tag_id, rule_id)."""
    tags = enabled_tags(cat)
    null_id = F.lit(None).cast("bigint")

    def tag_problem(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("problem"), F.col("id").alias("tag_id"), null_id.alias("rule_id"))

    bad_type = tag_problem(
        tags.where(~F.coalesce(F.col("tag_value_type").isin(*VALUE_TYPES), F.lit(False))), "bad_type")
    bad_code = tag_problem(
        tags.where(~F.coalesce(F.col("tag_code").rlike(CODE_PATTERN), F.lit(False))), "bad_code")
    reserved = tag_problem(tags.where(F.lower("tag_code").isin(*RESERVED_CODES)), "reserved_code")
    live_sql = cat.tasks.where(F.length(F.trim(F.col("task_sql"))) > 0).select(F.col("id").alias("_sql_task"))
    missing_sql = tag_problem(
        tags.join(live_sql, tags["tag_task_id"] == live_sql["_sql_task"], "left_anti"), "missing_sql")
    by_code = Window.partitionBy(F.lower("tag_code"))
    collision = tag_problem(
        tags.where(F.col("tag_code").isNotNull())
        .withColumn("_n", F.count("*").over(by_code)).where("_n > 1"), "code_collision")

    def rule_problem(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("problem"), null_id.alias("tag_id"), F.col("id").alias("rule_id"))

    label_ids = cat.tags.select(F.col("id").alias("_lid"))
    task_ids = cat.tasks.select(F.col("id").alias("_tid"))
    missing_label = rule_problem(
        cat.rules.join(label_ids, cat.rules["sub_tag_id"] == label_ids["_lid"], "left_anti"),
        "missing_label")
    missing_task = rule_problem(
        cat.rules.join(task_ids, cat.rules["task_id"] == task_ids["_tid"], "left_anti"),
        "missing_task")
    group = Window.partitionBy("task_id", "query_value")
    shadowed = rule_problem(
        cat.rules.join(label_ids, cat.rules["sub_tag_id"] == label_ids["_lid"], "left_semi")
        .withColumn("_first", F.min("id").over(group))
        .withColumn("_winner", F.min_by("sub_tag_id", "id").over(group))
        .where((F.col("id") != F.col("_first"))
               & ~F.col("sub_tag_id").eqNullSafe(F.col("_winner"))),
        "shadowed_rule")
    # Whether any tag is enabled is one bit of the (small) catalog, read here.
    none_enabled = tags.limit(1).count() == 0
    empty = (
        cat.tags.sparkSession.range(1 if none_enabled else 0)
        .select(F.lit("no_enabled_tags").alias("problem"), null_id.alias("tag_id"), null_id.alias("rule_id"))
    )
    out = bad_type
    for part in (bad_code, reserved, collision, missing_sql, missing_label, missing_task, shadowed, empty):
        out = out.unionByName(part)
    return out


def check_catalog(cat: Catalog, runs_sql: bool = True) -> None:
    """Raise before any write when the enabled tags cannot produce a valid run.

    A task without SQL stops only jobs that run it, not those that merge stored rows.
    """
    problems = [p for p in FATAL_PROBLEMS if runs_sql or p != "missing_sql"]
    fatal = (
        validate_catalog(cat).where(F.col("problem").isin(*problems))
        .orderBy("problem", "tag_id").collect()
    )
    if fatal:
        listed = ", ".join(f"{r.problem}(tag {r.tag_id})" if r.tag_id is not None else r.problem
                           for r in fatal)
        raise ValueError(f"catalog rejected: {listed}")


def enabled_defs(cat: Catalog) -> list[TagDef]:
    """Enabled tags in tag id order, as many as the profile has columns."""
    live = cat.tasks.where(F.col("task_status") == ENABLED_STATUS) \
        .groupBy(F.col("id").alias("task_id")).agg(F.min("task_sql").alias("task_sql"))
    rows = cat.tags.join(live, cat.tags["tag_task_id"] == live["task_id"]).orderBy("id").collect()
    return [TagDef(r.id, r.tag_code, r.tag_name, r.tag_value_type, r.task_id, r.task_sql, ENABLED_STATUS,
                   cat.precision(r.tag_code)) for r in rows]


def definition_for_task(cat: Catalog, task_id: int) -> TagDef:
    """The tag computed by ``task_id`` (lowest tag id), whatever the task status."""
    task = cat.tasks.where(F.col("id") == task_id).head()
    if task is None:
        raise ValueError(f"task {task_id} does not exist")
    tag = cat.tags.where(F.col("tag_task_id") == task_id).orderBy("id").head()
    if tag is None:
        raise ValueError(f"task {task_id} has no tag")
    if not (task.task_sql or "").strip():
        raise ValueError(f"task {task_id} has no SQL")
    if tag.tag_value_type not in VALUE_TYPES:
        raise ValueError(f"tag {tag.id} has unknown value type {tag.tag_value_type!r}")
    if tag.tag_code is None or not _plain_code(tag.tag_code):
        raise ValueError(f"tag {tag.id} has an invalid code {tag.tag_code!r}")
    return TagDef(tag.id, tag.tag_code, tag.tag_name, tag.tag_value_type, task.id, task.task_sql,
                  task.task_status, cat.precision(tag.tag_code))


def _plain_code(code: str) -> bool:
    return bool(code) and all(ch.isascii() and (ch.isalnum() or ch == "_") for ch in code) \
        and code.lower() not in RESERVED_CODES


def profile_codes(cat: Catalog) -> list[str]:
    """The profile's tag columns: lower-cased enabled codes in tag id order."""
    return [d.table_name for d in enabled_defs(cat)]


def profile_schema(cat: Catalog) -> DataFrame:
    """uid at position 0, then one string column per enabled tag in tag id order."""
    spark = cat.spark
    ordered = Window.orderBy("id")  # over the enabled tags only: a catalog-sized window
    tags = enabled_tags(cat).select(
        F.row_number().over(ordered).cast("int").alias("position"),
        F.lower("tag_code").alias("column_name"),
        F.col("id").alias("tag_id"),
        F.lit("string").alias("data_type"),
    )
    uid = spark.createDataFrame([(0, "uid", None, "string")], "position int, column_name string, tag_id bigint, data_type string")
    return uid.unionByName(tags)


def index_type_routing(cat: Catalog) -> DataFrame:
    """Which typed index each enabled tag goes to; an unknown type is an error."""
    vt = F.col("tag_value_type")
    index_name = F.when(vt == "1", "user_tag_value_long").when(vt == "2", "user_tag_value_decimal") \
        .when(vt == "3", "user_tag_value_string").when(vt == "4", "user_tag_value_date")
    value_type = F.when(vt == "1", "bigint").when(vt == "2", "decimal(6,2)") \
        .when(vt == "3", "string").when(vt == "4", "date")
    bad = F.raise_error(F.concat(F.lit("unknown value type for tag "), F.col("tag_code")))
    return enabled_tags(cat).select(
        F.lower("tag_code").alias("tag_code"),
        F.when(index_name.isNotNull(), index_name).otherwise(bad).alias("index_name"),
        value_type.alias("value_type"),
    )


def tag_tree_paths(tags: DataFrame) -> DataFrame:
    """Root, depth and code path of every tag, by pointer jumping over parent links.

    Each round joins every row with the row its pointer names, so the number of
    rounds grows with the logarithm of the tree depth.  Rows that never reach a
    root (a cycle, or a chain into one) get NULLs.
    """
    nodes = tags.select("id", "tag_code", "parent_tag_id").where(F.col("id").isNotNull())
    ids = nodes.select(F.col("id").alias("_pid"))
    state = (
        nodes.join(ids, nodes["parent_tag_id"] == ids["_pid"], "left")
        .select("id", F.col("id").alias("top"), F.col("_pid").alias("next"),
                F.col("tag_code").alias("path"), F.lit(0).alias("depth"))
    )
    max_depth = max(nodes.count(), 1)
    while True:
        state = cut_lineage(state)
        if state.where(F.col("next").isNotNull() & (F.col("depth") <= max_depth)).isEmpty():
            break
        up = state.select(F.col("id").alias("_uid"), F.col("top").alias("_top"),
                          F.col("next").alias("_next"), F.col("path").alias("_path"),
                          F.col("depth").alias("_depth"))
        moving = F.col("next").isNotNull() & (F.col("depth") <= max_depth)
        joined = state.join(up, state["next"] == up["_uid"], "left")
        state = joined.select(
            "id",
            F.when(moving, F.col("_top")).otherwise(F.col("top")).alias("top"),
            F.when(moving, F.col("_next")).otherwise(F.col("next")).alias("next"),
            F.when(moving, F.concat_ws("/", F.col("_path"), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(moving, F.col("depth") + F.col("_depth") + 1).otherwise(F.col("depth")).alias("depth"),
        )
    rooted = F.col("next").isNull()
    return state.select(
        "id",
        F.when(rooted, F.col("top")).alias("root_id"),
        F.when(rooted, F.col("depth")).cast("int").alias("depth"),
        F.when(rooted, F.col("path")).alias("path"),
    )
