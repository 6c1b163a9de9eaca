"""Catalog reports over a warehouse folder's task, tag and rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import catalog as C
from tagloom.sources.catalog import catalog_from_files


def enabled_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags whose task is enabled: the profile's columns."""
    return C.enabled_tags(catalog_from_files(spark, base))


def tag_definition(spark: SparkSession, base: str, task_id: int) -> DataFrame:
    """A task and its tag, whatever the task's status."""
    return C.tag_definition(catalog_from_files(spark, base), task_id)


def rule_labels(spark: SparkSession, base: str) -> DataFrame:
    """Rules with their label names; rules to missing labels drop out."""
    return C.rule_labels(catalog_from_files(spark, base))


def effective_rules(spark: SparkSession, base: str) -> DataFrame:
    """One label per (task, raw value): the lowest rule id wins."""
    return C.effective_rules(catalog_from_files(spark, base))


def validate_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog defect, one row each."""
    return C.validate_catalog(catalog_from_files(spark, base))


def tag_tree_paths(spark: SparkSession, base: str) -> DataFrame:
    """Root, depth and code path of every tag_info row."""
    return C.tag_tree_paths(catalog_from_files(spark, base).tags)


def profile_schema(spark: SparkSession, base: str) -> DataFrame:
    """The wide profile's columns in order."""
    return C.profile_schema(catalog_from_files(spark, base))


def index_type_routing(spark: SparkSession, base: str) -> DataFrame:
    """Which typed index each enabled tag goes to."""
    return C.index_type_routing(catalog_from_files(spark, base))


def load_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Each enabled tag's resolved definition with its rule count."""
    return C.load_catalog(catalog_from_files(spark, base))


# Expected results as SQL (DuckDB dialect, tables as views under their own names) stating
# what the reports above return; the tests compare each report with it.

ENABLED_TAGS_SQL = """
SELECT g.id, g.tag_code, g.tag_name, g.tag_value_type, g.tag_task_id
FROM tag_info g
WHERE g.tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')
"""

TAG_DEFINITION_SQL = """
SELECT t.id AS task_id, g.id AS tag_id, g.tag_code, lower(g.tag_code) AS table_name,
       g.tag_name, g.tag_value_type, t.task_sql
FROM task_info t JOIN tag_info g ON g.tag_task_id = t.id
WHERE t.id = {task_id}
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY g.id) = 1
"""

RULE_LABELS_SQL = """
SELECT r.id, r.task_id, r.query_value, g.tag_name AS sub_tag_value
FROM task_tag_rule r JOIN tag_info g ON r.sub_tag_id = g.id
"""

EFFECTIVE_RULES_SQL = """
SELECT r.task_id, r.query_value, min(r.id) AS rule_id, arg_min(g.tag_name, r.id) AS sub_tag_value
FROM task_tag_rule r JOIN tag_info g ON r.sub_tag_id = g.id
GROUP BY r.task_id, r.query_value
"""

VALIDATE_CATALOG_SQL = """
WITH enabled AS (
  SELECT * FROM tag_info WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')
), ranked AS (
  SELECT r.*, min(id) OVER w AS first_id, arg_min(sub_tag_id, id) OVER w AS winner
  FROM task_tag_rule r WHERE sub_tag_id IN (SELECT id FROM tag_info)
  WINDOW w AS (PARTITION BY task_id, query_value)
)
SELECT 'bad_type' AS problem, id AS tag_id, NULL::BIGINT AS rule_id FROM enabled
  WHERE tag_value_type IS NULL OR tag_value_type NOT IN ('1', '2', '3', '4')
UNION ALL SELECT 'bad_code', id, NULL FROM enabled
  WHERE tag_code IS NULL OR NOT regexp_full_match(tag_code, '[A-Za-z0-9_]+')
UNION ALL SELECT 'reserved_code', id, NULL FROM enabled WHERE lower(tag_code) IN ('uid', 'dt')
UNION ALL SELECT 'code_collision', id, NULL FROM enabled
  WHERE lower(tag_code) IN (SELECT lower(tag_code) FROM enabled GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'missing_sql', id, NULL FROM enabled
  WHERE tag_task_id NOT IN (SELECT id FROM task_info WHERE length(trim(task_sql)) > 0)
UNION ALL SELECT 'missing_label', NULL, id FROM task_tag_rule
  WHERE sub_tag_id IS NULL OR sub_tag_id NOT IN (SELECT id FROM tag_info)
UNION ALL SELECT 'missing_task', NULL, id FROM task_tag_rule
  WHERE task_id IS NULL OR task_id NOT IN (SELECT id FROM task_info)
UNION ALL SELECT 'shadowed_rule', NULL, id FROM ranked
  WHERE id <> first_id AND sub_tag_id IS DISTINCT FROM winner
UNION ALL SELECT 'no_enabled_tags', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM enabled)
"""

TAG_TREE_PATHS_SQL = """
WITH RECURSIVE walk(id, cur, path, depth) AS (
  SELECT id, id, tag_code, 0 FROM tag_info
  UNION ALL
  SELECT w.id, p.id, p.tag_code || '/' || w.path, w.depth + 1
  FROM walk w JOIN tag_info c ON c.id = w.cur JOIN tag_info p ON p.id = c.parent_tag_id
  WHERE w.depth < (SELECT count(*) FROM tag_info)
), ends AS (
  SELECT w.* FROM walk w JOIN tag_info c ON c.id = w.cur
  WHERE c.parent_tag_id IS NULL OR c.parent_tag_id NOT IN (SELECT id FROM tag_info)
)
SELECT g.id, e.cur AS root_id, e.depth::INTEGER AS depth, e.path
FROM tag_info g LEFT JOIN ends e ON e.id = g.id
"""

PROFILE_SCHEMA_SQL = """
SELECT 0::INTEGER AS position, 'uid' AS column_name, NULL::BIGINT AS tag_id, 'string' AS data_type
UNION ALL
SELECT (row_number() OVER (ORDER BY id))::INTEGER, lower(tag_code), id, 'string'
FROM tag_info WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')
"""

INDEX_TYPE_ROUTING_SQL = """
SELECT lower(tag_code) AS tag_code,
       CASE tag_value_type WHEN '1' THEN 'user_tag_value_long' WHEN '2' THEN 'user_tag_value_decimal'
         WHEN '3' THEN 'user_tag_value_string' WHEN '4' THEN 'user_tag_value_date' END AS index_name,
       CASE tag_value_type WHEN '1' THEN 'bigint' WHEN '2' THEN 'decimal(6,2)'
         WHEN '3' THEN 'string' WHEN '4' THEN 'date' END AS value_type
FROM tag_info WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')
"""

LOAD_CATALOG_SQL = """
WITH eff AS (
  SELECT r.task_id, r.query_value FROM task_tag_rule r JOIN tag_info g ON r.sub_tag_id = g.id
  GROUP BY r.task_id, r.query_value
)
SELECT g.id AS tag_id, lower(g.tag_code) AS tag_code, g.tag_name, g.tag_value_type AS value_type,
       t.id AS task_id, t.task_sql, (SELECT count(*) FROM eff WHERE eff.task_id = t.id) AS rule_count
FROM tag_info g JOIN task_info t ON g.tag_task_id = t.id
WHERE t.task_status = '1'
"""
