"""JDBC export settings and the JDBC catalog reader, with the database calls patched out."""

from __future__ import annotations

from pyspark.sql.readwriter import DataFrameWriter

from tagloom.plans import jobs


def test_export_settings_and_null_text(spark, monkeypatch):
    seen = {"options": {}}
    original_option = DataFrameWriter.option

    def option(self, key, value):
        seen["options"][key] = value
        return original_option(self, key, value)

    def mode(self, save_mode):
        seen["mode"] = save_mode
        return self

    def jdbc(self, url, table, mode=None, properties=None):
        seen["target"] = (url, table, properties)
        seen["rows"] = sorted(map(tuple, self._df.collect()), key=repr)

    monkeypatch.setattr(DataFrameWriter, "option", option)
    monkeypatch.setattr(DataFrameWriter, "mode", mode)
    monkeypatch.setattr(DataFrameWriter, "jdbc", jdbc)
    # Made-up profile rows for the test.
    wide = spark.createDataFrame([("1", "male", None), ("2", None, "gold")], "uid string, g string, l string")
    jobs.export_profile_jdbc(wide, "jdbc:example://serving", "tg_profile", {"user": "u"}, null_as="")
    assert seen["mode"] == "overwrite"
    assert seen["options"] == {"truncate": "false", "batchsize": "500", "isolationLevel": "NONE",
                               "numPartitions": "4"}
    assert seen["target"] == ("jdbc:example://serving", "tg_profile", {"user": "u"})
    assert seen["rows"] == [("1", "male", ""), ("2", "", "gold")]


def test_catalog_from_a_database_gets_the_fixed_schemas(spark, sf01, monkeypatch):
    from pyspark.sql import functions as F
    from pyspark.sql.readwriter import DataFrameReader

    from tagloom.sources.catalog import catalog_from_jdbc
    from tagloom.sources.warehouse import TAG_INFO, TASK_INFO, TASK_TAG_RULE, read_table

    def jdbc(self, url, table, properties=None, **kwargs):
        # A database may hand back ids as text; the reader must restore the declared types.
        df = read_table(spark, sf01, table)
        return df.select([F.col(c).cast("string").alias(c) if c.endswith("id") else F.col(c) for c in df.columns])

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    cat = catalog_from_jdbc(spark, "jdbc:example://catalog", {"user": "u"})
    assert cat.tasks.schema == TASK_INFO
    assert cat.tags.schema == TAG_INFO
    assert cat.rules.schema == TASK_TAG_RULE
    assert cat.tags.count() == read_table(spark, sf01, "tag_info").count()
