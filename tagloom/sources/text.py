"""Tab-separated text tables: one line per row, whatever the values hold.

NULL is written as ``\\N``.  Backslashes, tabs, line feeds and carriage returns
within a value are written as ``\\\\``, ``\\t``, ``\\n`` and ``\\r``, so files can be
split at any line end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"
_ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def _escaped(value: Column) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for plain, escape in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def _plain(field: Column) -> Column:
    """Undo the escapes; pairs of backslashes are set aside first, as what follows them is no escape."""
    def between_pairs(part: Column) -> Column:
        for plain, escape in _ESCAPES:
            part = F.replace(part, F.lit(escape), F.lit(plain))
        return part

    text = F.array_join(F.transform(F.split(field, r"\\\\"), between_pairs), "\\")
    return F.when(field != NULL, text)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text files, replacing the folder."""
    line = F.concat_ws("\t", *[_escaped(df[c]) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read text written by :func:`write_delimited`; a value that doesn't fit its type fails."""
    fields = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).fields
    parts = F.split("value", "\t")
    return spark.read.option("lineSep", "\n").text(path).select(
        *[_plain(parts[k]).cast(f.dataType).alias(f.name) for k, f in enumerate(fields)])
