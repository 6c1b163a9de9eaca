"""From raw documents to token ids: filter, keep one of each group of copies, mix the sources, encode.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder) and
returns the documents that it keeps, with their columns as they were; the last
returns their token ids.  ``run`` applies them to the ``documents`` table below a
folder and stores every step's result, so that a later one starts from a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import fingerprints, language, mixing, pieces, queries, repetition
from tagloom.session import cut_lineage

#: Just below the lowest score of held-out texts in known languages.
LEAST_LANGUAGE_SCORE = 0.3


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.keep_unrepetitive(docs)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told; the known languages of all documents teach the model."""
    return language.keep_identified(docs, language.learn_languages(docs), LEAST_LANGUAGE_SCORE)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return fingerprints.keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that every source gets its target share of words."""
    return mixing.repeat_by_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with an end id."""
    ids = pieces.encode_pieces(F.col("text"), queries.piece_model())
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", near_copies),
    ("mixing sources to target weights", source_mix),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
