"""Queries that apply the operators to whole tables below one folder.

Each takes the session and the folder that holds one Parquet table per name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import (archives, chats, compression, fingerprints, language, mixing, ngrams, pieces, pivots, preference,
                         repetition, whitening)
from tagloom.session import cut_lineage, fresh_dir


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """Which of so many folds a row belongs to, by its id; rows without an id are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds)), F.lit(0))


def piece_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word and repetition counts, and whether the quality rules keep it."""
    measured = F.col("measured")
    return _read(spark, folder, "documents") \
        .select("doc_id", repetition.repetition(F.col("text")).alias("measured")) \
        .select("doc_id", "measured.*", repetition.base_failed(measured).alias("base_failed"),
                repetition.accepted(measured).alias("kept"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model = piece_model()
    return _read(spark, folder, "documents") \
        .select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids")) \
        .select("doc_id", "ids", pieces.decode_pieces(F.col("ids"), model).alias("decoded")) \
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                F.sha2("decoded", 256).alias("decoded_sha256"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near copies."""
    groups = fingerprints.fingerprint_groups(_read(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels of two folds in three."""
    docs = _read(spark, folder, "documents")
    measured = cut_lineage(docs.select(F.col("doc_id").alias("id"),
                                       preference.quality_measures(F.col("text")).alias("measures")), "measures")
    labels = _read(spark, folder, "labels").where(fold("doc_id", 3) != 1) \
        .select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("better"))
    return preference.preference_scores(measured, labels).select(
        F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with the size and target of its source."""
    return mixing.mix_sources(_read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the known languages of three folds in four."""
    docs = _read(spark, folder, "documents")
    model = language.learn_languages(docs.where(fold("doc_id", 4) != 2))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                       language.identify(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near copies with its label, and the smallest id that they lead to."""
    found = pivots.near_vectors(_read(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed archives, read these back and report every record."""
    pages = _read(spark, folder, "pages")
    paths = archives.write_archives(pages, archives.find_revisits(pages), fresh_dir(spark, "warc"),
                                    archives.train_dictionary(pages))
    return archives.read_archives(paths, payloads=False) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of word pairs, learned from six folds in seven."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    model = ngrams.train(docs.where("NOT held_out").select("text"))
    scored = cut_lineage(docs.select("doc_id", "held_out", ngrams.text_scores(F.col("text"), model).alias("found"))
                         .select("doc_id", "held_out", "found.*", F.lit(model.tokens).cast("long").alias("train_tokens")),
                         "text-scores")
    ngrams.release(docs, model)
    return scored


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight leading principal components, each with a variance of one.

    ``deviation`` is null where it doesn't fit into 64 bits.
    """
    found = whitening.whiten(_read(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
                        "whitened", "explained", "identity_error")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Write all chats as training text and report what it says when it is read back."""
    return chats.chat_digests(cut_lineage(chats.format_turns(conversations), "chats"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, with its error and that of its label, and a digest of the codebooks."""
    found, books = compression.compress(_read(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return found.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error",
                        F.sha2(F.lit(compression.codebook_text(books)).cast("binary"), 256).alias("codebooks_sha256"))
