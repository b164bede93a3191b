"""The corpus operators applied to the stored tables of a data folder.

Every job takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns one DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.chosen_path import similarity_join
from farelake.llm.decontamination import find_benchmark_passages
from farelake.llm.exact_dedup import deduplicate_alone
from farelake.llm.line_dedup import remove_repeated_lines
from farelake.llm.mixing import Mixture
from farelake.llm.pitman_yor import score_texts
from farelake.llm.sharding import interleave
from farelake.llm.tables import join_groups, staged
from farelake.llm.toxicity import fit, score_documents
from farelake.llm.vector_codes import compress_vectors
from farelake.llm.warc import archive_round_trip
from farelake.sources.tables import read_table


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, less the passages that earlier documents already hold."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat benchmark items."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mixture takes from each document."""
    return Mixture(read_table(spark, data_dir, "documents")).taken()


def proportional_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in eight shards of equal mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleave(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _fold(folds: int = 5):
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def toxicity_model(spark: SparkSession, data_dir: str):
    """A toxicity model learned from the labelled documents outside fold 0."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    # hashed before the join, so that counting distinct texts shuffles no text
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(_fold() != 0)
    return fit(texts.join(labels.select("doc_id", "toxic"), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, decision and offending spans of each document; fold 0 is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold() == 0).alias("held_out"))
    scored = score_documents(docs, toxicity_model(spark, data_dir), drop=("text",))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "toxic_words", "toxic_spans")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-copies and its number of links."""
    return similarity_join(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages in compressed web archives and list their records as read back."""
    return archive_round_trip(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document's text; fold 1 is held out from training."""
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold() == 1).alias("held_out")))


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of those with its text stays."""
    return deduplicate_alone(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes of the stored vectors, with the error of each vector and of all vectors with its label."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    key = F.coalesce(F.col("label").cast("string"), F.lit("")).alias("label_key")
    codes = staged(codes.select("vec_id", "code", "error", key), "vector-codes")
    labels = codes.groupBy("label_key").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return join_groups(codes, labels, "label_key", "n").select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(books.as_text().encode()).hexdigest()).alias("codebooks_sha256"))
