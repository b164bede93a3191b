"""From raw documents to training shards, stage by stage.

Toxic documents go, one document of each group of near-copies stays, documents
that repeat benchmark items go, the sources are mixed to their target weights,
and the result is dealt into shards of equal mixture. Every stage reads what
the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.chosen_path import similar_classes
from farelake.llm.decontamination import drop_contaminated
from farelake.llm.jobs import toxicity_model
from farelake.llm.mixing import mix_documents
from farelake.llm.near_copies import keep_first
from farelake.llm.sharding import interleave
from farelake.llm.tables import DOCUMENT_COLUMNS
from farelake.llm.toxicity import score_documents
from farelake.session import work_dir
from farelake.sources.store import temporary_tables
from farelake.sources.tables import read_table

#: Words per block of the mixture: long enough to keep most documents in one piece.
MIXTURE_BLOCK = 512
SHARDS = 8


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, doesn't reject."""
    scored = score_documents(docs.select(*DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir))
    return scored.where("score < 0.5").select(*DOCUMENT_COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of equal or similar texts."""
    return keep_first(docs.select(*DOCUMENT_COLUMNS), similar_classes(docs))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no item of the folder's benchmark."""
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark"))


def mixed_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources' words in the wanted proportions; a document comes back up to three times."""
    return mix_documents(docs, DOCUMENT_COLUMNS, block_words=MIXTURE_BLOCK)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and slot."""
    return interleave(docs.select(*DOCUMENT_COLUMNS), SHARDS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("similarity join", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixture", mixed_to_target_weights),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
