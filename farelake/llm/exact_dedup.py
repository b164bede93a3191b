"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by the
text's digest. New documents are digested, reduced to one row per text, and
joined with the index to find the texts that it lacks; only these are appended.
As the index already lies in buckets of the digest, it is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.tables import join_groups
from farelake.session import work_dir
from farelake.sources.store import path_exists, staged

#: Texts that one bucket of a new index should hold at most, by the rows known when it is made.
ROWS_PER_BUCKET = 2_000_000


def text_digest(text: str = "text") -> Column:
    """SHA-256 in hexadecimal digits of a text with each stretch of white space as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(plain.cast("binary"), 256)


@dataclass
class DigestIndex:
    """A bucketed table of digests in a folder, opened under a name in the session's catalog."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, expected_rows: int = 0) -> DigestIndex:
        """Open the index in a folder of shared storage, or make an empty one there.

        The number of buckets is chosen when the index is made and belongs to the
        folder's name from then on.
        """
        marker = f"{path}/buckets"
        if path_exists(spark, marker):
            buckets = spark.read.parquet(marker).first()[0]
        else:
            buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-expected_rows // ROWS_PER_BUCKET))
            spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.parquet(marker)
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/digests")
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
        table = "digest_index_" + "".join(c if c.isalnum() else "_" for c in path).lower()[-100:]
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'""")
        return cls(spark, table, buckets)

    def rows(self) -> DataFrame:
        """One row per distinct text: digest and keep_id, the document that stands for it."""
        return self.spark.table(self.table)

    def add(self, texts: DataFrame) -> None:
        """Append the texts (digest, keep_id; one row each) that the index lacks.

        Adding the same texts again, for example after a stop, changes nothing.
        """
        new = texts.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (new.select("digest", "keep_id").repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Which documents stay, given all texts that the index knows; new texts enter it.

    ``docs`` needs doc_id and text. Of new equal texts the one with the least
    doc_id stays; where the index already holds a text, the document that it
    names stays. Returns one row per row of ``docs``: doc_id, keep_id (the
    document that stays), group_size (equal texts in ``docs``), kept and
    text_sha256. Rows equal in id and text are one document stored more than
    once: all are kept, for a caller to reduce. Documents without an id stay
    only where no other has their text. An empty table gives an empty result.
    """
    digests = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(text_digest()).alias("digest")),
                     "text-digests")
    groups = staged(digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                    "text-groups")
    index.add(groups)
    known = groups.select("digest", "group_size").join(index.rows().hint("merge"), "digest")
    return join_groups(digests, staged(known, "known-texts"), "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_alone(docs: DataFrame) -> DataFrame:
    """``deduplicate`` with a new index in the session's work folder."""
    spark = docs.sparkSession
    return deduplicate(docs, DigestIndex.open(spark, work_dir(spark, "digest-index"), docs.count()))
