"""Leg-file lines ingested as they land, each (file, line) written once.

Each micro-batch parses its lines and appends those not yet stored, keyed by
file path and line number.  Files are dealt into a fixed number of partitions
by a hash of their path, and a batch only looks at the keys in the partitions
that it touches.  The leg order (``leg_seq``) is worked out when the store is
read, so it always reflects a file's complete set of lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources import leg_files as LF
from farelake.streaming.common import read_if_exists, run_available

LINE_KEY = ["file_path", "line_no"]
BUCKETS = 64


def upsert_batch(batch: DataFrame, store: str) -> None:
    """Append the micro-batch's lines that the store doesn't hold yet."""
    path = os.path.join(store, "parsed")
    parsed = LF.parse_leg_files(batch.select(*LINE_KEY, "line").dropDuplicates(LINE_KEY)).withColumn(
        "bucket", F.pmod(F.xxhash64("file_path"), F.lit(BUCKETS)).cast("int"))
    stored = read_if_exists(batch.sparkSession, path)
    if stored is not None:
        touched = [r[0] for r in batch.select(F.pmod(F.xxhash64("file_path"), F.lit(BUCKETS)).cast("int")).distinct().collect()]
        old = stored.where(F.col("bucket").isin(touched)).select(*LINE_KEY)
        parsed = parsed.join(old, LINE_KEY, "left_anti")
    parsed.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(path)


def run(lines_stream: DataFrame, store: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Consume the stream; return (legs, rejects) as stored."""
    writer = lines_stream.writeStream.foreachBatch(lambda df, _id: upsert_batch(df, store))
    run_available(writer, checkpoint)
    spark = lines_stream.sparkSession
    parsed = LF.with_leg_seq(spark.read.parquet(os.path.join(store, "parsed")))
    legs = parsed.where(F.col("reject_reason").isNull()).select(*LF.LEG_OUTPUT, "leg_seq")
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("file_path", "line_no", "reject_reason")
    return legs, rejects
