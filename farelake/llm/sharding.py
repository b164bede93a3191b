"""Shards that all show the corpus's mixture of sources.

Rows are shuffled by a seeded hash within each source and ranked; the rank
over the source's size is the row's place in the corpus. Sorted by place, any
stretch of the corpus holds every source in proportion, so cutting the order
into equal stretches gives shards of equal row counts and equal mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window partition sorts, on average.
ROWS_PER_BUCKET = 20_000


def _running_start(counts: DataFrame, within: list[str], order: str) -> DataFrame:
    """Rows before each bucket, from one row per bucket."""
    before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def interleave(docs: DataFrame, shards: int = 8, seed: int = 17,
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to every row.

    ``docs`` needs ``doc_id`` and ``source``; every other column is carried
    along, and former columns named ``shard`` or ``slot`` are replaced. Row counts of shards differ by
    one at most, and each source's rows spread evenly over them. A missing
    source is a source of its own. Rows with equal ids are ordered by a hash
    of the whole row; fully equal rows are interchangeable. An empty table
    gives an empty result.

    No source is ever sorted in one task: its rows are first dealt into ranges
    of the hash, and ranks continue from range to range by their counts.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    total = docs.count()
    ranges = max(1, -(-total // rows_per_bucket))
    # half the range of a long, so that no arithmetic overflows
    spread = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(2**40))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("_source"),
        spread.alias("_hash"),
        (spread * ranges / 2**40).cast("int").alias("_range"),
    )
    ranged = _running_start(rows.groupBy("_source", "_range").agg(F.count("*").alias("_n")), ["_source"], "_range")
    of_source = Window.partitionBy("_source")
    ranged = ranged.select("_source", "_range", "_before", F.sum("_n").over(of_source).alias("_size"))
    phase = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_source")), F.lit(2**20)) / 2**20

    def placed(columns: list[str], ties: list) -> DataFrame:
        order = Window.partitionBy("_source", "_range").orderBy("_hash", *ties)
        return (
            rows.join(ranged, ["_source", "_range"])
            .withColumn("_rank", F.row_number().over(order) + F.col("_before"))
            .withColumn("_place", (F.col("_rank") - 1 + phase) / F.col("_size"))
            .select(*columns, "_source", "_rank", "_place",
                    F.least((F.col("_place") * ranges).cast("int"), F.lit(ranges - 1)).alias("_stretch"))
        )

    # how many rows fall into each stretch does not depend on how ties are broken,
    # so this count reads ids and sources only
    stretches = _running_start(placed([], []).groupBy("_stretch").agg(F.count("*").alias("_n")), [], "_stretch")
    placed_rows = placed(["_row"], [F.xxhash64("_row")])
    line = Window.partitionBy("_stretch").orderBy("_place", "_source", "_rank")
    at = F.col("_at")
    return (
        placed_rows.join(stretches.select("_stretch", "_before"), "_stretch")
        .withColumn("_at", F.row_number().over(line) + F.col("_before") - 1)
        .withColumn("_shard", F.floor(at * shards / total).cast("int") if total else F.lit(0))
        .select("_row.*", F.col("_shard").alias("shard"),
                (at - F.ceil(F.col("_shard") * F.lit(total) / shards)).cast("long").alias("slot"))
    )

