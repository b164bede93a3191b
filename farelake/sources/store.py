"""Stored tables: the daily leg store and partitioned outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import pad_time
from farelake.schemas import ROUTE, SNAPSHOT
from farelake.session import work_dir

STORE_COLUMNS = [
    "src_file", "line_no", "scrape_date", "scrape_time", "country_from", "country_to", "offer_id",
    "direction", "flight_date", "airline", "has_change", "price", "depart_time", "depart_from",
    "arrival_time", "arrive_to",
]

#: Folders that ``staged`` made since the innermost ``temporary_tables`` block began.
_made: ContextVar[list[str] | None] = ContextVar("staged_folders", default=None)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps start from the files, so lost executors cost no recomputation
    and a result used twice is computed once. The files stay until the end of
    the ``temporary_tables`` block around the call, or for good without one.
    """
    path = work_dir(df.sparkSession, name)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``staged`` wrote within the block when it ends.

    Results that read them must be written elsewhere before that. Tables staged
    from other threads are left alone.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def snapshot_rows(legs: DataFrame) -> DataFrame:
    """The lines a batch contributes before it meets the store.

    Rows landed at the same (src_file, line_no) are one row.  A snapshot and
    route is taken only from the first file (in file-name order) holding it;
    inside that file a line repeating an earlier line of the same group in
    every value but its line number is a re-scrape and is dropped.
    """
    group = SNAPSHOT + ROUTE
    # dealt out once: all further steps stay within a snapshot and route
    norm = legs.withColumn("scrape_time", pad_time("scrape_time")).dropna(subset=group).repartition(*group).dropDuplicates(
        [*group, "src_file", "line_no"])
    first_file = F.min("src_file").over(Window.partitionBy(*group))
    in_first = norm.withColumn("first_file", first_file).where("src_file = first_file")
    content = [c for c in STORE_COLUMNS if c != "line_no"]
    return in_first.groupBy(*content).agg(F.min("line_no").alias("line_no")).select(*STORE_COLUMNS)


def append_snapshot_legs(legs: DataFrame, store_path: str) -> None:
    """Append a batch of landed legs to the store, once per snapshot and route.

    A group stays with the file that it was first stored from, and lines
    already stored are skipped. Running a batch again adds nothing, and after a
    stop it adds just what was missing.
    """
    spark = legs.sparkSession
    rows = snapshot_rows(legs)
    if path_exists(spark, store_path):
        # the declared schema also reads a store that a stop left without any file
        stored = spark.read.schema(rows.schema).parquet(store_path)
        group = SNAPSHOT + ROUTE
        origin = stored.groupBy(*group).agg(F.min("src_file").alias("stored_file"))
        new = rows.join(origin, group, "left").where("stored_file is null or stored_file = src_file").select(*STORE_COLUMNS)
        same = [new[c].eqNullSafe(stored[c]) for c in STORE_COLUMNS if c != "line_no"]
        rows = new.join(stored, same, "left_anti")
    rows.hint("rebalance", "scrape_date").write.mode("append").partitionBy("scrape_date").parquet(store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The daily leg store with its columns in table order."""
    return spark.read.parquet(store_path).select(*STORE_COLUMNS)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write output partitioned by the given columns. Fails if the path exists.

    Rows are first gathered by partition, so each one gets few files; large
    ones are still written by several tasks.
    """
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)


def write_checked(rows: DataFrame, path: str, by: tuple[str, ...] = ("scrape_date",)) -> None:
    """Store rows with a ``reject_reason`` from one computation, accepted and rejected ones apart.

    The first partition column is ``status``: ``ok`` where no reason is given,
    else ``rejected``. Fails if the path exists.
    """
    status = F.when(F.col("reject_reason").isNull(), "ok").otherwise("rejected")
    (rows.withColumn("status", status).hint("rebalance", "status", *by)
     .write.mode("errorifexists").partitionBy("status", *by).parquet(path))
