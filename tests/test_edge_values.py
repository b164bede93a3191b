"""Limits, interrupted writes and folder tables. All rows are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F
from farelake.operators.filters import entry_predicate
from farelake.sources import store
from farelake.sources.tables import read_table
from farelake.streaming.common import table_stream


def test_price_bounds_are_not_rounded(spark):
    df = spark.createDataFrame([(Decimal("100.00"),)], "price decimal(12,2)")
    assert df.where(entry_predicate("Price", ">99.996")).count() == 1


def test_store_completes_an_interrupted_write(spark, sf_dir, tmp_path):
    legs = read_table(spark, sf_dir, "fare_legs").where("scrape_date < '2019-05-17'")
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    store.append_snapshot_legs(legs, whole)
    os.makedirs(os.path.join(broken, "_temporary"))
    store.append_snapshot_legs(legs.limit(0), broken)
    half = store.read_store(spark, whole).where(F.col("line_no") % 2 == 0)
    half.write.mode("append").partitionBy("scrape_date").parquet(broken)
    for _ in range(2):
        store.append_snapshot_legs(legs, broken)
        a, b = store.read_store(spark, whole), store.read_store(spark, broken)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_folder_tables_are_streamed(spark, tmp_path):
    spark.range(10).repartition(3).write.parquet(str(tmp_path / "t.parquet"))
    query = table_stream(spark, str(tmp_path), "t").writeStream.format("memory").queryName("folder_rows").trigger(
        availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").count() == 10
