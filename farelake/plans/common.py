"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.sources.tables import read_table


def legs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored leg table of a data folder."""
    return read_table(spark, data_dir, "fare_legs")


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trip table of a data folder."""
    return read_table(spark, data_dir, "fare_trips")


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips with exact repeated rows counted once."""
    return trips_table(spark, data_dir).dropDuplicates()


def latest_date_flags(df: DataFrame, col: str = "scrape_date") -> DataFrame:
    """One row per distinct date with ``is_latest``; joined back on the date column.

    The window runs over the distinct dates only, one row per day.
    """
    dates = df.select(col).distinct()
    return dates.withColumn("is_latest", F.col(col) == F.max(col).over(Window.partitionBy()))
