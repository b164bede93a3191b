"""Jobs that write the saved reports as files.

Delimited reports carry a header line, use dot decimals and ``yyyy-MM-dd``
dates, and fail if the target already exists; the airline means are kept as
a Parquet table partitioned by scrape date.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farelake.operators.legs import stored_legs
from farelake.operators.trips import build_trips_with_rejects, fold_journeys_with_rejects, normalize_trips_with_rejects
from farelake.plans import leg_reports, trip_jobs
from farelake.plans.common import legs_table, trips_table
from farelake.sources.reports import write_delimited
from farelake.sources.store import write_checked


def write_route_minima_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """Route minima as ';' text with a header."""
    write_delimited(leg_reports.route_minima_report(spark, data_dir), out, sep=";")


def write_hot_flights_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """Hot flights as ';' text with a header."""
    write_delimited(leg_reports.hot_flights_report(spark, data_dir), out, sep=";")


def write_cheapest_by_lead_day_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """Cheapest route per snapshot and lead day as ';' text with a header."""
    write_delimited(leg_reports.cheapest_by_lead_day_report(spark, data_dir), out, sep=";")


def write_flight_price_stats_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """Flight price statistics as ';' UTF-8 text with a header."""
    write_delimited(leg_reports.flight_price_stats_report(spark, data_dir), out, sep=";")


def write_top_connections_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """The ten cheapest connections as ',' text with a header."""
    write_delimited(trip_jobs.top_connections_report(spark, data_dir), out, sep=",")


def write_airline_daily_means_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """Airline daily means as a Parquet table partitioned by scrape date."""
    (trip_jobs.airline_daily_means_report(spark, data_dir)
     .write.mode("errorifexists").partitionBy("scrape_date").parquet(out))


def write_trip_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """The trip table and its rejected offers, from one computation.

    Rows are written partitioned by ``status`` (``ok`` or ``rejected``) and
    scrape date, so trips and rejects share a single pass over the legs.
    """
    write_checked(build_trips_with_rejects(legs_table(spark, data_dir)), out)


def write_journey_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """The journeys folded from the stored legs, and those rejected for having over two legs."""
    write_checked(fold_journeys_with_rejects(stored_legs(legs_table(spark, data_dir), trim_airline=True)), out)


def write_clean_trips(spark: SparkSession, data_dir: str, out: str) -> None:
    """The cleaned trip rows, and the one-way rows written the old way that cleaning rejects."""
    write_checked(normalize_trips_with_rejects(trips_table(spark, data_dir)), out)
