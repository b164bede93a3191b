"""The nightly run from raw leg files to the dashboard, and the ledger of all refused records."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import legs as L
from farelake.operators import stats as S
from farelake.operators.trips import build_trips_with_rejects, normalize_trips_with_rejects
from farelake.plans.common import legs_table, trips_table
from farelake.plans.leg_reports import DAILY_BEST_DEALS_SQL, PRICE_HISTORY_SQL
from farelake.plans.source_jobs import INGEST_LEG_FILES_SQL, PAGES_WITHOUT_OFFERS_SQL, READ_LEGS_SPACED_SQL
from farelake.plans.trip_jobs import BUILD_TRIP_TABLE_SQL, NORMALIZE_TRIPS_SQL, TOP_CONNECTIONS_SQL
from farelake.schemas import OFFER_KEY, TRIP_COLUMNS, TRIP_KEY
from farelake.session import work_dir
from farelake.sources import leg_files as LF
from farelake.sources.pages import page_rejects
from farelake.sources.reports import write_delimited
from farelake.sources.store import staged, write_checked
from farelake.sources.tables import read_table

DASHBOARD_FROM_LEG_FILES_SQL = f"""
WITH fare_legs AS (
  SELECT * EXCLUDE (file_path, flight_date, has_change), file_path AS src_file,
         strftime(flight_date, '%d/%m/%y') AS flight_date, has_change::INTEGER AS has_change
  FROM ({INGEST_LEG_FILES_SQL})
),
fare_trips AS (SELECT * FROM ({BUILD_TRIP_TABLE_SQL}))
SELECT 'hot' AS panel, scrape_date, country_from AS origin, country_to AS destination, label, price::DOUBLE AS price
FROM ({DAILY_BEST_DEALS_SQL})
UNION ALL
SELECT 'history', scrape_date, country_from, country_to, country_from || ' - ' || country_to, mean_price
FROM ({PRICE_HISTORY_SQL})
UNION ALL
SELECT 'top10', (SELECT max(scrape_date) FROM fare_trips), depart_from, arrive_to, label, avg_price
FROM ({TOP_CONNECTIONS_SQL})
"""

# Source and record only: a refused record is one that no accepted row stands for.
REJECT_LEDGER_SQL = rf"""
SELECT 'leg_files' AS source, file_path || '|' || line_no AS record
FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM leg_files)
WHERE trim(text) <> '' AND text NOT IN ({", ".join(f"'{h}'" for h in LF.HEADERS.values())})
  AND (file_path, line_no) NOT IN (SELECT (file_path, line_no) FROM ({INGEST_LEG_FILES_SQL}))
  AND (file_path, line_no) NOT IN (SELECT (file_path, line_no) FROM ({READ_LEGS_SPACED_SQL}))
UNION ALL
SELECT 'result_pages', page_id::VARCHAR FROM ({PAGES_WITHOUT_OFFERS_SQL})
UNION ALL
SELECT DISTINCT 'fare_legs', concat_ws('|', scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:'), country_from, country_to, offer_id)
FROM fare_legs
WHERE (scrape_date, split_part(scrape_time, ':', 1)::INTEGER, country_from, country_to, offer_id) NOT IN (
  SELECT (scrape_date, scrape_hour, country_from, country_to, offer_id) FROM ({BUILD_TRIP_TABLE_SQL}))
UNION ALL
SELECT DISTINCT 'fare_trips', concat_ws('|', scrape_date, scrape_hour, country_from, country_to, offer_id)
FROM fare_trips
WHERE (scrape_date, scrape_hour, country_from, country_to, offer_id) NOT IN (
  SELECT (scrape_date, scrape_hour, country_from, country_to, offer_id) FROM ({NORMALIZE_TRIPS_SQL}))
"""


def _accepted(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The accepted rows of a table written by ``write_checked``."""
    return spark.read.schema(f"{like._jdf.schema().toDDL()}, status string").parquet(path).where("status = 'ok'").select(*like.columns)


def dashboard_from_leg_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The three price panels of the dashboard, from the raw daily leg files.

    Under ``out`` the run stores the legs and trips by scrape date, beside the
    lines and offers that it rejects, and one delimited report per panel.
    """
    out = out or work_dir(spark, "dashboard")
    parsed = LF.parse_leg_files(read_table(spark, data_dir, "leg_files"))
    write_checked(parsed, os.path.join(out, "legs"))
    legs = _accepted(spark, os.path.join(out, "legs"), parsed).withColumnRenamed("file_path", "src_file").withColumns({
        "flight_date": F.date_format("flight_date", "dd/MM/yy"), "has_change": F.col("has_change").cast("int")})
    offers = build_trips_with_rejects(legs)
    write_checked(offers, os.path.join(out, "trips"))
    trips = _accepted(spark, os.path.join(out, "trips"), offers).select(*TRIP_COLUMNS)

    minima = staged(L.route_minima(L.stored_legs(legs, with_location=False)), "route-minima")
    route = L.daily_best_deals(L.hot_flights(minima))
    history = L.price_history(minima).withColumn("label", F.concat_ws(" - ", "country_from", "country_to"))
    latest = trips.agg(F.max("scrape_date")).first()[0]
    panels = [
        _panel("hot", route, "scrape_date", "country_from", "country_to", "price"),
        _panel("history", history, "scrape_date", "country_from", "country_to", "mean_price"),
        _panel("top10", S.top_connections(trips).withColumn("scrape_date", F.lit(latest)), "scrape_date", "depart_from",
               "arrive_to", "avg_price"),
    ]
    entries = staged(panels[0].union(panels[1]).union(panels[2]), "panels")
    for name in ("hot", "history", "top10"):
        write_delimited(entries.where(F.col("panel") == name), os.path.join(out, f"panel-{name}"), sep=";")
    return entries


def _panel(name: str, rows: DataFrame, date: str, origin: str, destination: str, price: str) -> DataFrame:
    return rows.select(F.lit(name).alias("panel"), F.col(date).alias("scrape_date"), F.col(origin).alias("origin"),
                       F.col(destination).alias("destination"), "label", F.col(price).cast("double").alias("price"))


def _refused(source: str, rows: DataFrame, record: list[str | Column], reason: str, content: str | None = None) -> DataFrame:
    """Ledger entries of refused rows; without a text column as ``content`` the whole row is kept as JSON."""
    whole = F.to_json(F.struct(*rows.columns))
    return rows.where(F.col(reason).isNotNull()).select(
        F.lit(source).alias("source"), F.concat_ws("|", *record).alias("record"), F.col(reason).alias("reason"),
        (F.col(content) if content else whole).alias("content"))


def reject_ledger(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every record that the loading jobs refuse, with the reason; one entry per record.

    The entries are stored by source under ``out`` together with the refused content.
    """
    lines = read_table(spark, data_dir, "leg_files")
    pages = read_table(spark, data_dir, "result_pages")
    place = ["file_path", "line_no"]
    refused = LF.parse_leg_files(lines).select(*place, "reject_reason").union(
        LF.read_legs_spaced(lines).select(*place, "reject_reason")).where("reject_reason is not null")
    found = (
        _refused("leg_files", refused.join(lines, place), place, "reject_reason", "line")
        .union(_refused("result_pages", page_rejects(pages, "html"), ["page_id"], "reason", "html"))
        .union(_refused("fare_legs", build_trips_with_rejects(legs_table(spark, data_dir)), OFFER_KEY, "reject_reason"))
        .union(_refused("fare_trips", normalize_trips_with_rejects(trips_table(spark, data_dir)), TRIP_KEY, "reject_reason"))
    )
    once = found.groupBy("source", "record").agg(F.min(F.struct("reason", "content")).alias("first")).select(
        "source", "record", "first.*")
    path = out or work_dir(spark, "rejects")
    once.hint("rebalance", "source").write.partitionBy("source").parquet(path)
    return spark.read.schema(once.schema).parquet(path).select("source", "record", "reason")
