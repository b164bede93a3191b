"""Scrape-damage audits over landed legs: copies, re-scrapes, broken ids, bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import parse_flight_date
from farelake.operators.legs import normalize_legs
from farelake.schemas import BACK, JOURNEY_KEY, LEG_COLUMNS, OFFER_KEY, ROUTE, SNAPSHOT


def snapshot_quality_audit(legs: DataFrame) -> DataFrame:
    """Per snapshot and route, counts that show scrape damage.

    Every count comes from a chain of ``groupBy`` steps (location, content,
    journey, offer) that each combine map-side, then one join of two small
    per-group aggregates.
    """
    group = SNAPSHOT + ROUTE
    raw = normalize_legs(legs)
    by_location = raw.groupBy(*group, "src_file", "line_no").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.col("price").isNull().cast("int")).alias("nulls"),
        F.sum(parse_flight_date("flight_date").isNull().cast("int")).alias("bad"),
    )
    files = by_location.groupBy(*group, "src_file").agg(F.sum("c").alias("c"),
                                                        F.count(F.lit(1)).alias("locs"),
                                                        F.sum("nulls").alias("nulls"),
                                                        F.sum("bad").alias("bad"))
    raw_counts = files.groupBy(*group).agg(
        F.sum("c").alias("n_rows"),
        F.sum("locs").alias("_locations"),
        F.sum("nulls").alias("n_null_price"),
        F.sum("bad").alias("n_bad_date"),
        F.count(F.lit(1)).alias("n_files"),
    )
    contents = raw.groupBy(*LEG_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    journeys = contents.groupBy(*JOURNEY_KEY).agg(F.count(F.lit(1)).alias("legs"))
    offers = journeys.groupBy(*OFFER_KEY).agg(
        F.sum("legs").alias("contents"),
        F.sum((F.col("legs") > 2).cast("int")).alias("long"),
        F.max((F.col("direction") == BACK).cast("int")).alias("has_back"),
    )
    offer_counts = offers.groupBy(*group).agg(
        F.sum("contents").alias("_contents"),
        F.count(F.lit(1)).alias("n_offers"),
        F.sum("long").alias("n_long_journeys"),
        F.sum(1 - F.col("has_back")).alias("n_one_way"),
    )
    out = raw_counts.join(offer_counts, group, "inner")
    return out.select(
        *group,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("_locations")).cast("bigint").alias("n_exact_copies"),
        (F.col("_locations") - F.col("_contents")).cast("bigint").alias("n_content_repeats"),
        F.col("n_offers").cast("bigint").alias("n_offers"),
        F.col("n_long_journeys").cast("bigint").alias("n_long_journeys"),
        F.col("n_one_way").cast("bigint").alias("n_one_way"),
        F.col("n_null_price").cast("bigint").alias("n_null_price"),
        F.col("n_bad_date").cast("bigint").alias("n_bad_date"),
        F.col("n_files").cast("bigint").alias("n_files"),
    )


def duplicate_leg_rows(legs: DataFrame) -> DataFrame:
    """Leg contents (scrape time as written) landed more than once, with where they occur."""
    by_location = legs.groupBy(*LEG_COLUMNS, "src_file", "line_no").agg(F.count(F.lit(1)).alias("c"))
    g = by_location.groupBy(*LEG_COLUMNS).agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_locations"),
        F.min(F.struct("src_file", "line_no")).alias("_first"),
    )
    return g.where(F.col("n_rows") >= 2).select(
        "scrape_date", "scrape_time", "country_from", "country_to", "offer_id", "direction",
        "depart_time", "n_rows", "n_locations",
        F.col("_first.src_file").alias("first_file"), F.col("_first.line_no").alias("first_line"),
    )



def _minutes(c: str):
    """Minutes after midnight of an ``H:mm`` or ``HH:mm`` time."""
    return F.substring_index(F.col(c), ":", 1).try_cast("int") * 60 + F.substring_index(F.col(c), ":", -1).try_cast("int")


def connection_layovers(stored: DataFrame) -> DataFrame:
    """Per connecting place of two-leg journeys: layover minutes and mismatched connections.

    The first leg's arrival place is the connecting place; a connection is
    mismatched when the second leg departs from somewhere else.  Layovers wrap
    past midnight (modulo one day), since legs carry only clock times.
    """
    leg = F.struct("src_file", "line_no", "arrival_time", "arrive_to", "depart_time", "depart_from")
    journeys = stored.groupBy(*JOURNEY_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min(leg).alias("a"), F.max(leg).alias("b"))
    pairs = journeys.where(F.col("n") == 2).select(
        F.col("a.arrive_to").alias("place"),
        (F.col("a.arrive_to") != F.col("b.depart_from")).alias("mismatch"),
        F.pmod(_minutes("b.depart_time") - _minutes("a.arrival_time"), F.lit(1440)).alias("layover"),
    )
    return pairs.groupBy("place").agg(
        F.count(F.lit(1)).alias("n_connections"),
        F.sum(F.col("mismatch").cast("int")).cast("bigint").alias("n_mismatched"),
        F.avg("layover").alias("mean_layover_minutes"),
        F.min("layover").cast("int").alias("min_layover_minutes"),
    )
