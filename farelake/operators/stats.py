"""Price statistics over legs and trips: lead-time curves, airline means, flight stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import lead_band_upper, lead_bin_label, lead_bin_start
from farelake.operators.legs import LEG_SHARES, offer_totals
from farelake.operators.trips import trip_slots
from farelake.schemas import ROUTE, SNAPSHOT

FLIGHT_STATS_KEY = [
    "scrape_time", "country_from", "country_to", "direction", "flight_date", "airline",
    "has_change", "depart_time", "arrival_time", "depart_from", "arrive_to",
]

# A flight as offered across snapshots: route, direction, date, airline and schedule.
FLIGHT_KEY = [
    "country_from", "country_to", "direction", "flight_date", "airline",
    "depart_time", "depart_from", "arrive_to",
]


def _price_stats(df: DataFrame, keys: list[str], value: str = "full_price") -> DataFrame:
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.avg(v).alias("mean_price"),
        F.stddev_samp(v).alias("stddev_price"),
        F.count(v).alias("n"),
    )


def lead_day_stats(trips: DataFrame, blend_bin: int | None = None, weight: float = 0.8) -> DataFrame:
    """Mean, sample stddev and count of full price per scrape hour, route and lead day.

    With ``blend_bin`` (a bin width) the mean is blended with the mean of the
    day's lead bin: ``weight * day mean + (1 - weight) * bin mean``.
    """
    days = _price_stats(trips, ["scrape_hour", *ROUTE, "lead_days"])
    if blend_bin is None:
        return days
    bins = lead_bin_stats(trips, blend_bin).select(
        "scrape_hour", *ROUTE, "bin_start", F.col("mean_price").alias("_bin_mean"))
    blended = days.withColumn("bin_start", lead_bin_start("lead_days", blend_bin)).join(
        bins, ["scrape_hour", *ROUTE, "bin_start"], "left")
    return blended.withColumn(
        "mean_price", F.lit(weight) * F.col("mean_price") + F.lit(1 - weight) * F.col("_bin_mean")
    ).drop("bin_start", "_bin_mean")


def lead_bin_stats(trips: DataFrame, size: int = 5) -> DataFrame:
    """The same per scrape hour, route and zero-based lead bin."""
    return _price_stats(trips.withColumn("bin_start", lead_bin_start("lead_days", size)),
                        ["scrape_hour", *ROUTE, "bin_start"])


def lead_bin_labels(trips: DataFrame, size: int = 5) -> DataFrame:
    """Scrape weekday (Sunday 0) and zero-based lead bin start and label of each trip."""
    start = lead_bin_start("lead_days", size)
    return trips.select(
        "scrape_date", "offer_id", "lead_days",
        (F.dayofweek("scrape_date") - 1).cast("int").alias("weekday"),
        start.alias("bin_start"),
        lead_bin_label(start, size).alias("bin_label"),
    )


def lead_band_stats(trips: DataFrame, size: int = 3, cap: int | None = None) -> DataFrame:
    """Mean, stddev and count of full price per route and one-based lead band.

    With ``cap`` the lead times above it form one open band (null bounds).
    """
    upper = lead_band_upper("lead_days", size, cap)
    banded = trips.withColumn("band_upper", upper)
    stats = _price_stats(banded, [*ROUTE, "band_upper"])
    lower = (F.col("band_upper") - (size - 1)).cast("int")
    return stats.select(
        *ROUTE, lower.alias("band_lower"), "band_upper",
        F.concat_ws("-", lower.cast("string"), F.col("band_upper").cast("string")).alias("band_label"),
        "mean_price", "stddev_price", "n",
    )


def lead_price_curve(bin_stats: DataFrame, by: str = "scrape_hour") -> DataFrame:
    """Bins rolled up across routes: unweighted mean of route means, summed counts."""
    return (
        bin_stats.groupBy(by, "bin_start")
        .agg(
            F.avg("mean_price").alias("mean_price"),
            F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("n_routes"),
        )
        .orderBy(by, "bin_start")
    )


def slot_legs(trips: DataFrame) -> DataFrame:
    """Filled slots of each trip as legs, airline trimmed."""
    legs = trip_slots(trips, keep=["scrape_date", "full_price"]).withColumn("airline", F.trim("airline"))
    return legs.where(F.col("airline") != F.lit("none"))


def airline_slot_means(trips: DataFrame) -> DataFrame:
    """Mean leg price per slot, airline and scrape date."""
    return slot_legs(trips).groupBy("slot", "airline", "scrape_date").agg(
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.count(F.lit(1)).alias("n"),
    )


def airline_daily_means(slot_means: DataFrame, weighted: bool = False) -> DataFrame:
    """Per airline and date, the mean of its slot means (each slot counts once).

    With ``weighted`` the slot means are weighted by their leg counts.
    """
    mean = (F.sum(F.col("mean_price") * F.col("n")) / F.sum("n")) if weighted else F.avg("mean_price")
    return slot_means.groupBy("airline", "scrape_date").agg(
        mean.alias("mean_price"),
        F.count(F.lit(1)).cast("int").alias("n_slots"),
        F.sum("n").alias("n_legs"),
    )


def airline_trend(daily: DataFrame, n: int = 20) -> DataFrame:
    """Each airline's latest ``n`` daily means in date order, position 1 the oldest."""
    latest = Window.partitionBy("airline").orderBy(F.col("scrape_date").desc())
    kept = daily.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= n)
    size = F.count(F.lit(1)).over(Window.partitionBy("airline"))
    return kept.select(
        "airline", "scrape_date", (size - F.col("_rn") + 1).cast("int").alias("position"), "mean_price"
    ).orderBy("airline", "scrape_date")


def connection_means(trips: DataFrame) -> DataFrame:
    """Mean full trip price per slot and (departure, arrival) place pair, as stored."""
    legs = trip_slots(trips, keep=["full_price"]).where(F.trim("airline") != F.lit("none"))
    return legs.groupBy("slot", "depart_from", "arrive_to").agg(
        F.avg(F.col("full_price").cast("double")).alias("mean_price"),
        F.count(F.lit(1)).alias("n"),
    )


def top_connections(trips: DataFrame, k: int = 10, last_days: int | None = None) -> DataFrame:
    """The ``k`` cheapest first-outbound-leg connections by mean full trip price.

    ``last_days`` keeps only trips scraped within that many days of the latest
    scrape date.  Places are labelled by their leading ASCII letters.
    """
    rows = trips.where(
        (F.col("depart_from1_there") != F.lit("none")) & (F.col("arrive_to1_there") != F.lit("none"))
    )
    if last_days is not None:
        latest = rows.agg(F.max("scrape_date")).first()[0]
        if latest is not None:
            rows = rows.where(F.col("scrape_date") > F.date_sub(F.lit(latest), last_days))
    pairs = rows.groupBy(
        F.col("depart_from1_there").alias("depart_from"), F.col("arrive_to1_there").alias("arrive_to")
    ).agg(F.avg(F.col("full_price").cast("double")).alias("avg_price"))
    order = [F.col("avg_price"), F.col("depart_from").cast("binary"), F.col("arrive_to").cast("binary")]
    top = pairs.orderBy(*order).limit(k)
    city_1 = F.regexp_extract("depart_from", r"^[A-Za-z]+", 0)
    city_2 = F.regexp_extract("arrive_to", r"^[A-Za-z]+", 0)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "depart_from", "arrive_to",
        city_1.alias("city_1"), city_2.alias("city_2"),
        F.concat_ws(" - ", city_1, city_2).alias("label"),
        "avg_price",
    )


def flight_price_stats(stored: DataFrame) -> DataFrame:
    """Mean, sample stddev and count of each flight's non-null leg prices across scrape dates."""
    return (
        stored.where(F.col("price").isNotNull())
        .groupBy(*FLIGHT_STATS_KEY)
        .agg(
            F.avg(F.col("price").cast("double")).alias("mean_price"),
            F.stddev_samp(F.col("price").cast("double")).alias("stddev_price"),
            F.count("price").alias("n_prices"),
        )
    )


def flight_price_changes(stored: DataFrame) -> DataFrame:
    """Price of each flight per snapshot against its latest earlier snapshot.

    Prices are first reduced to one least price per flight and snapshot; the
    window then spans one flight's snapshots, which the scrape schedule bounds.
    Both steps find a flight's legs in one task. The number of shares is given,
    so that Spark doesn't merge them by their compressed size.
    """
    per_snap = (
        stored.where(F.col("price").isNotNull())
        .repartition(LEG_SHARES, *FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY, *SNAPSHOT)
        .agg(F.min("price").alias("price"))
    )
    w = Window.partitionBy(*FLIGHT_KEY).orderBy(*SNAPSHOT)
    return (
        per_snap.withColumn("prev_price", F.lag("price").over(w))
        .where(F.col("prev_price").isNotNull())
        .withColumn("change", (F.col("price") - F.col("prev_price")).cast("decimal(13,2)"))
    )


def approx_route_price_quantiles(stored: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Per route: exact offer count and approximate quartiles of offer totals.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot route is
    summarised map-side; rank error is at most n / accuracy.
    """
    totals = offer_totals(stored).where(F.col("total_price").isNotNull())
    q = F.percentile_approx("total_price", [0.25, 0.5, 0.75], accuracy)
    return totals.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n_offers"), q.alias("_q")).select(
        *ROUTE, "n_offers",
        F.col("_q")[0].cast("decimal(22,2)").alias("p25"),
        F.col("_q")[1].cast("decimal(22,2)").alias("p50"),
        F.col("_q")[2].cast("decimal(22,2)").alias("p75"),
    )


def approx_distinct_flights_per_airline(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (date, time, from, to) flights per airline and scrape date (HyperLogLog++)."""
    flight = F.struct("flight_date", "depart_time", "depart_from", "arrive_to")
    return (
        legs.withColumn("airline", F.trim("airline"))
        .groupBy("airline", "scrape_date")
        .agg(F.approx_count_distinct(flight, rsd).alias("n_flights"))
    )
