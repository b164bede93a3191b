"""Operators over scraped legs: stored legs, offer totals and leg-level reports.

Every aggregation here is a plain ``groupBy`` so that Spark combines rows on
the map side before shuffling; a hot route or a broken id that collects many
rows is reduced per task before it reaches one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import daypart, hour_of, pad_time, parse_flight_date, weekday_sunday0
from farelake.schemas import (
    BACK, JOURNEY_KEY, LEG_COLUMNS, LEG_LOCATION, OFFER_KEY, ROUTE, SNAPSHOT, THERE,
)


#: Shares that legs are dealt to. Up to so many, Spark writes shuffled rows straight to files;
#: for more, tasks first hold and sort them.
LEG_SHARES = 200


def normalize_legs(legs: DataFrame, trim_airline: bool = False) -> DataFrame:
    """Pad ``H:mm`` scrape times to ``HH:mm`` and optionally trim airline names."""
    out = legs.withColumn("scrape_time", pad_time("scrape_time"))
    if trim_airline:
        out = out.withColumn("airline", F.trim("airline"))
    return out


def spread_by_content(legs: DataFrame) -> DataFrame:
    """Legs dealt to tasks by their content, so that equal ones meet before anything is aggregated.

    Legs are stored far smaller than they are in memory, and few of them are
    copies. Grouping them where they are read would hold all legs of a large
    file split at once; dealt out first, each task holds a small share. The
    number of shares is given, so that Spark doesn't merge them by their
    compressed size, and so that a session with few shuffle partitions doesn't
    gather millions of legs in each task.
    """
    return legs.repartition(LEG_SHARES, *LEG_COLUMNS)


def stored_legs(legs: DataFrame, trim_airline: bool = False, with_location: bool = True,
                pad: bool = True) -> DataFrame:
    """Legs as stored: normalized, each content once at its smallest (src_file, line_no).

    Exact copies (a file chunk loaded twice) and re-scrapes of a snapshot into
    the same file differ only in where they were landed, so the content of a
    leg is every column but ``src_file`` and ``line_no``.  Without
    ``with_location`` the landing place is dropped and the deduplication is a
    plain hash aggregation on the content.  Without ``pad`` scrape times are
    compared as written.
    """
    norm = normalize_legs(legs, trim_airline) if pad else legs
    if not with_location:
        return spread_by_content(norm.select(*LEG_COLUMNS)).distinct()
    norm = spread_by_content(norm.select(*LEG_COLUMNS, *LEG_LOCATION))
    first = F.min(F.struct(*[F.col(c) for c in LEG_LOCATION])).alias("_loc")
    return norm.groupBy(*LEG_COLUMNS).agg(first).select(
        *LEG_COLUMNS, F.col("_loc.src_file").alias("src_file"), F.col("_loc.line_no").alias("line_no")
    )


def sum_or_null(price: str | Column = "price") -> Column:
    """Sum of prices, null as soon as one of them is null."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(F.count(p) == F.count(F.lit(1)), F.sum(p))


def offer_totals(stored: DataFrame) -> DataFrame:
    """Round-trip price of each offer: the sum of its legs, null if any price is null."""
    return stored.groupBy(*OFFER_KEY).agg(
        F.count(F.lit(1)).alias("n_legs"), sum_or_null().alias("total_price")
    )


def route_minima(stored: DataFrame) -> DataFrame:
    """Cheapest non-null offer total per snapshot and route."""
    return (
        offer_totals(stored)
        .where(F.col("total_price").isNotNull())
        .groupBy(*SNAPSHOT, *ROUTE)
        .agg(F.min("total_price").cast("decimal(12,2)").alias("price"))
    )


def hot_flights(minima: DataFrame) -> DataFrame:
    """Routes whose minimum equals the snapshot's least route minimum; ties kept.

    A snapshot window holds one row per route, so its size is bounded by the
    route count, never by the leg count.
    """
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("price"))
    return minima.withColumn("_r", F.rank().over(w)).where("_r = 1").drop("_r")


def cheapest_per_snapshot(stored: DataFrame) -> DataFrame:
    """Lowest non-null round-trip total per snapshot over all routes."""
    return (
        offer_totals(stored)
        .where(F.col("total_price").isNotNull())
        .groupBy(*SNAPSHOT)
        .agg(F.min("total_price").alias("min_price"))
    )


def offer_totals_with_days(stored: DataFrame) -> DataFrame:
    """Offer totals with ``days``: earliest outbound flight date minus scrape date.

    The total is null when a price is null or no outbound leg has a readable date.
    """
    there_date = F.min(F.when(F.col("direction") == THERE, parse_flight_date("flight_date")))
    agg = stored.groupBy(*OFFER_KEY).agg(sum_or_null().alias("_total"), there_date.alias("_there"))
    return agg.select(
        *OFFER_KEY,
        F.datediff("_there", "scrape_date").cast("int").alias("days"),
        F.when(F.col("_there").isNotNull(), F.col("_total")).alias("total_price"),
    )


def cheapest_by_lead_day(stored: DataFrame) -> DataFrame:
    """Cheapest route per snapshot and outbound lead day, ties kept."""
    mins = (
        offer_totals_with_days(stored)
        .where(F.col("total_price").isNotNull())
        .groupBy(*SNAPSHOT, "days", *ROUTE)
        .agg(F.min("total_price").cast("decimal(12,2)").alias("price"))
    )
    w = Window.partitionBy(*SNAPSHOT, "days").orderBy("price")
    return mins.withColumn("_r", F.rank().over(w)).where("_r = 1").drop("_r")


def price_history(minima: DataFrame) -> DataFrame:
    """Per route and scrape date, the mean of that day's snapshot minima."""
    return minima.groupBy(*ROUTE, "scrape_date").agg(
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )


def daily_best_deals(hot: DataFrame, days: int = 7) -> DataFrame:
    """One cheapest row per scrape date for the latest ``days`` dates present.

    Ties go to the earlier scrape time, then route in text order.  The date
    list is a small aggregate; the limit is the feature of this report.
    """
    w = Window.partitionBy("scrape_date").orderBy("price", "scrape_time", *ROUTE)
    best = hot.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    latest = best.select("scrape_date").distinct().orderBy(F.col("scrape_date").desc()).limit(days)
    return best.join(latest, "scrape_date", "left_semi").select(
        "scrape_date", "scrape_time", *ROUTE,
        F.concat_ws(" - ", "country_from", "country_to").alias("label"), "price",
    )


def cheapest_legs(stored: DataFrame) -> DataFrame:
    """Every leg priced at the overall least non-null leg price, ties kept."""
    least = stored.agg(F.min("price").alias("_min"))
    return stored.join(F.broadcast(least), F.col("price") == F.col("_min"), "left_semi")


def cheapest_leg_by_direction(legs: DataFrame) -> DataFrame:
    """Lowest single-leg price per snapshot and direction; copies cannot change a minimum."""
    return (
        normalize_legs(legs)
        .where(F.col("price").isNotNull())
        .groupBy(*SNAPSHOT, "direction")
        .agg(F.min("price").alias("min_price"))
    )


def _first_last(stored: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """First and last leg per group by (src_file, line_no), plus count and price sum."""
    def leg(order):
        return order(F.struct("src_file", "line_no", *fields))

    return stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_legs"),
        sum_or_null().alias("price_sum"),
        leg(F.min).alias("first"),
        leg(F.max).alias("last"),
    )


def journey_summary(stored: DataFrame) -> DataFrame:
    """Per offer and direction: leg count, summed price, first departure and last arrival."""
    g = _first_last(stored, JOURNEY_KEY, ["flight_date", "depart_time", "depart_from", "arrival_time", "arrive_to"])
    return g.select(
        *JOURNEY_KEY, "n_legs", F.col("price_sum").alias("price"),
        F.col("first.flight_date").alias("flight_date"),
        F.col("first.depart_time").alias("depart_time"),
        F.col("first.depart_from").alias("depart_from"),
        F.col("last.arrival_time").alias("arrival_time"),
        F.col("last.arrive_to").alias("arrive_to"),
    )


def trip_summary(stored: DataFrame) -> DataFrame:
    """Narrow row per offer: first leg's flag, last minus first flight date, total price."""
    g = _first_last(stored, OFFER_KEY, ["flight_date", "has_change"])
    return g.select(
        *OFFER_KEY,
        F.col("first.has_change").alias("has_change"),
        F.datediff(parse_flight_date("last.flight_date"), parse_flight_date("first.flight_date"))
        .cast("int").alias("span_days"),
        F.col("price_sum").alias("total_price"),
    )


def legs_per_journey(stored: DataFrame) -> DataFrame:
    """Leg count per offer and direction."""
    return stored.groupBy(*JOURNEY_KEY).agg(F.count(F.lit(1)).alias("n_legs"))


def leg_count_histogram(stored: DataFrame) -> DataFrame:
    """How many journeys have each leg count; counts above two expose reused ids."""
    return (
        legs_per_journey(stored)
        .groupBy("direction", "n_legs")
        .agg(F.count(F.lit(1)).alias("n_journeys"))
    )


def with_leg_count(stored: DataFrame) -> DataFrame:
    """Each stored leg with its journey's leg count and a reliable connection flag.

    The count is aggregated per journey and joined back, instead of a window
    that would gather a whole journey (possibly a broken id) in one task.
    """
    counts = legs_per_journey(stored)
    return stored.join(counts, JOURNEY_KEY, "inner").withColumn("connects", F.col("n_legs") > 1)


def common_journey_keys(legs: DataFrame) -> DataFrame:
    """Offer keys with both an outbound and a return leg: INTERSECT DISTINCT."""
    norm = normalize_legs(legs)
    there = norm.where(F.col("direction") == THERE).select(*OFFER_KEY)
    back = norm.where(F.col("direction") == BACK).select(*OFFER_KEY)
    return there.intersect(back)


def mean_price_by_purchase_time(stored: DataFrame) -> DataFrame:
    """Mean and least round-trip price per route, scrape weekday and scrape time."""
    return (
        offer_totals(stored)
        .where(F.col("total_price").isNotNull())
        .withColumn("weekday", weekday_sunday0("scrape_date"))
        .groupBy(*ROUTE, "weekday", "scrape_time")
        .agg(
            F.count(F.lit(1)).alias("n_offers"),
            F.avg(F.col("total_price").cast("double")).alias("mean_price"),
            F.min("total_price").alias("min_price"),
        )
    )


def lead_time_filter(days: int) -> Column:
    """Outbound legs whose absolute lead time equals ``days``."""
    lead = F.abs(F.datediff(parse_flight_date("flight_date"), F.col("scrape_date")))
    return (F.col("direction") == THERE) & (lead == F.lit(days))


def mean_price_at_lead(stored: DataFrame, days: int = 30) -> DataFrame:
    """Per route, mean round-trip price of offers with an outbound leg ``days`` from the scrape.

    The qualifying offers and the totals come from one aggregation, so the
    same set of offers feeds both the sum and the count.
    """
    qualifies = F.max(lead_time_filter(days).cast("int")) == 1
    per_offer = stored.groupBy(*OFFER_KEY).agg(sum_or_null().alias("total_price"), qualifies.alias("_q"))
    return (
        per_offer.where(F.col("_q") & F.col("total_price").isNotNull())
        .groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("n_offers"),
            F.avg(F.col("total_price").cast("double")).alias("mean_price"),
        )
    )


def total_price_by_group(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Leg count and sum of non-null leg prices per group."""
    return stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_legs"), F.sum("price").alias("total_price")
    )


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """AND of column equalities; values are bound as literals, never spliced into text."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def total_price(df: DataFrame) -> DataFrame:
    """Leg count and sum of non-null prices of a (filtered) leg table."""
    return df.agg(F.count(F.lit(1)).alias("n_legs"), F.sum("price").alias("total_price"))


def query_flights(stored: DataFrame, sql: str, args: dict, view: str = "flights") -> DataFrame:
    """Expose legs as a temporary view and run SQL with bound named parameters."""
    stored.createOrReplaceTempView(view)
    return stored.sparkSession.sql(sql, args=args)


def with_lead_days(legs: DataFrame) -> DataFrame:
    """Calendar lead days (signed) and the flight's epoch day for each leg."""
    day = parse_flight_date("flight_date")
    return legs.withColumn("flight_day", day).select(
        "*",
        F.datediff("flight_day", "scrape_date").cast("int").alias("lead_days"),
        F.unix_date("flight_day").cast("int").alias("epoch_day"),
    )


def with_dayparts(legs: DataFrame) -> DataFrame:
    """Scrape hour and departure and arrival dayparts of each leg."""
    return legs.select(
        "*",
        hour_of("scrape_time").alias("scrape_hour"),
        daypart("depart_time").alias("depart_part"),
        daypart("arrival_time").alias("arrival_part"),
    )


def distinct_values(legs: DataFrame) -> DataFrame:
    """Sorted distinct origins, destinations and trimmed airlines with their counts.

    The value lists are distinct aggregates (one row per country or airline),
    ranked per kind; the kind partitions are bounded by those list sizes.
    """
    kinds = legs.select(
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("kind"), F.col("country_from").alias("value")),
                F.struct(F.lit("destination").alias("kind"), F.col("country_to").alias("value")),
                F.struct(F.lit("airline").alias("kind"), F.trim("airline").alias("value")),
            )
        ).alias("kv")
    ).select("kv.kind", "kv.value").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy(F.col("value").cast("binary"))
    return kinds.select(
        "kind", "value",
        F.row_number().over(w).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("kind")).alias("n_values"),
    )
