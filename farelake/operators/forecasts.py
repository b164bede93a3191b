"""Stored price forecasts beside the trips that were offered later.

A forecast fits a trip whose legs are all flown by the forecast's airline. What
was known when a trip was scraped is found by an as-of join: the forecasts of a
scenario are gathered into one list of versions, which meets the trips in an
equality join, and each trip takes the last version made before its date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.schemas import ROUTE, SLOTS, slot_col

SCENARIO = [*ROUTE, "airline", "scrape_hour", "lead_days", "stay_days"]
#: What stays the same while the flight of a trip draws nearer.
FLIGHT = [*ROUTE, "airline", "stay_days"]


def one_airline_trips(trips: DataFrame) -> DataFrame:
    """Two-way trips flown by a single airline, with that ``airline``; exact repeated rows once."""
    flown = F.array_distinct(F.filter(F.array(*[F.col(slot_col("airline", s)) for s in SLOTS]), lambda a: a != "none"))
    return trips.distinct().where("stay_days != 0").withColumn("airline", F.when(F.size(flown) == 1, flown[0])).dropna(
        subset=["airline"])


def usable_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per scenario and day: of several runs that day the one with the highest id; no missing predictions."""
    sound = forecasts.where("prediction is not null and not isnan(prediction)")
    return sound.groupBy(*SCENARIO, "made_on").agg(F.max_by("prediction", "run_id").alias("prediction"))


def _last_before(versions: str, date: str) -> Column:
    """The last of a list of versions, each led by its date, that was made before a date."""
    return F.array_max(F.filter(versions, lambda v: v["made_on"] < F.col(date)))


def latest_forecasts(trips: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each trip that some forecast fits, with the ``prediction`` last made before it was scraped."""
    versions = usable_forecasts(forecasts).groupBy(*SCENARIO).agg(
        F.collect_list(F.struct("made_on", "prediction")).alias("versions"))
    return (one_airline_trips(trips).join(versions, SCENARIO)
            .withColumn("prediction", _last_before("versions", "scrape_date")["prediction"])
            .drop("versions").dropna(subset=["prediction"]))


def forecast_error(trips: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per route with forecasts: trips compared, mean error and root mean squared error of the predictions."""
    error = F.col("prediction") - F.col("full_price").cast("double")
    errors = latest_forecasts(trips, forecasts).groupBy(*ROUTE).agg(
        F.count("*").alias("n_compared"), F.avg(error).alias("mean_error"), F.sqrt(F.avg(error * error)).alias("rmse"))
    return forecasts.select(*ROUTE).distinct().join(errors, ROUTE, "left").fillna(0, ["n_compared"])


def price_outlook(forecasts: DataFrame) -> DataFrame:
    """Per flight, what its forecasts promised as of each day on which new ones were made.

    ``outlooks`` lists the days (made_on) with ``steps``: the lead days, rising,
    at which the lowest price of all smaller lead days and this one is reached,
    with that price. A forecast counts from its day until a newer one for the
    same scenario takes its place.
    """
    versions = usable_forecasts(forecasts.where("lead_days >= 0"))
    scenario = Window.partitionBy(*SCENARIO).orderBy("made_on")
    days = versions.groupBy(*FLIGHT).agg(F.collect_set("made_on").alias("days"))
    valid = versions.withColumn("replaced_on", F.lead("made_on").over(scenario)).join(days, FLIGHT).select(
        *FLIGHT, "lead_days", "prediction", F.explode(F.filter("days", lambda d: (d >= F.col("made_on")) & (
            F.col("replaced_on").isNull() | (d < F.col("replaced_on"))))).alias("made_on"))
    curve = valid.groupBy(*FLIGHT, "made_on", "lead_days").agg(F.min("prediction").alias("price"))
    nearer = Window.partitionBy(*FLIGHT, "made_on").orderBy("lead_days").rowsBetween(Window.unboundedPreceding, 0)
    steps = curve.withColumn("lowest", F.min("price").over(nearer)).where("price = lowest")
    outlooks = steps.groupBy(*FLIGHT, "made_on").agg(F.sort_array(F.collect_list(F.struct("lead_days", "price"))).alias("steps"))
    return outlooks.groupBy(*FLIGHT).agg(F.collect_list(F.struct("made_on", "steps")).alias("outlooks"))


def buying_advice(trips: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Trips with the lowest price forecast for a later purchase: best_price, best_lead_days, saving and advice.

    Only forecasts made before the trip was scraped count. Trips without any are left out.
    """
    steps = F.filter(_last_before("outlooks", "scrape_date")["steps"], lambda s: s["lead_days"] < F.col("lead_days"))
    saving = F.col("full_price").cast("double") - F.col("best.price")
    return (
        one_airline_trips(trips).join(price_outlook(forecasts), FLIGHT)
        .withColumn("best", F.try_element_at(steps, F.lit(-1))).where("best is not null")
        .withColumns({"best_lead_days": F.col("best.lead_days"), "best_price": F.col("best.price"), "saving": saving,
                      "advice": F.when(saving > 0, "wait").otherwise("buy")})
        .drop("outlooks", "best")
    )


def advice_payoff(trips: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per route and advice: advised trips, those offered again later, how often the advice was right, and the mean gain.

    The later price of a trip is the lowest for the same route, outbound date and
    stay on any later scrape date, whoever flies.
    """
    leaves = F.date_add("scrape_date", F.col("lead_days")).alias("leaves")
    flight = [*ROUTE, "leaves", "stay_days"]
    daily = trips.where("lead_days >= 0").groupBy(*ROUTE, leaves, "stay_days", "scrape_date").agg(
        F.min("full_price").alias("lowest"))
    later = Window.partitionBy(*flight).orderBy("scrape_date").rowsBetween(1, Window.unboundedFollowing)
    # every scrape date of a flight with the lowest price of the dates after it; the list is one entry a day at most
    following = daily.withColumn("later_price", F.min("lowest").over(later)).select(*flight, "scrape_date", "later_price")
    checked = buying_advice(trips, forecasts).withColumn("leaves", leaves).join(following, [*flight, "scrape_date"], "left")
    gain = (F.col("full_price") - F.col("later_price")).cast("double")
    return checked.groupBy(*ROUTE, "advice").agg(
        F.count("*").alias("n_advised"), F.count("later_price").alias("n_checked"),
        F.count_if((gain > 0) == (F.col("advice") == "wait")).alias("n_right"), F.avg(gain).alias("mean_gain"))


def fare_index(trips: DataFrame) -> DataFrame:
    """Per origin country and scrape date, paid prices in per cent of usual ones.

    A trip's usual price is the mean over all dates for its route and 5-day lead
    bin, so a changed mix of routes or lead times doesn't move the index.
    """
    lead_bin = F.floor(F.col("lead_days") / 5)
    cells = trips.distinct().where("stay_days != 0").groupBy(*ROUTE, lead_bin.alias("bin"), "scrape_date").agg(
        F.count("*").alias("n"), F.sum("full_price").alias("total"))
    usual = cells.groupBy(*ROUTE, "bin").agg((F.sum("total").cast("double") / F.sum("n")).alias("usual"))
    expected = F.sum(F.col("usual") * F.col("n"))
    return cells.join(usual, [*ROUTE, "bin"]).groupBy("country_from", "scrape_date").agg(
        F.sum("n").alias("n_trips"),
        F.when(expected != 0, 100 * F.sum("total").cast("double") / expected).alias("fare_index"))
