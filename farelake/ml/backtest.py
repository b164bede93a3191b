"""Price models replayed day by day, each knowing only the trips scraped before.

A day's trips are priced at the mean of their route so far, plus what a forest
over all routes has learned about deviations from that mean. The forest is only
fitted again once there are a quarter more trips to learn from, so the rows of
all fits together stay within a small multiple of the trips.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.ml.features import CODED_AIRLINES, NUMERIC_FEATURES
from farelake.ml.forests import rmse
from farelake.ml.grouped_forests import ForestSettings, fit_forests, predict
from farelake.schemas import ROUTE
from farelake.sources.store import staged

#: Airlines are unordered categories as long as there are no more than this.
SETTINGS = ForestSettings(trees=20, depth=5, categories=60)
GROWTH = 1.25
_FEATURES = [*[f"code_{c}" for c in CODED_AIRLINES], "code_route", *NUMERIC_FEATURES]


def fit_dates(trips_by_date: list[tuple[datetime.date, int]], growth: float = GROWTH) -> list[datetime.date]:
    """The dates on which to fit: the first with earlier trips, then whenever these have grown enough."""
    dates, seen, learned = [], 0, 0
    for date, n in sorted(trips_by_date):
        if seen and seen >= growth * learned:
            dates.append(date)
            learned = seen
        seen += n
    return dates


def backtest(trips: DataFrame, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Per scrape date: earlier trips, predicted trips, and the errors of the model and of the route's mean so far.

    Trips whose route is new on their date are not predicted.
    """
    def code(*values: str) -> Column:
        return F.pmod(F.xxhash64(*values), F.lit(2**52))  # a number for each text, exact as a double

    rows = staged(trips.select(
        "scrape_date", *ROUTE, *NUMERIC_FEATURES, code(*ROUTE).alias("code_route"), *[code(c).alias(f"code_{c}") for c in CODED_AIRLINES],
        F.round(F.col("full_price") * 100).cast("long").alias("cents")).dropna(), "backtest-trips")
    by_date = rows.groupBy("scrape_date").count()
    starts = fit_dates([tuple(r) for r in by_date.collect()])
    if not starts:
        return trips.sparkSession.createDataFrame(
            [], "scrape_date date, n_train bigint, n_test bigint, model_rmse double, baseline_rmse double")
    fits = F.array(*[F.lit(d) for d in starts])

    daily = rows.groupBy(*ROUTE, "scrape_date").agg(F.sum("cents").alias("total"), F.count("*").alias("n"))
    before = Window.partitionBy(*ROUTE).orderBy("scrape_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = daily.withColumn("mean", F.sum("total").over(before) / F.sum("n").over(before)).dropna(subset=["mean"])

    known = daily.withColumn("fit", F.explode(F.filter(fits, lambda d: d > F.col("scrape_date"))))
    means = known.groupBy(*ROUTE, "fit").agg((F.sum("total") / F.sum("n")).alias("mean"))
    learned = rows.withColumn("fit", F.explode(F.filter(fits, lambda d: d > F.col("scrape_date")))).join(means, [*ROUTE, "fit"])
    model = fit_forests(learned.withColumn("deviation", F.round(F.col("cents") - F.col("mean")).cast("long")),
                        ["fit"], _FEATURES, "deviation", settings)

    tested = rows.join(so_far.select(*ROUTE, "scrape_date", "mean"), [*ROUTE, "scrape_date"]).withColumn(
        "fit", F.array_max(F.filter(fits, lambda d: d <= F.col("scrape_date"))))
    scored = predict(tested, model, ["fit"], _FEATURES, ["scrape_date", "cents", "mean"], settings, "deviation")
    errors = scored.groupBy("scrape_date").agg(
        F.count("*").alias("n_test"), (rmse(F.col("mean") + F.col("deviation"), F.col("cents")) / 100).alias("model_rmse"),
        (rmse("mean", F.col("cents")) / 100).alias("baseline_rmse"))
    earlier = Window.orderBy("scrape_date").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    return by_date.withColumn("n_train", F.sum("count").over(earlier)).join(errors, "scrape_date").select(
        "scrape_date", "n_train", "n_test", "model_rmse", "baseline_rmse")
