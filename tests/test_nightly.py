"""The reject ledger against everything that the loading jobs accept, and forecasts on made-up trips."""

from __future__ import annotations

import datetime
from decimal import Decimal

from farelake.operators import forecasts as P
from farelake.plans import nightly_jobs
from farelake.schemas import TRIP_COLUMNS, TRIP_TYPES
from tests.compare import check

FORECASTS = ("run_id bigint, made_on date, country_from string, country_to string, airline string, scrape_hour int, "
             "lead_days int, stay_days int, prediction double")


def test_the_ledger_holds_all_that_is_refused(spark, odd_dir):
    ledger = nightly_jobs.reject_ledger(spark, odd_dir)
    check(ledger.select("source", "record"), odd_dir, nightly_jobs.REJECT_LEDGER_SQL)
    assert ledger.where("coalesce(reason, '') = ''").count() == 0


def _trip(spark, *rows):
    """Made-up trips from date, lead days, price and airlines of the outbound and return leg."""
    full = []
    for i, (day, lead, price, there, back) in enumerate(rows):
        row = dict.fromkeys(TRIP_COLUMNS) | {
            "scrape_date": datetime.date(2019, 5, day), "scrape_hour": 2, "country_from": "Poland", "country_to": "Spain",
            "offer_id": i, "lead_days": lead, "stay_days": 7, "airline1_there": there, "airline1_back": back,
            "airline2_there": "none", "airline2_back": "none", "full_price": Decimal(price)}
        full.append(tuple(row[c] for c in TRIP_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in TRIP_TYPES))


def _forecast(run, day, lead, price, hour=2):
    return (run, datetime.date(2019, 5, day), "Poland", "Spain", "Corvo Air", hour, lead, 7, price)


def test_only_the_last_forecast_before_a_trip_counts(spark):
    forecasts = spark.createDataFrame([
        _forecast(1, 10, 30, 50.0), _forecast(2, 12, 30, 60.0), _forecast(3, 12, 30, 70.0), _forecast(4, 14, 30, 99.0),
        _forecast(9, 13, 30, float("nan"))], FORECASTS)
    trips = _trip(spark, (14, 30, 65, "Corvo Air", "Corvo Air"), (14, 30, 65, "Corvo Air", "Skyvale"),
                  (10, 30, 65, "Corvo Air", "Corvo Air"), (14, 31, 65, "Corvo Air", "Corvo Air"))
    row = P.forecast_error(trips, forecasts).collect()
    assert [tuple(r)[2:] for r in row] == [(1, 5.0, 5.0)]


def test_advice_names_the_last_day_of_the_lowest_price(spark):
    forecasts = spark.createDataFrame([
        _forecast(1, 10, 5, 40.0), _forecast(1, 10, 9, 40.0, hour=20), _forecast(1, 10, 3, 80.0), _forecast(1, 10, 20, 10.0),
        _forecast(2, 15, 5, 90.0), _forecast(2, 15, -1, 1.0)], FORECASTS)
    trips = _trip(spark, (12, 20, 65, "Corvo Air", "Corvo Air"), (12, 9, 65, "Corvo Air", "Corvo Air"),
                  (16, 9, 65, "Corvo Air", "Corvo Air"), (16, 3, 65, "Corvo Air", "Corvo Air"))
    advice = {r.offer_id: (r.best_lead_days, r.best_price, r.advice) for r in P.buying_advice(trips, forecasts).collect()}
    assert advice == {0: (9, 40.0, "wait"), 1: (5, 40.0, "wait"), 2: (3, 80.0, "buy")}


def test_trips_are_never_paired_with_all_forecasts(spark):
    trips, forecasts = _trip(spark, (12, 20, 65, "Corvo Air", "Corvo Air")), spark.createDataFrame([_forecast(1, 10, 5, 40.0)], FORECASTS)
    plan = P.buying_advice(trips, forecasts)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
