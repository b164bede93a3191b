"""Jobs that hold stored price forecasts against the trips offered later, and the fare index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import forecasts as P
from farelake.plans.common import trips_table
from farelake.schemas import TRIP_KEY
from farelake.sources.tables import read_table

_FITTING = """
WITH t AS (
  SELECT *, list_distinct([a FOR a IN [airline1_there, airline1_back, airline2_there, airline2_back] IF a <> 'none']) AS flown
  FROM (SELECT DISTINCT * FROM fare_trips) WHERE stay_days <> 0
),
s AS (SELECT *, flown[1] AS airline FROM t WHERE len(flown) = 1),
p AS (SELECT * FROM fare_forecasts WHERE prediction IS NOT NULL AND NOT isnan(prediction))
"""
ROUTE_PRICE_FORECAST_ERROR_SQL = _FITTING + """
, c AS (
  SELECT s.country_from, s.country_to, p.prediction - s.full_price AS error
  FROM s JOIN p USING (country_from, country_to, airline, scrape_hour, lead_days, stay_days)
  WHERE p.made_on < s.scrape_date
  QUALIFY row_number() OVER (PARTITION BY s.scrape_date, s.scrape_hour, s.country_from, s.country_to, s.offer_id
                             ORDER BY p.made_on DESC, p.run_id DESC) = 1
)
SELECT r.country_from, r.country_to, count(error) AS n_compared, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM (SELECT DISTINCT country_from, country_to FROM fare_forecasts) r LEFT JOIN c USING (country_from, country_to)
GROUP BY ALL
"""
# Every trip is paired with every forecast for its flight: right by definition, and only for small tables.
BUY_OR_WAIT_SQL = _FITTING + """
, c AS (
  SELECT s.scrape_date, s.scrape_hour, s.country_from, s.country_to, s.offer_id, s.lead_days, s.full_price,
         p.lead_days AS best_lead_days, p.prediction AS best_price
  FROM s JOIN p USING (country_from, country_to, airline, stay_days)
  WHERE p.made_on < s.scrape_date AND p.lead_days BETWEEN 0 AND s.lead_days - 1
  QUALIFY row_number() OVER (PARTITION BY s.scrape_date, s.scrape_hour, s.country_from, s.country_to, s.offer_id,
                                          p.scrape_hour, p.lead_days ORDER BY p.made_on DESC, p.run_id DESC) = 1
)
SELECT *, full_price::DOUBLE - best_price AS saving, CASE WHEN full_price::DOUBLE - best_price > 0 THEN 'wait' ELSE 'buy' END AS advice
FROM c
QUALIFY row_number() OVER (PARTITION BY scrape_date, scrape_hour, country_from, country_to, offer_id
                           ORDER BY best_price, best_lead_days DESC) = 1
"""
ADVICE_PAYOFF_SQL = f"""
WITH advised AS (
  SELECT a.*, t.stay_days FROM ({BUY_OR_WAIT_SQL}) a
  JOIN (SELECT DISTINCT * FROM fare_trips) t USING (scrape_date, scrape_hour, country_from, country_to, offer_id)
),
checked AS (
  SELECT a.country_from, a.country_to, a.advice, a.full_price, (
    SELECT min(t.full_price) FROM fare_trips t
    WHERE t.country_from = a.country_from AND t.country_to = a.country_to AND t.stay_days = a.stay_days
      AND t.scrape_date > a.scrape_date AND t.lead_days >= 0
      AND t.scrape_date + t.lead_days = a.scrape_date + a.lead_days) AS later_price
  FROM advised a
)
SELECT country_from, country_to, advice, count(*) AS n_advised, count(later_price) AS n_checked,
       count(*) FILTER (WHERE (later_price < full_price) = (advice = 'wait')) AS n_right,
       avg((full_price - later_price)::DOUBLE) AS mean_gain
FROM checked GROUP BY ALL
"""
FARE_INDEX_SQL = """
WITH t AS (SELECT DISTINCT * FROM fare_trips WHERE stay_days <> 0),
u AS (SELECT *, avg(full_price::DOUBLE) OVER (PARTITION BY country_from, country_to, floor(lead_days / 5)) AS usual FROM t)
SELECT country_from, scrape_date, count(*) AS n_trips, 100 * sum(full_price::DOUBLE) / nullif(sum(usual), 0) AS fare_index
FROM u GROUP BY ALL
"""


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_forecasts")


def route_price_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how far the stored forecasts lay from the prices offered later."""
    return P.forecast_error(trips_table(spark, data_dir), _forecasts(spark, data_dir)).select(
        "country_from", "country_to", "n_compared", "mean_error", "rmse")


def buy_or_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip with forecasts, whether they expect a lower price nearer to departure, and when."""
    return P.buying_advice(trips_table(spark, data_dir), _forecasts(spark, data_dir)).select(
        *TRIP_KEY, "lead_days", "full_price", "best_lead_days", "best_price", "saving", "advice")


def advice_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how often the advice to buy or wait was right and what waiting gained."""
    return P.advice_payoff(trips_table(spark, data_dir), _forecasts(spark, data_dir))


def fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fare level per origin country, freed from the changing mix of routes and lead times."""
    return P.fare_index(trips_table(spark, data_dir))
