"""Jobs over scraped legs: offer totals, cheapest-fare reports and leg statistics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import legs as L
from farelake.operators import stats as S
from farelake.functions import LONG_PLACE, short_place
from farelake.plans.common import legs_table
from farelake.schemas import LEG_COLUMNS, OFFER_KEY, ROUTE, SNAPSHOT

# Stored legs in SQL: scrape time padded to HH:mm, each content once.
STORED_LEGS_CTE = r"""
WITH stored AS (
  SELECT DISTINCT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time,
         country_from, country_to, offer_id, direction, flight_date, airline, has_change,
         price, depart_time, depart_from, arrival_time, arrive_to
  FROM fare_legs
),
offers AS (
  SELECT scrape_date, scrape_time, country_from, country_to, offer_id,
         count(*) AS n_legs,
         CASE WHEN count(price) = count(*) THEN sum(price) END AS total_price
  FROM stored GROUP BY ALL
),
minima AS (
  SELECT scrape_date, scrape_time, country_from, country_to,
         CAST(min(total_price) AS DECIMAL(12,2)) AS price
  FROM offers WHERE total_price IS NOT NULL GROUP BY ALL
)
"""

OFFER_TOTALS_SQL = STORED_LEGS_CTE + """
SELECT scrape_date, scrape_time, country_from, country_to, offer_id, n_legs,
       CAST(total_price AS DECIMAL(22,2)) AS total_price
FROM offers
"""

ROUTE_MINIMA_SQL = STORED_LEGS_CTE + "SELECT * FROM minima"

HOT_FLIGHTS_SQL = STORED_LEGS_CTE + """
SELECT m.* FROM minima m
JOIN (SELECT scrape_date, scrape_time, min(price) AS p FROM minima GROUP BY ALL) b
  ON m.scrape_date = b.scrape_date AND m.scrape_time = b.scrape_time AND m.price = b.p
"""

CHEAPEST_PER_SNAPSHOT_SQL = STORED_LEGS_CTE + """
SELECT scrape_date, scrape_time, CAST(min(total_price) AS DECIMAL(22,2)) AS min_price
FROM offers WHERE total_price IS NOT NULL GROUP BY ALL
"""

CHEAPEST_BY_LEAD_DAY_SQL = STORED_LEGS_CTE + """
, dated AS (
  SELECT scrape_date, scrape_time, country_from, country_to, offer_id,
         CASE WHEN count(price) = count(*) THEN sum(price) END AS total,
         min(CASE WHEN direction = 'There' THEN try_strptime(flight_date, '%d/%m/%y')::DATE END) AS there
  FROM stored GROUP BY ALL
),
per_route AS (
  SELECT scrape_date, scrape_time, CAST(there - scrape_date AS INTEGER) AS days,
         country_from, country_to, CAST(min(total) AS DECIMAL(12,2)) AS price
  FROM dated WHERE total IS NOT NULL AND there IS NOT NULL GROUP BY ALL
)
SELECT scrape_date, scrape_time, days, country_from, country_to, price FROM (
  SELECT *, rank() OVER (PARTITION BY scrape_date, scrape_time, days ORDER BY price) AS r FROM per_route
) WHERE r = 1
"""

PRICE_HISTORY_SQL = STORED_LEGS_CTE + """
SELECT country_from, country_to, scrape_date, avg(CAST(price AS DOUBLE)) AS mean_price,
       count(*) AS n_snapshots
FROM minima GROUP BY ALL
"""

DAILY_BEST_DEALS_SQL = STORED_LEGS_CTE + """
, hot AS (
  SELECT m.* FROM minima m
  JOIN (SELECT scrape_date, scrape_time, min(price) AS p FROM minima GROUP BY ALL) b
    ON m.scrape_date = b.scrape_date AND m.scrape_time = b.scrape_time AND m.price = b.p
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY scrape_date
                               ORDER BY price, scrape_time, country_from, country_to) AS rn
  FROM hot
)
SELECT scrape_date, scrape_time, country_from, country_to,
       country_from || ' - ' || country_to AS label, price
FROM best
WHERE rn = 1 AND scrape_date IN (SELECT DISTINCT scrape_date FROM hot ORDER BY scrape_date DESC LIMIT 7)
"""

CHEAPEST_LEGS_SQL = r"""
WITH s AS (
  SELECT min(src_file || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS loc, price,
         scrape_date, country_from, country_to, offer_id
  FROM (SELECT *, regexp_replace(scrape_time, '^(\d):', '0\1:') AS st FROM fare_legs)
  GROUP BY scrape_date, st, country_from, country_to, offer_id, direction, flight_date, airline,
           has_change, price, depart_time, depart_from, arrival_time, arrive_to
)
SELECT split_part(loc, chr(1), 1) AS src_file, CAST(split_part(loc, chr(1), 2) AS BIGINT) AS line_no,
       scrape_date, country_from, country_to, offer_id, price
FROM s WHERE price = (SELECT min(price) FROM fare_legs)
"""

CHEAPEST_LEG_BY_DIRECTION_SQL = r"""
SELECT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time, direction,
       min(price) AS min_price
FROM fare_legs WHERE price IS NOT NULL GROUP BY ALL
"""

LEGS_PER_JOURNEY_SQL = STORED_LEGS_CTE + """
SELECT scrape_date, scrape_time, country_from, country_to, offer_id, direction, count(*) AS n_legs
FROM stored GROUP BY ALL
"""

LEG_COUNT_HISTOGRAM_SQL = STORED_LEGS_CTE + """
SELECT direction, n_legs, count(*) AS n_journeys FROM (
  SELECT scrape_date, scrape_time, country_from, country_to, offer_id, direction, count(*) AS n_legs
  FROM stored GROUP BY ALL
) GROUP BY ALL
"""

COMMON_JOURNEY_KEYS_SQL = r"""
WITH p AS (SELECT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time,
                  country_from, country_to, offer_id, direction FROM fare_legs)
SELECT scrape_date, scrape_time, country_from, country_to, offer_id FROM p WHERE direction = 'There'
INTERSECT
SELECT scrape_date, scrape_time, country_from, country_to, offer_id FROM p WHERE direction = 'Back'
"""

MEAN_PRICE_BY_PURCHASE_TIME_SQL = STORED_LEGS_CTE + """
SELECT country_from, country_to, CAST(dayofweek(scrape_date) AS INTEGER) AS weekday, scrape_time,
       count(*) AS n_offers, avg(CAST(total_price AS DOUBLE)) AS mean_price,
       CAST(min(total_price) AS DECIMAL(22,2)) AS min_price
FROM offers WHERE total_price IS NOT NULL GROUP BY ALL
"""

MEAN_PRICE_AT_LEAD_SQL = STORED_LEGS_CTE + """
, q AS (
  SELECT scrape_date, scrape_time, country_from, country_to, offer_id,
         CASE WHEN count(price) = count(*) THEN sum(price) END AS total,
         max(CASE WHEN direction = 'There'
                   AND abs(try_strptime(flight_date, '%d/%m/%y')::DATE - scrape_date) = 30
                  THEN 1 ELSE 0 END) AS ok
  FROM stored GROUP BY ALL
)
SELECT country_from, country_to, count(*) AS n_offers, avg(CAST(total AS DOUBLE)) AS mean_price
FROM q WHERE ok = 1 AND total IS NOT NULL GROUP BY ALL
"""

FILTERED_TOTAL_PRICE_SQL = STORED_LEGS_CTE + """
SELECT country_from, country_to, scrape_time, direction, count(*) AS n_legs,
       CAST(sum(price) AS DECIMAL(22,2)) AS total_price
FROM stored GROUP BY ALL
"""

PARAMETERISED_FLIGHT_SQL = STORED_LEGS_CTE + """
SELECT count(*) AS n_legs, CAST(sum(price) AS DECIMAL(22,2)) AS total_price FROM stored
WHERE country_from = 'Poland' AND country_to = 'Spain' AND scrape_time = '11:00' AND direction = 'There'
"""

FLIGHT_PRICE_STATS_SQL = r"""
WITH s AS (
  SELECT DISTINCT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time,
         country_from, country_to, offer_id, direction, flight_date, trim(airline) AS airline,
         has_change, price, depart_time, depart_from, arrival_time, arrive_to
  FROM fare_legs
)
SELECT scrape_time, country_from, country_to, direction, flight_date, airline, has_change,
       depart_time, arrival_time, depart_from, arrive_to,
       avg(CAST(price AS DOUBLE)) AS mean_price, stddev_samp(CAST(price AS DOUBLE)) AS stddev_price,
       count(price) AS n_prices
FROM s WHERE price IS NOT NULL GROUP BY ALL
"""

FLIGHT_PRICE_CHANGES_SQL = r"""
WITH s AS (
  SELECT DISTINCT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time,
         country_from, country_to, offer_id, direction, flight_date, trim(airline) AS airline,
         has_change, price, depart_time, depart_from, arrival_time, arrive_to
  FROM fare_legs
),
f AS (
  SELECT country_from, country_to, direction, flight_date, airline, depart_time, depart_from, arrive_to,
         scrape_date, scrape_time, min(price) AS price
  FROM s WHERE price IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT *, lag(price) OVER (PARTITION BY country_from, country_to, direction, flight_date, airline,
                             depart_time, depart_from, arrive_to ORDER BY scrape_date, scrape_time) AS prev_price
  FROM f
)
SELECT *, CAST(price - prev_price AS DECIMAL(13,2)) AS change FROM l WHERE prev_price IS NOT NULL
"""

DISTINCT_VALUES_SQL = r"""
WITH v AS (
  SELECT DISTINCT 'origin' AS kind, country_from AS value FROM fare_legs
  UNION SELECT DISTINCT 'destination', country_to FROM fare_legs
  UNION SELECT DISTINCT 'airline', trim(airline) FROM fare_legs
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY kind) AS n_values
FROM v WHERE value IS NOT NULL
"""

LEGS_WITH_LEAD_DAYS_SQL = r"""
SELECT src_file, line_no, offer_id, try_strptime(flight_date, '%d/%m/%y')::DATE AS flight_day,
       CAST(try_strptime(flight_date, '%d/%m/%y')::DATE - scrape_date AS INTEGER) AS lead_days,
       CAST(try_strptime(flight_date, '%d/%m/%y')::DATE - DATE '1970-01-01' AS INTEGER) AS epoch_day
FROM fare_legs
"""

LEGS_WITH_DAYPARTS_SQL = r"""
WITH h AS (
  SELECT src_file, line_no,
         TRY_CAST(split_part(scrape_time, ':', 1) AS INTEGER) AS scrape_hour,
         TRY_CAST(split_part(depart_time, ':', 1) AS INTEGER) AS dh,
         TRY_CAST(split_part(arrival_time, ':', 1) AS INTEGER) AS ah
  FROM fare_legs
)
SELECT src_file, line_no, scrape_hour,
       CASE WHEN dh BETWEEN 0 AND 5 THEN 'night' WHEN dh BETWEEN 6 AND 11 THEN 'morning'
            WHEN dh BETWEEN 12 AND 17 THEN 'afternoon' WHEN dh BETWEEN 18 AND 23 THEN 'evening' END AS depart_part,
       CASE WHEN ah BETWEEN 0 AND 5 THEN 'night' WHEN ah BETWEEN 6 AND 11 THEN 'morning'
            WHEN ah BETWEEN 12 AND 17 THEN 'afternoon' WHEN ah BETWEEN 18 AND 23 THEN 'evening' END AS arrival_part
FROM h
"""

DUPLICATE_LEG_ROWS_SQL = r"""
WITH loc AS (
  SELECT scrape_date, scrape_time, country_from, country_to, offer_id, direction, flight_date, airline,
         has_change, price, depart_time, depart_from, arrival_time, arrive_to, src_file, line_no,
         count(*) AS c
  FROM fare_legs GROUP BY ALL
)
SELECT scrape_date, scrape_time, country_from, country_to, offer_id, direction, depart_time,
       sum(c) AS n_rows, count(*) AS n_locations,
       min(src_file || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS loc
FROM loc
GROUP BY scrape_date, scrape_time, country_from, country_to, offer_id, direction, flight_date, airline,
         has_change, price, depart_time, depart_from, arrival_time, arrive_to
HAVING sum(c) >= 2
"""


def _stored(spark: SparkSession, data_dir: str, trim_airline: bool = False,
            with_location: bool = False) -> DataFrame:
    return L.stored_legs(legs_table(spark, data_dir), trim_airline, with_location)


def offer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip price of every offer under its full key."""
    return L.offer_totals(_stored(spark, data_dir)).select(
        *OFFER_KEY, "n_legs", F.col("total_price").cast("decimal(22,2)")
    )


def route_minima_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest round trip per snapshot and route: the table behind the dashboard."""
    return L.route_minima(_stored(spark, data_dir))


def hot_flights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each snapshot, the route or routes with the cheapest round trip."""
    return L.hot_flights(L.route_minima(_stored(spark, data_dir)))


def cheapest_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest round-trip total per snapshot over all routes."""
    return L.cheapest_per_snapshot(_stored(spark, data_dir))


def cheapest_by_lead_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest route per snapshot and outbound lead day, ties kept."""
    return L.cheapest_by_lead_day(_stored(spark, data_dir)).select(
        *SNAPSHOT, "days", *ROUTE, "price"
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and scrape date, the mean of that day's snapshot minima."""
    return L.price_history(L.route_minima(_stored(spark, data_dir)))


def daily_best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cheapest route per scrape date for the latest seven dates."""
    return L.daily_best_deals(L.hot_flights(L.route_minima(_stored(spark, data_dir))))


def cheapest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored leg priced at the overall least leg price."""
    first = ["src_file", "line_no", "scrape_date", "country_from", "country_to", "offer_id", "price"]
    rest = [c for c in LEG_COLUMNS if c not in first]
    stored = L.stored_legs(legs_table(spark, data_dir), with_location=True, pad=False)
    return L.cheapest_legs(stored).select(*first, *rest)


def cheapest_leg_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest single-leg price per snapshot and direction."""
    return L.cheapest_leg_by_direction(legs_table(spark, data_dir))


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer and direction: legs, summed price, first departure and last arrival."""
    return L.journey_summary(_stored(spark, data_dir, trim_airline=True, with_location=True))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow row per offer: first leg's flag, flight-date span and total price."""
    return L.trip_summary(_stored(spark, data_dir, with_location=True))


def legs_per_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg count per offer and direction."""
    return L.legs_per_journey(_stored(spark, data_dir))


def leg_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many journeys have each leg count."""
    return L.leg_count_histogram(_stored(spark, data_dir))


def legs_with_leg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored leg with its journey's leg count and connection flag."""
    return L.with_leg_count(_stored(spark, data_dir, with_location=True)).select(
        "src_file", "line_no", "offer_id", "direction", "has_change", "n_legs", "connects"
    )


def common_journey_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer keys seen with both an outbound and a return leg."""
    return L.common_journey_keys(legs_table(spark, data_dir))


def mean_price_by_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and least round-trip price per route, scrape weekday and scrape time."""
    return L.mean_price_by_purchase_time(_stored(spark, data_dir))


def mean_price_at_lead(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per route, mean round-trip price of offers flying out ``days`` after the scrape."""
    return L.mean_price_at_lead(_stored(spark, data_dir), days)


def filtered_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg count and price sum per route, scrape time and direction."""
    return L.total_price_by_group(
        _stored(spark, data_dir), ["country_from", "country_to", "scrape_time", "direction"]
    )


# Total price of the legs of one route, scrape time and direction, with bound parameters.
FLIGHT_TOTAL_QUERY = """
SELECT count(*) AS n_legs, sum(price) AS total_price
FROM flights
WHERE country_from = :country_from AND country_to = :country_to
  AND scrape_time = :scrape_time AND direction = :direction
"""


def parameterised_flight_sql(
    spark: SparkSession, data_dir: str, country_from: str = "Poland", country_to: str = "Spain",
    scrape_time: str = "11:00", direction: str = "There",
) -> DataFrame:
    """Stored legs as the ``flights`` view, queried with bound parameters."""
    args = {"country_from": country_from, "country_to": country_to,
            "scrape_time": scrape_time, "direction": direction}
    return L.query_flights(_stored(spark, data_dir), FLIGHT_TOTAL_QUERY, args).select(
        "n_legs", F.col("total_price").cast("decimal(22,2)")
    )


def flight_price_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and count of each flight's leg price across scrape dates."""
    return S.flight_price_stats(_stored(spark, data_dir, trim_airline=True))


def flight_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's price per snapshot against its previous snapshot."""
    return S.flight_price_changes(_stored(spark, data_dir, trim_airline=True)).select(
        *S.FLIGHT_KEY, *SNAPSHOT, "price", "prev_price", "change"
    )


def approx_route_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of round-trip totals per route."""
    return S.approx_route_price_quantiles(_stored(spark, data_dir))


def approx_distinct_flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct flights per airline and scrape date."""
    return S.approx_distinct_flights_per_airline(legs_table(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct origins, destinations and airlines, with their counts."""
    return L.distinct_values(legs_table(spark, data_dir))


def legs_with_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar lead days and epoch day of every leg row."""
    return L.with_lead_days(legs_table(spark, data_dir)).select(
        "src_file", "line_no", "offer_id", "flight_day", "lead_days", "epoch_day"
    )


def legs_with_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape hour and departure and arrival dayparts of every leg row."""
    return L.with_dayparts(legs_table(spark, data_dir)).select(
        "src_file", "line_no", "scrape_hour", "depart_part", "arrival_part"
    )


ROUTE_PRICE_VOLATILITY_SQL = STORED_LEGS_CTE + """
SELECT country_from, country_to, count(*) AS n_snapshots,
       CAST(min(price) AS DECIMAL(12,2)) AS min_price, CAST(max(price) AS DECIMAL(12,2)) AS max_price,
       avg(CAST(price AS DOUBLE)) AS mean_price, stddev_samp(CAST(price AS DOUBLE)) AS stddev_price,
       CAST(max(price) - min(price) AS DOUBLE) / avg(CAST(price AS DOUBLE)) AS relative_spread
FROM minima GROUP BY ALL
"""


def route_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how much the cheapest round trip moves between snapshots.

    Built on the route minima; a wide spread relative to the mean marks
    routes where the moment of purchase matters most.
    """
    minima = L.route_minima(_stored(spark, data_dir))
    p = F.col("price").cast("double")
    return minima.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(p).alias("mean_price"),
        F.stddev_samp(p).alias("stddev_price"),
        ((F.max("price") - F.min("price")).cast("double") / F.avg(p)).alias("relative_spread"),
    )


FARE_DROP_ALERTS_SQL = FLIGHT_PRICE_CHANGES_SQL.replace(
    "SELECT *, CAST(price - prev_price AS DECIMAL(13,2)) AS change FROM l WHERE prev_price IS NOT NULL",
    "SELECT *, CAST(price - prev_price AS DECIMAL(13,2)) AS change, "
    "CAST(prev_price - price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS drop_share "
    "FROM l WHERE prev_price IS NOT NULL AND prev_price > 0 AND (prev_price - price) >= 0.1 * prev_price",
)


def fare_drop_alerts(spark: SparkSession, data_dir: str, min_drop: float = 0.1) -> DataFrame:
    """Flight snapshots whose price fell by at least ``min_drop`` of the previous snapshot's price.

    A feed for price-drop notices, built on the per-flight snapshot changes.
    """
    changes = flight_price_changes(spark, data_dir)
    prev = F.col("prev_price")
    return changes.where((prev > 0) & ((prev - F.col("price")) >= F.lit(Decimal(str(min_drop))) * prev)).withColumn(
        "drop_share", (prev - F.col("price")).cast("double") / prev.cast("double"))


PLACE_NAME_FORMS_SQL = r"""
WITH l AS (
  SELECT DISTINCT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time, country_from, country_to,
         offer_id, direction, flight_date, airline, has_change, price, depart_time, depart_from, arrival_time, arrive_to
  FROM fare_legs
),
p AS (SELECT depart_from AS place FROM l UNION ALL SELECT arrive_to FROM l)
SELECT place, regexp_replace(place, '^(\S+)\x{00A0}([A-Z]{3})(\S+) \(.*\) ([A-Z]{3}) \S+$', '\1 \2') AS short_form,
       count(*) AS n_legs
FROM p
WHERE regexp_full_match(place, '^(\S+)\x{00A0}([A-Z]{3})(\S+) \(.*\) ([A-Z]{3}) \S+$')
  AND regexp_extract(place, '^(\S+)\x{00A0}([A-Z]{3})(\S+) \(.*\) ([A-Z]{3}) \S+$', 1)
      = regexp_extract(place, '^(\S+)\x{00A0}([A-Z]{3})(\S+) \(.*\) ([A-Z]{3}) \S+$', 3)
  AND regexp_extract(place, '^(\S+)\x{00A0}([A-Z]{3})(\S+) \(.*\) ([A-Z]{3}) \S+$', 2)
      = regexp_extract(place, '^(\S+)\x{00A0}([A-Z]{3})(\S+) \(.*\) ([A-Z]{3}) \S+$', 4)
GROUP BY ALL
"""


def place_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long scraped place forms with their short ``City CODE`` form and how many legs use them.

    A lookup for matching places across legs: the long form carries a
    no-break space, the city twice, a long name and a flight number.
    """
    legs = L.stored_legs(legs_table(spark, data_dir), with_location=False)
    places = legs.select(F.explode(F.array("depart_from", "arrive_to")).alias("place"))
    return (places.where(F.col("place").rlike(LONG_PLACE))
            .groupBy("place").agg(F.count(F.lit(1)).alias("n_legs"))
            .select("place", short_place("place").alias("short_form"), "n_legs"))
