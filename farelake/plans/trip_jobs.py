"""Jobs that fold legs into trips and report over the stored trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import lead_bin_label, lead_bin_start, short_place
from farelake.ml.forests import random_set
from farelake.operators import quality as Q
from farelake.operators import stats as S
from farelake.operators import trips as T
from farelake.operators.legs import journey_summary, stored_legs
from farelake.operators.transfers import self_transfers
from farelake.plans.common import distinct_trips, legs_table, trips_table
from farelake.schemas import SLOT_FIELDS, SLOTS, TRIP_COLUMNS, TRIP_KEY, slot_col


def _daypart_sql(col: str) -> str:
    h = f"TRY_CAST(split_part({col}, ':', 1) AS INTEGER)"
    return (f"CASE WHEN {h} BETWEEN 0 AND 5 THEN 'night' WHEN {h} BETWEEN 6 AND 11 THEN 'morning' "
            f"WHEN {h} BETWEEN 12 AND 17 THEN 'afternoon' WHEN {h} BETWEEN 18 AND 23 THEN 'evening' END")


_CONTENT = ("scrape_date, scrape_time, country_from, country_to, offer_id, direction, flight_date, "
            "airline, has_change, price, depart_time, depart_from, arrival_time, arrive_to")
_JKEY = "scrape_date, scrape_time, country_from, country_to, offer_id, direction"
_OKEY = "scrape_date, scrape_time, country_from, country_to, offer_id"

# Stored legs with their first landing place; airline trimmed and scrape time padded when asked.
def _stored_sql(trim_airline: bool, pad: bool = True) -> str:
    airline = "trim(airline)" if trim_airline else "airline"
    scrape_time = r"regexp_replace(scrape_time, '^(\d):', '0\1:')" if pad else "scrape_time"
    return rf"""
p AS (
  SELECT scrape_date, {scrape_time} AS scrape_time, country_from,
         country_to, offer_id, direction, flight_date, {airline} AS airline, has_change, price,
         depart_time, depart_from, arrival_time, arrive_to, src_file, line_no
  FROM fare_legs
),
s AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY src_file, line_no) AS rk FROM p
  ) WHERE rk = 1
)"""


# Journeys (one row per offer and direction) with first and last leg, in SQL.
_JOURNEYS_SQL = f"""
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_JKEY} ORDER BY src_file, line_no) AS a,
    row_number() OVER (PARTITION BY {_JKEY} ORDER BY src_file DESC, line_no DESC) AS z,
    count(*) OVER (PARTITION BY {_JKEY}) AS n,
    sum(CASE WHEN try_strptime(flight_date, '%d/%m/%y') IS NULL THEN 1 ELSE 0 END)
      OVER (PARTITION BY {_JKEY}) AS nbad,
    sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY {_JKEY}) AS nnull
  FROM s
),
j AS (
  SELECT f.scrape_date, f.scrape_time, f.country_from, f.country_to, f.offer_id, f.direction,
    f.n, f.nbad, f.nnull, f.flight_date,
    CAST(try_strptime(f.flight_date, '%d/%m/%y')::DATE - f.scrape_date AS INTEGER) AS lead_days,
    f.airline AS airline1, f.price AS price1, {_daypart_sql('f.depart_time')} AS depart_part1,
    {_daypart_sql('f.arrival_time')} AS arrival_part1, f.depart_from AS depart_from1, f.arrive_to AS arrive_to1,
    l.depart_from IS DISTINCT FROM f.depart_from AS two,
    CASE WHEN two THEN l.airline END AS airline2, CASE WHEN two THEN l.price END AS price2,
    CASE WHEN two THEN {_daypart_sql('l.depart_time')} END AS depart_part2,
    CASE WHEN two THEN {_daypart_sql('l.arrival_time')} END AS arrival_part2,
    CASE WHEN two THEN l.depart_from END AS depart_from2, CASE WHEN two THEN l.arrive_to END AS arrive_to2
  FROM (SELECT * FROM o WHERE a = 1) f
  JOIN (SELECT * FROM o WHERE z = 1) l
    USING (scrape_date, scrape_time, country_from, country_to, offer_id, direction)
)"""

FOLD_JOURNEYS_SQL = "WITH " + _stored_sql(True) + "," + _JOURNEYS_SQL + """
SELECT scrape_date, scrape_time, country_from, country_to, offer_id, direction, lead_days, flight_date,
       airline1, price1, depart_part1, arrival_part1, depart_from1, arrive_to1,
       airline2, price2, depart_part2, arrival_part2, depart_from2, arrive_to2
FROM j WHERE n <= 2
"""

_SLOT_SIDE = {"1_there": ("t", 1), "1_back": ("b", 1), "2_there": ("t", 2), "2_back": ("b", 2)}

BUILD_TRIP_TABLE_SQL = "WITH " + _stored_sql(True) + "," + _JOURNEYS_SQL + """,
g AS (
  SELECT t.*, b.flight_date AS b_date, b.n AS b_n, b.nbad AS b_nbad, b.nnull AS b_nnull,
    b.airline1 AS b_airline1, b.price1 AS b_price1, b.depart_part1 AS b_depart_part1,
    b.arrival_part1 AS b_arrival_part1, b.depart_from1 AS b_depart_from1, b.arrive_to1 AS b_arrive_to1,
    b.airline2 AS b_airline2, b.price2 AS b_price2, b.depart_part2 AS b_depart_part2,
    b.arrival_part2 AS b_arrival_part2, b.depart_from2 AS b_depart_from2, b.arrive_to2 AS b_arrive_to2
  FROM (SELECT * FROM j WHERE direction = 'There') t
  JOIN (SELECT * FROM j WHERE direction = 'Back') b USING (scrape_date, scrape_time, country_from, country_to, offer_id)
  WHERE t.n <= 2 AND b.n <= 2 AND t.nbad = 0 AND b.nbad = 0 AND t.nnull = 0 AND b.nnull = 0
)
SELECT scrape_date, CAST(split_part(scrape_time, ':', 1) AS INTEGER) AS scrape_hour,
  country_from, country_to, offer_id,
  CAST(try_strptime(flight_date, '%d/%m/%y')::DATE - scrape_date AS INTEGER) AS lead_days,
  CAST(try_strptime(b_date, '%d/%m/%y')::DATE - try_strptime(flight_date, '%d/%m/%y')::DATE AS INTEGER) AS stay_days,
""" + ",\n".join(
    f"  {'b_' if side == 'b' else ''}{field}{n} AS {slot_col(field, slot)}"
    for field in SLOT_FIELDS for slot, (side, n) in _SLOT_SIDE.items()
) + """,
  CAST(price1 + b_price1 + coalesce(price2, 0) + coalesce(b_price2, 0) AS DECIMAL(12,2)) AS full_price
FROM g
"""

JOURNEY_SUMMARY_SQL = "WITH " + _stored_sql(True) + "," + _JOURNEYS_SQL.split(",\nj AS")[0] + f"""
SELECT f.scrape_date, f.scrape_time, f.country_from, f.country_to, f.offer_id, f.direction,
       f.n AS n_legs, CAST(CASE WHEN f.nnull = 0 THEN q.total END AS DECIMAL(22,2)) AS price,
       f.flight_date, f.depart_time, f.depart_from, l.arrival_time, l.arrive_to
FROM (SELECT * FROM o WHERE a = 1) f
JOIN (SELECT * FROM o WHERE z = 1) l USING ({_JKEY})
JOIN (SELECT {_JKEY}, sum(price) AS total FROM s GROUP BY ALL) q USING ({_JKEY})
"""

TRIP_SUMMARY_SQL = "WITH " + _stored_sql(False) + f""",
o AS (
  SELECT *, row_number() OVER (PARTITION BY {_OKEY} ORDER BY src_file, line_no) AS a,
         row_number() OVER (PARTITION BY {_OKEY} ORDER BY src_file DESC, line_no DESC) AS z
  FROM s
)
SELECT f.scrape_date, f.scrape_time, f.country_from, f.country_to, f.offer_id, f.has_change,
  CAST(try_strptime(l.flight_date, '%d/%m/%y')::DATE - try_strptime(f.flight_date, '%d/%m/%y')::DATE AS INTEGER) AS span_days,
  CAST(q.total AS DECIMAL(22,2)) AS total_price
FROM (SELECT * FROM o WHERE a = 1) f
JOIN (SELECT * FROM o WHERE z = 1) l USING ({_OKEY})
JOIN (SELECT {_OKEY}, CASE WHEN count(price) = count(*) THEN sum(price) END AS total FROM s GROUP BY ALL) q
  USING ({_OKEY})
"""

LEGS_WITH_LEG_COUNT_SQL = "WITH " + _stored_sql(False) + f"""
SELECT src_file, line_no, offer_id, direction, has_change, count(*) OVER (PARTITION BY {_JKEY}) AS n_legs,
       count(*) OVER (PARTITION BY {_JKEY}) > 1 AS connects
FROM s
"""

CHEAPEST_LEGS_SQL = "WITH " + _stored_sql(False, pad=False) + """
SELECT src_file, line_no, scrape_date, country_from, country_to, offer_id, price,
       scrape_time, direction, flight_date, airline, has_change, depart_time, depart_from, arrival_time, arrive_to
FROM s WHERE price = (SELECT min(price) FROM fare_legs)
"""

DUPLICATE_LEG_ROWS_SQL = f"""
WITH l AS (SELECT {_CONTENT}, src_file, line_no, count(*) AS c FROM fare_legs GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY src_file, line_no) AS rk,
             sum(c) OVER (PARTITION BY {_CONTENT}) AS n_rows,
             count(*) OVER (PARTITION BY {_CONTENT}) AS n_locations FROM l)
SELECT scrape_date, scrape_time, country_from, country_to, offer_id, direction, depart_time,
       CAST(n_rows AS BIGINT) AS n_rows, n_locations, src_file AS first_file, line_no AS first_line
FROM r WHERE rk = 1 AND n_rows >= 2
"""

SNAPSHOT_QUALITY_AUDIT_SQL = rf"""
WITH p AS (
  SELECT * REPLACE (regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time) FROM fare_legs
),
raw AS (
  SELECT scrape_date, scrape_time, country_from, country_to, count(*) AS n_rows,
         count(DISTINCT (src_file, line_no)) AS locs,
         sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS n_null_price,
         sum(CASE WHEN try_strptime(flight_date, '%d/%m/%y') IS NULL THEN 1 ELSE 0 END) AS n_bad_date,
         count(DISTINCT src_file) AS n_files
  FROM p GROUP BY ALL
),
c AS (SELECT DISTINCT {_CONTENT} FROM p),
j AS (SELECT {_JKEY}, count(*) AS legs FROM c GROUP BY ALL),
o AS (SELECT {_OKEY}, sum(legs) AS contents, sum(CASE WHEN legs > 2 THEN 1 ELSE 0 END) AS long,
             max(CASE WHEN direction = 'Back' THEN 1 ELSE 0 END) AS has_back FROM j GROUP BY ALL),
oc AS (SELECT scrape_date, scrape_time, country_from, country_to, sum(contents) AS contents,
              count(*) AS n_offers, sum(long) AS n_long, sum(1 - has_back) AS n_one_way FROM o GROUP BY ALL)
SELECT scrape_date, scrape_time, country_from, country_to, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_rows - locs AS BIGINT) AS n_exact_copies, CAST(locs - contents AS BIGINT) AS n_content_repeats,
       CAST(n_offers AS BIGINT) AS n_offers, CAST(n_long AS BIGINT) AS n_long_journeys,
       CAST(n_one_way AS BIGINT) AS n_one_way, CAST(n_null_price AS BIGINT) AS n_null_price,
       CAST(n_bad_date AS BIGINT) AS n_bad_date, CAST(n_files AS BIGINT) AS n_files
FROM raw JOIN oc USING (scrape_date, scrape_time, country_from, country_to)
"""

def _normalize_select_sql() -> str:
    parts = []
    for field in SLOT_FIELDS:
        for slot in SLOTS:
            name = slot_col(field, slot)
            empty = f"trim({slot_col('airline', slot)}) = 'none'"
            value = name if field == "price" else f"CASE WHEN trim({name}) <> 'none' THEN trim({name}) END"
            parts.append(f"CASE WHEN NOT ({empty}) THEN {value} END AS {name}")
    return ",\n  ".join(parts)


_ONE_WAY_SQL = " AND ".join(
    f"{slot_col(f, b)} IS NOT DISTINCT FROM {slot_col(f, t)}"
    for f in SLOT_FIELDS for b, t in (("1_back", "1_there"), ("2_back", "2_there"))
)

NORMALIZE_TRIPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM fare_trips),
k AS (SELECT * FROM d WHERE NOT (stay_days = 0 AND {_ONE_WAY_SQL})),
c AS (
  SELECT scrape_date, scrape_hour, country_from, country_to, offer_id, lead_days, stay_days,
  {_normalize_select_sql()}
  FROM k
)
SELECT scrape_date, scrape_hour, country_from, country_to, offer_id, lead_days, stay_days,
  airline1_there, airline2_there, price1_there, price2_there, airline1_back, airline2_back,
  price1_back, price2_back,
  CAST(coalesce(price1_there, 0) + coalesce(price1_back, 0) + coalesce(price2_there, 0)
       + coalesce(price2_back, 0) AS DECIMAL(12,2)) AS full_price,
  """ + ", ".join(slot_col(f, s) for f in SLOT_FIELDS if f not in ("airline", "price") for s in SLOTS) + """
FROM c
"""

_OTHER_TRIP_COLS = [c for c in TRIP_COLUMNS if c not in (
    "scrape_date", "offer_id", "scrape_hour", "country_from", "country_to", "lead_days", "stay_days", "full_price")]

DEDUPE_TRIPS_SQL = f"""
SELECT scrape_hour, country_from, country_to, lead_days, stay_days, full_price, count(*) AS n_copies,
       {", ".join(_OTHER_TRIP_COLS)}
FROM fare_trips GROUP BY ALL
"""

TRIP_SLOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT scrape_date, scrape_hour, country_from, country_to, offer_id, '{s}' AS slot, "
    + ", ".join(f"{slot_col(f, s)} AS {f}" for f in SLOT_FIELDS)
    + f", full_price FROM fare_trips WHERE airline{s} IS NOT NULL AND airline{s} <> 'none'"
    for s in SLOTS
)

_DISTINCT_TRIPS = "WITH d AS (SELECT DISTINCT * FROM fare_trips)\n"

LEAD_DAY_STATS_SQL = _DISTINCT_TRIPS + """
SELECT scrape_hour, country_from, country_to, lead_days, avg(CAST(full_price AS DOUBLE)) AS mean_price,
       stddev_samp(CAST(full_price AS DOUBLE)) AS stddev_price, count(full_price) AS n
FROM d GROUP BY ALL
"""

LEAD_BIN_STATS_SQL = _DISTINCT_TRIPS + """
SELECT scrape_hour, country_from, country_to, CAST(floor(lead_days / 5) * 5 AS INTEGER) AS bin_start,
       avg(CAST(full_price AS DOUBLE)) AS mean_price, stddev_samp(CAST(full_price AS DOUBLE)) AS stddev_price,
       count(full_price) AS n
FROM d GROUP BY ALL
"""

LEAD_BIN_LABELS_SQL = """
SELECT scrape_date, offer_id, lead_days, CAST(dayofweek(scrape_date) AS INTEGER) AS weekday,
       CAST(floor(lead_days / 5) * 5 AS INTEGER) AS bin_start,
       CAST(CAST(floor(lead_days / 5) * 5 AS INTEGER) AS VARCHAR) || '-'
         || CAST(CAST(floor(lead_days / 5) * 5 + 4 AS INTEGER) AS VARCHAR) AS bin_label
FROM fare_trips
"""

LEAD_BAND_STATS_SQL = _DISTINCT_TRIPS + """
, b AS (SELECT *, CAST(ceil(lead_days / 3) * 3 AS INTEGER) AS band_upper FROM d)
SELECT country_from, country_to, band_upper - 2 AS band_lower, band_upper,
       CAST(band_upper - 2 AS VARCHAR) || '-' || CAST(band_upper AS VARCHAR) AS band_label,
       avg(CAST(full_price AS DOUBLE)) AS mean_price, stddev_samp(CAST(full_price AS DOUBLE)) AS stddev_price,
       count(full_price) AS n
FROM b GROUP BY ALL
"""

LEAD_PRICE_CURVE_SQL = _DISTINCT_TRIPS + """
, s AS (
  SELECT scrape_hour, country_from, country_to, CAST(floor(lead_days / 5) * 5 AS INTEGER) AS bin_start,
         avg(CAST(full_price AS DOUBLE)) AS mean_price, count(full_price) AS n
  FROM d GROUP BY ALL
)
SELECT scrape_hour, bin_start, avg(mean_price) AS mean_price, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_routes
FROM s GROUP BY ALL
"""

_SLOT_LEGS_SQL = _DISTINCT_TRIPS + ", sl AS (\n" + "\nUNION ALL\n".join(
    f"SELECT scrape_date, '{s}' AS slot, trim(airline{s}) AS airline, price{s} AS price, "
    f"depart_from{s} AS depart_from, arrive_to{s} AS arrive_to, full_price FROM d "
    f"WHERE trim(airline{s}) <> 'none'"
    for s in SLOTS
) + "\n)"

AIRLINE_SLOT_MEANS_SQL = _SLOT_LEGS_SQL + """
SELECT slot, airline, scrape_date, avg(CAST(price AS DOUBLE)) AS mean_price, count(*) AS n
FROM sl GROUP BY ALL
"""

AIRLINE_DAILY_MEANS_SQL = _SLOT_LEGS_SQL + """
, m AS (SELECT slot, airline, scrape_date, avg(CAST(price AS DOUBLE)) AS mean_price, count(*) AS n
        FROM sl GROUP BY ALL)
SELECT airline, scrape_date, avg(mean_price) AS mean_price, CAST(count(*) AS INTEGER) AS n_slots,
       CAST(sum(n) AS BIGINT) AS n_legs
FROM m GROUP BY ALL
"""

AIRLINE_TREND_SQL = _SLOT_LEGS_SQL + """
, m AS (SELECT slot, airline, scrape_date, avg(CAST(price AS DOUBLE)) AS mean_price FROM sl GROUP BY ALL),
a AS (SELECT airline, scrape_date, avg(mean_price) AS mean_price FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY airline ORDER BY scrape_date DESC) AS rn FROM a)
SELECT airline, scrape_date,
       CAST(row_number() OVER (PARTITION BY airline ORDER BY scrape_date) AS INTEGER) AS position, mean_price
FROM r WHERE rn <= 20
"""

CONNECTION_MEANS_SQL = _SLOT_LEGS_SQL + """
SELECT slot, depart_from, arrive_to, avg(CAST(full_price AS DOUBLE)) AS mean_price, count(*) AS n
FROM sl GROUP BY ALL
"""

TOP_CONNECTIONS_SQL = _DISTINCT_TRIPS + """
, pr AS (
  SELECT depart_from1_there AS depart_from, arrive_to1_there AS arrive_to,
         avg(CAST(full_price AS DOUBLE)) AS avg_price
  FROM d WHERE depart_from1_there <> 'none' AND arrive_to1_there <> 'none' GROUP BY ALL
),
t AS (SELECT *, row_number() OVER (ORDER BY avg_price, depart_from, arrive_to) AS rk FROM pr)
SELECT CAST(rk AS INTEGER) AS rank, depart_from, arrive_to,
       regexp_extract(depart_from, '^[A-Za-z]+') AS city_1, regexp_extract(arrive_to, '^[A-Za-z]+') AS city_2,
       regexp_extract(depart_from, '^[A-Za-z]+') || ' - ' || regexp_extract(arrive_to, '^[A-Za-z]+') AS label,
       avg_price
FROM t WHERE rk <= 10
"""

CHEAPEST_TRIPS_PREVIEW_SQL = _DISTINCT_TRIPS + """
, t AS (SELECT *, row_number() OVER (ORDER BY full_price, scrape_date, scrape_hour, country_from, country_to,
                                      offer_id) AS rk FROM d)
SELECT CAST(rk AS INTEGER) AS rank, scrape_date, scrape_hour, country_from, country_to, offer_id, full_price
FROM t WHERE rk <= 20
"""

HOLDOUT_FIRST_N_SQL = _DISTINCT_TRIPS + """
, t AS (SELECT *, row_number() OVER (ORDER BY scrape_date, scrape_hour, country_from, country_to, offer_id) AS rk
        FROM d)
SELECT scrape_date, scrape_hour, country_from, country_to, offer_id,
       CASE WHEN rk <= 100 THEN 'test' ELSE 'train' END AS set
FROM t
"""

SPLIT_BY_DATE_SQL = """
SELECT CASE WHEN scrape_date = (SELECT max(scrape_date) FROM fare_trips) THEN 'test' ELSE 'train' END AS set,
       count(*) AS n_rows
FROM fare_trips GROUP BY ALL
"""


def build_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 32-column row per round trip, folded from the stored legs."""
    return T.build_trips(legs_table(spark, data_dir))


def fold_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per offer and direction with the fields of legs 1 and 2."""
    return T.fold_journeys(stored_legs(legs_table(spark, data_dir), trim_airline=True))


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stored trips: sentinels to null, old one-way rows rejected."""
    first = ["scrape_date", "scrape_hour", "country_from", "country_to", "offer_id", "lead_days", "stay_days",
             "airline1_there", "airline2_there", "price1_there", "price2_there", "airline1_back",
             "airline2_back", "price1_back", "price2_back", "full_price"]
    rest = [c for c in TRIP_COLUMNS if c not in first]
    return T.normalize_trips(trips_table(spark, data_dir)).select(*first, *rest)


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips over all columns but scrape date and offer id, with copy counts."""
    return T.dedupe_trips(trips_table(spark, data_dir)).select(
        "scrape_hour", "country_from", "country_to", "lead_days", "stay_days", "full_price", "n_copies",
        *_OTHER_TRIP_COLS,
    )


def trip_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four slots of every trip stacked as leg rows."""
    return T.trip_slots(trips_table(spark, data_dir)).select(
        *TRIP_KEY, "slot", "airline", "price", "depart_part", "depart_from", "arrival_part", "arrive_to",
        "full_price",
    )


def lead_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-price statistics per scrape hour, route and lead day."""
    return S.lead_day_stats(distinct_trips(spark, data_dir))


def lead_bin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-price statistics per scrape hour, route and 5-day lead bin."""
    return S.lead_bin_stats(distinct_trips(spark, data_dir))


def lead_bin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape weekday and 5-day lead bin of every trip row."""
    return S.lead_bin_labels(trips_table(spark, data_dir))


def lead_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-price statistics per route and one-based 3-day lead band."""
    return S.lead_band_stats(distinct_trips(spark, data_dir))


def lead_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price against lead bin per scrape hour: unweighted mean of route means."""
    return S.lead_price_curve(S.lead_bin_stats(distinct_trips(spark, data_dir)))


def airline_slot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean leg price per slot, airline and scrape date."""
    return S.airline_slot_means(distinct_trips(spark, data_dir))


def airline_daily_means_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and scrape date, the unweighted mean of its slot means."""
    return S.airline_daily_means(S.airline_slot_means(distinct_trips(spark, data_dir)))


def airline_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's latest 20 daily mean prices in date order."""
    daily = S.airline_daily_means(S.airline_slot_means(distinct_trips(spark, data_dir)))
    return S.airline_trend(daily, 20)


def connection_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean full trip price per slot and place pair."""
    return S.connection_means(distinct_trips(spark, data_dir))


def top_connections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest first-outbound-leg connections."""
    return S.top_connections(distinct_trips(spark, data_dir), k=10)


def cheapest_trips_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` cheapest round trips under a total order."""
    order = ["full_price", "scrape_date", "scrape_hour", "country_from", "country_to", "offer_id"]
    top = distinct_trips(spark, data_dir).select(*order).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "scrape_date", "scrape_hour", "country_from", "country_to", "offer_id", "full_price",
    )


def holdout_first_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` distinct trips by key as the test set, the rest (EXCEPT DISTINCT) as training."""
    rows = distinct_trips(spark, data_dir)
    test = rows.orderBy(*TRIP_KEY, *[c for c in TRIP_COLUMNS if c not in TRIP_KEY]).limit(n)
    train = rows.subtract(test)
    return (
        test.select(*TRIP_KEY, F.lit("test").alias("set"))
        .unionByName(train.select(*TRIP_KEY, F.lit("train").alias("set")))
    )


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scrape date held out as the test set; both set sizes."""
    per_date = trips_table(spark, data_dir).groupBy("scrape_date").agg(F.count(F.lit(1)).alias("c"))
    latest = F.max("scrape_date").over(Window.partitionBy())
    marked = per_date.withColumn("set", F.when(F.col("scrape_date") == latest, "test").otherwise("train"))
    return marked.groupBy("set").agg(F.sum("c").alias("n_rows"))


def random_split(spark: SparkSession, data_dir: str, train_share: float = 0.6, seed: int = 7) -> DataFrame:
    """Seeded train/test split by a hash of each row's values, independent of partitioning."""
    rows = trips_table(spark, data_dir)
    return rows.select("scrape_date", "scrape_hour", "offer_id", random_set(train_share, seed).alias("set"))


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape-damage counts per snapshot and route."""
    return Q.snapshot_quality_audit(legs_table(spark, data_dir))


def duplicate_leg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg contents landed more than once, with where they occur."""
    return Q.duplicate_leg_rows(legs_table(spark, data_dir))


AIRLINE_SHARE_BY_ROUTE_SQL = _DISTINCT_TRIPS + """
, a AS (SELECT country_from, country_to, scrape_date, trim(airline1_there) AS airline, count(*) AS n_trips
        FROM d GROUP BY ALL),
t AS (SELECT country_from, country_to, scrape_date, sum(n_trips) AS total FROM a GROUP BY ALL)
SELECT a.country_from, a.country_to, a.scrape_date, a.airline, a.n_trips,
       CAST(a.n_trips AS DOUBLE) / t.total AS share
FROM a JOIN t USING (country_from, country_to, scrape_date)
"""


def airline_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's share of a route's trips per scrape date, by the first outbound leg."""
    trips = distinct_trips(spark, data_dir).withColumn("airline", F.trim("airline1_there"))
    key = ["country_from", "country_to", "scrape_date"]
    per = trips.groupBy(*key, "airline").agg(F.count(F.lit(1)).alias("n_trips"))
    totals = per.groupBy(*key).agg(F.sum("n_trips").alias("_total"))
    return per.join(totals, key).select(
        *key, "airline", "n_trips", (F.col("n_trips") / F.col("_total")).alias("share"))


ROUTE_LEAD_TIME_ADVICE_SQL = _DISTINCT_TRIPS + """
, b AS (
  SELECT country_from, country_to, CAST(floor(lead_days / 5) * 5 AS INTEGER) AS bin_start,
         avg(CAST(full_price AS DOUBLE)) AS bin_mean, count(*) AS n
  FROM d GROUP BY ALL
),
r AS (SELECT country_from, country_to, avg(CAST(full_price AS DOUBLE)) AS route_mean, count(*) AS n_trips
      FROM d GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY country_from, country_to ORDER BY bin_mean, bin_start) AS rk FROM b
)
SELECT best.country_from, best.country_to, best.bin_start AS best_bin_start,
       CAST(best.bin_start AS VARCHAR) || '-' || CAST(best.bin_start + 4 AS VARCHAR) AS best_bin_label,
       best.bin_mean AS best_mean_price, best.n AS n_in_bin, r.route_mean AS route_mean_price, r.n_trips,
       (r.route_mean - best.bin_mean) / r.route_mean AS saving_share
FROM best JOIN r USING (country_from, country_to) WHERE rk = 1
"""


def route_lead_time_advice(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Per route, the lead-time bin with the lowest mean full price and its saving against the route mean.

    Ties go to the earlier bin.  The per-route window spans the route's lead
    bins only, a number bounded by the lead-time range.
    """
    trips = distinct_trips(spark, data_dir)
    price = F.col("full_price").cast("double")
    bins = trips.withColumn("bin_start", lead_bin_start("lead_days", size)).groupBy(
        "country_from", "country_to", "bin_start").agg(F.avg(price).alias("best_mean_price"),
                                                       F.count(F.lit(1)).alias("n_in_bin"))
    routes = trips.groupBy("country_from", "country_to").agg(
        F.avg(price).alias("route_mean_price"), F.count(F.lit(1)).alias("n_trips"))
    w = Window.partitionBy("country_from", "country_to").orderBy("best_mean_price", "bin_start")
    best = bins.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")
    return best.join(routes, ["country_from", "country_to"]).select(
        "country_from", "country_to", F.col("bin_start").alias("best_bin_start"),
        lead_bin_label(F.col("bin_start"), size).alias("best_bin_label"),
        "best_mean_price", "n_in_bin", "route_mean_price", "n_trips",
        ((F.col("route_mean_price") - F.col("best_mean_price")) / F.col("route_mean_price")).alias("saving_share"),
    )


CONNECTION_LAYOVERS_SQL = "WITH " + _stored_sql(False) + f""",
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_JKEY} ORDER BY src_file, line_no) AS a,
    count(*) OVER (PARTITION BY {_JKEY}) AS n
  FROM s
),
pr AS (
  SELECT f.arrive_to AS place, f.arrive_to <> l.depart_from AS mismatch,
    ((TRY_CAST(split_part(l.depart_time, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(l.depart_time, ':', 2) AS INTEGER))
     - (TRY_CAST(split_part(f.arrival_time, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(f.arrival_time, ':', 2) AS INTEGER))
     + 1440) % 1440 AS layover
  FROM (SELECT * FROM o WHERE a = 1 AND n = 2) f JOIN (SELECT * FROM o WHERE a = 2 AND n = 2) l USING ({_JKEY})
)
SELECT place, count(*) AS n_connections, CAST(sum(CASE WHEN mismatch THEN 1 ELSE 0 END) AS BIGINT) AS n_mismatched,
       avg(layover) AS mean_layover_minutes, CAST(min(layover) AS INTEGER) AS min_layover_minutes
FROM pr GROUP BY ALL
"""


def connection_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layovers and mismatched connections per connecting place of two-leg journeys."""
    return Q.connection_layovers(stored_legs(legs_table(spark, data_dir)))


def _short_place_sql(col: str) -> str:
    pat = r"'^(\S+)\x{00A0}([A-Z]{3})(\S+) \(.*\) ([A-Z]{3}) \S+$'"
    return (f"CASE WHEN regexp_full_match({col}, {pat}) AND regexp_extract({col}, {pat}, 1) = "
            f"regexp_extract({col}, {pat}, 3) AND regexp_extract({col}, {pat}, 2) = regexp_extract({col}, {pat}, 4) "
            f"THEN regexp_extract({col}, {pat}, 1) || ' ' || regexp_extract({col}, {pat}, 2) ELSE {col} END")


NORMALIZED_CONNECTION_MEANS_SQL = _SLOT_LEGS_SQL + f"""
SELECT slot, {_short_place_sql('depart_from')} AS depart_from, {_short_place_sql('arrive_to')} AS arrive_to,
       avg(CAST(full_price AS DOUBLE)) AS mean_price, count(*) AS n
FROM sl GROUP BY ALL
"""


def normalized_connection_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean full trip price per slot and place pair, long place forms mapped to ``City CODE`` first."""
    trips = distinct_trips(spark, data_dir)
    legs = T.trip_slots(trips, keep=["full_price"]).where(F.trim("airline") != F.lit("none"))
    return legs.groupBy("slot", short_place("depart_from").alias("depart_from"),
                        short_place("arrive_to").alias("arrive_to")).agg(
        F.avg(F.col("full_price").cast("double")).alias("mean_price"), F.count(F.lit(1)).alias("n"))


# Every pair of direct flights of a snapshot that meet at an airport is looked at: only for small tables.
SELF_TRANSFER_JOURNEYS_SQL = f"""
WITH j AS (
  SELECT scrape_date, scrape_time, n_legs, price, try_strptime(flight_date, '%d/%m/%y')::DATE AS flight_date,
         nullif(regexp_extract(depart_from, '[A-Z]{{3}}'), '') AS from_airport,
         nullif(regexp_extract(arrive_to, '[A-Z]{{3}}'), '') AS to_airport,
         depart_time::TIME AS departs, arrival_time::TIME AS arrives
  FROM ({JOURNEY_SUMMARY_SQL})
),
k AS (SELECT * FROM j WHERE price IS NOT NULL AND flight_date IS NOT NULL AND from_airport IS NOT NULL AND to_airport IS NOT NULL),
c AS (
  SELECT a.scrape_date, a.scrape_time, a.flight_date, a.from_airport, b.to_airport, a.to_airport AS via, a.price + b.price AS price
  FROM k a JOIN k b ON a.scrape_date = b.scrape_date AND a.scrape_time = b.scrape_time AND a.to_airport = b.from_airport
  WHERE a.n_legs = 1 AND b.n_legs = 1 AND b.to_airport <> a.from_airport
    AND (b.flight_date + b.departs) - (a.flight_date + a.arrives + CASE WHEN a.arrives < a.departs THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END)
        BETWEEN INTERVAL 2 HOUR AND INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY a.scrape_date, a.scrape_time, a.flight_date, a.from_airport, b.to_airport
                             ORDER BY a.price + b.price, a.to_airport) = 1
),
o AS (SELECT scrape_date, scrape_time, flight_date, from_airport, to_airport, min(price) AS offered_price FROM k GROUP BY ALL)
SELECT c.scrape_date, c.scrape_time, c.flight_date, c.from_airport, c.to_airport, via, c.price, offered_price
FROM c LEFT JOIN o USING (scrape_date, scrape_time, flight_date, from_airport, to_airport)
WHERE offered_price IS NULL OR c.price < offered_price
"""


def self_transfer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections of two direct flights sold apart where none is offered or all cost more."""
    return self_transfers(journey_summary(stored_legs(legs_table(spark, data_dir))))
