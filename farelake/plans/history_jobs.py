"""Jobs that mend and complete the leg history, and that watch it with the saved filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import history as H
from farelake.plans.common import legs_table
from farelake.plans.source_jobs import (
    APPEND_SNAPSHOT_LEGS_SQL, EXTRACT_LEGS_FROM_PAGES_SQL, FILTER_BY_CONFIG_SQL, INGEST_LEG_FILES_SQL, append_snapshot_legs,
    extract_legs_from_pages, ingest_leg_files)
from farelake.session import work_dir
from farelake.sources.tables import read_table

REPAIR_OFFER_IDS_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (src_file, line_no) * REPLACE (regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time, trim(airline) AS airline)
  FROM fare_legs
),
b AS (
  SELECT *, lag(line_no) OVER f IS DISTINCT FROM line_no - 1
            OR lag((scrape_date, scrape_time, country_from, country_to, offer_id)) OVER f
               IS DISTINCT FROM (scrape_date, scrape_time, country_from, country_to, offer_id)
            OR (lag(direction) OVER f = 'Back' AND direction = 'There') AS begins
  FROM l WINDOW f AS (PARTITION BY src_file ORDER BY line_no)
),
o AS (SELECT *, max(CASE WHEN begins THEN line_no END) OVER (PARTITION BY src_file ORDER BY line_no) AS first_line FROM b),
c AS (
  SELECT src_file, first_line, any_value(scrape_date) AS scrape_date, any_value(scrape_time) AS scrape_time,
         any_value(country_from) AS country_from, any_value(country_to) AS country_to,
         list((scrape_date, scrape_time, country_from, country_to, offer_id, direction, flight_date, airline, has_change, price,
               depart_time, depart_from, arrival_time, arrive_to)::VARCHAR ORDER BY line_no) AS content
  FROM o GROUP BY src_file, first_line
),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY content ORDER BY src_file, first_line) = 1),
n AS (
  SELECT src_file, first_line, row_number() OVER (PARTITION BY scrape_date ORDER BY scrape_time, country_from, country_to,
                                                  src_file, first_line) AS new_offer_id FROM k
)
SELECT src_file, line_no, scrape_date, scrape_time, country_from, country_to, offer_id AS old_offer_id, new_offer_id, direction,
       row_number() OVER (PARTITION BY src_file, first_line, direction ORDER BY line_no)::INTEGER AS leg_seq,
       flight_date, airline, has_change, price, depart_time, depart_from, arrival_time, arrive_to
FROM o JOIN n USING (src_file, first_line)
"""

_FIELDS = """scrape_date, {time} AS scrape_time, country_from, country_to, offer_id, direction, {seq} AS leg_seq, {date} AS flight_date,
  regexp_replace(replace(airline, chr(160), ' '), '^\\s+|\\s+$', '', 'g') AS airline, {flag} AS has_change, price, depart_time,
  regexp_replace(replace(depart_from, chr(160), ' '), '^\\s+|\\s+$', '', 'g') AS depart_from, arrival_time,
  regexp_replace(replace(arrive_to, chr(160), ' '), '^\\s+|\\s+$', '', 'g') AS arrive_to"""
_PADDED = r"regexp_replace(scrape_time, '^(\d):', '0\1:')"
_PARSED = _FIELDS.format(time=_PADDED, seq="leg_seq", date="flight_date", flag="has_change")
_STORED = _FIELDS.format(
    time=_PADDED, date="try_strptime(flight_date, '%d/%m/%y')::DATE", flag="has_change = 1",
    seq="row_number() OVER (PARTITION BY scrape_date, scrape_time, country_from, country_to, offer_id, direction "
        "ORDER BY src_file, line_no)::INTEGER")
COMPLETE_LEG_HISTORY_SQL = f"""
WITH everything AS (
  SELECT 1 AS preference, 'store' AS source, {_STORED} FROM ({APPEND_SNAPSHOT_LEGS_SQL})
  UNION ALL SELECT 2, 'files', {_PARSED} FROM ({INGEST_LEG_FILES_SQL})
  UNION ALL SELECT 3, 'pages', {_PARSED} FROM ({EXTRACT_LEGS_FROM_PAGES_SQL})
)
SELECT * EXCLUDE (preference) FROM everything
QUALIFY preference = min(preference) OVER (PARTITION BY scrape_date, scrape_time, country_from, country_to)
"""

# The legs that pass each filter are found as in the count of kept legs, whose last steps are replaced.
WATCHLIST_ALERTS_SQL = FILTER_BY_CONFIG_SQL[:FILTER_BY_CONFIG_SQL.index("cnt AS (")] + r"""
passed AS (
  SELECT p.config_id, p.rid FROM per p JOIN filter_configs c USING (config_id)
  WHERE CASE WHEN c.match = 'any' THEN p.any_ok ELSE p.all_ok END
  UNION ALL
  SELECT c.config_id, l.rid FROM filter_configs c, legs l
  WHERE c.match = 'all' AND c.config_id NOT IN (SELECT config_id FROM act) AND c.config_id NOT IN (SELECT config_id FROM bad)
),
once AS (
  SELECT DISTINCT * EXCLUDE (rid) REPLACE (regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time) FROM legs
),
offers AS (
  SELECT scrape_date, scrape_time, country_from, country_to, offer_id, sum(price) AS price
  FROM once GROUP BY ALL HAVING count(price) = count(*) AND count(DISTINCT direction) = 2
),
matched AS (
  SELECT DISTINCT p.config_id, l.scrape_date, regexp_replace(l.scrape_time, '^(\d):', '0\1:') AS scrape_time,
         l.country_from, l.country_to, l.offer_id
  FROM passed p JOIN legs l USING (rid)
),
best AS (
  SELECT * FROM matched JOIN offers USING (scrape_date, scrape_time, country_from, country_to, offer_id)
  QUALIFY row_number() OVER (PARTITION BY config_id, scrape_date, scrape_time ORDER BY price, country_from, country_to, offer_id) = 1
),
lows AS (
  SELECT *, min(price) OVER (PARTITION BY config_id ORDER BY scrape_date, scrape_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low FROM best
)
SELECT config_id, scrape_date, scrape_time, country_from, country_to, offer_id, price, previous_low
FROM lows WHERE price < previous_low
"""


def repair_offer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored legs with an id of its own for every offer, re-scrapes left out."""
    return H.repair_offer_ids(legs_table(spark, data_dir))


def complete_leg_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One leg history: the daily store, completed from leg files and then from result pages.

    It is stored by scrape date under ``out``.
    """
    history = H.merge_histories({
        "store": H.in_common_form(append_snapshot_legs(spark, data_dir)),
        "files": ingest_leg_files(spark, data_dir),
        "pages": extract_legs_from_pages(spark, data_dir)})
    path = out or work_dir(spark, "leg-history")
    history.hint("rebalance", "scrape_date").write.partitionBy("scrape_date").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots in which a saved filter found its lowest round-trip price so far."""
    configs = read_table(spark, data_dir, "filter_configs").select("config_id", "match", "body").collect()
    return H.watchlist_alerts(legs_table(spark, data_dir), [tuple(c) for c in configs])
