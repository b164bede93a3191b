"""Jobs over the landing inputs: leg files, search links, result pages and saved filters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import pad_time
from farelake.operators import filters as FL
from farelake.operators import links as LK
from farelake.operators.legs import route_minima, stored_legs
from farelake.plans.common import legs_table
from farelake.schemas import LEG_COLUMNS
from farelake.session import work_dir
from farelake.sources import leg_files as LF
from farelake.sources import page_store as PS
from farelake.sources import pages as PG
from farelake.sources import reports as RP
from farelake.sources import store as ST
from farelake.sources.run_store import RunStore
from farelake.sources.tables import read_table

USABLE_SEARCH_LINKS_SQL = r"""
SELECT DISTINCT country_from, country_to,
       regexp_replace(url, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS url
FROM search_links
WHERE regexp_replace(url, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') <> 'https://search.fares.example/'
"""

ROUTE_MATRIX_SQL = r"""
WITH c AS (SELECT DISTINCT trim(country_from) AS c FROM search_links
           UNION SELECT DISTINCT trim(country_to) FROM search_links),
l AS (SELECT trim(country_from) AS country_from, trim(country_to) AS country_to,
             bool_or(regexp_replace(url, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
                     <> 'https://search.fares.example/') AS ok
      FROM search_links GROUP BY ALL)
SELECT a.c AS country_from, b.c AS country_to, coalesce(l.ok, false) AS has_link
FROM c a CROSS JOIN c b
LEFT JOIN l ON l.country_from = a.c AND l.country_to = b.c
"""

SHARD_ROUTES_SQL = """
WITH d AS (SELECT DISTINCT country_from, country_to, url FROM search_links),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY country_from, country_to, url) - 1 AS INTEGER) AS row_number,
             count(*) OVER () AS n FROM d)
SELECT country_from, country_to, url, row_number,
       CAST(least(floor(row_number / greatest(floor(n / 4), 1)), 3) AS INTEGER) AS shard
FROM r
"""

AUDIT_PAGES_SQL = r"""
SELECT page_id,
  CAST(len(regexp_extract_all(html, '<span[^>]*class="date"')) AS INTEGER) AS n_dates,
  CAST(len(regexp_extract_all(html, '<p[^>]*class="from"')) AS INTEGER) AS n_from,
  CAST(len(regexp_extract_all(html, '<p[^>]*class="to"')) AS INTEGER) AS n_to,
  CAST(len(regexp_extract_all(html, 'class="legPrice"')) AS INTEGER) AS n_prices,
  CAST(len(regexp_extract_all(html, 'class="airline"')) AS INTEGER) AS n_airlines,
  CAST(len(regexp_extract_all(html, '<span[^>]*class="durcha"')) AS INTEGER) AS n_journeys,
  CAST(len(regexp_extract_all(html, '<span[^>]*class="durcha"[^>]*>\s*Changes: no\s*<')) AS INTEGER) AS n_direct,
  CAST(2 * len(regexp_extract_all(html, '<span[^>]*class="durcha"'))
       - len(regexp_extract_all(html, '<span[^>]*class="durcha"[^>]*>\s*Changes: no\s*<')) AS INTEGER) AS expected_legs
FROM result_pages
"""

COUNT_PAGE_LINKS_SQL = r"""
SELECT page_id,
  CAST(CASE WHEN html IS NOT NULL THEN
    len(list_distinct(regexp_extract_all(html, '<a\s[^>]*href="(https?://[^"]*)"', 1))) END AS INTEGER) AS n_links
FROM result_pages
"""


def _legs_file_sql(layouts: tuple[str, ...], check_time: bool, strict_date: bool, pad: bool) -> str:
    def pad_sql(c: str) -> str:
        return f"regexp_replace({c}, '^(\\d):', '0\\1:')" if pad else c

    def head(layout: str) -> str:
        return {"directed": LF.DIRECTED_HEADER, "undirected": LF.UNDIRECTED_HEADER,
                "indexed": LF.INDEXED_HEADER}[layout]

    parts = []
    for layout in layouts:
        base = {"directed": ("f[6]", 7, 14), "undirected": ("'There'", 6, 13), "indexed": ("f[14]", 6, 15)}[layout]
        direction, fd, width = base
        i = fd
        idx = "f[15]" if layout == "indexed" else "NULL"
        parts.append(f"""
  SELECT file_path, line_no, '{layout}' AS layout, len(f) AS n, {width} AS width, f[1] AS sd, f[2] AS st,
         f[3] AS cf, f[4] AS ct, f[5] AS oid, {direction} AS dir, f[{i}] AS fd, f[{i + 1}] AS al,
         f[{i + 2}] AS fl, f[{i + 3}] AS pr, f[{i + 4}] AS dt, f[{i + 5}] AS dfm, f[{i + 6}] AS atime,
         f[{i + 7}] AS ato, {idx} AS idx
  FROM (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS text FROM leg_files
        WHERE regexp_matches(file_path, '(^|/){layout}/[^/]*$'))
       , LATERAL (SELECT string_split(text, ';') AS f)
  WHERE trim(text) <> '' AND text <> '{head(layout)}'""")
    time_ok = "AND regexp_full_match(st, '\\d{1,2}:\\d{2}')" if check_time else ""
    date_ok = "AND try_strptime(fd, '%d/%m/%y') IS NOT NULL" if strict_date else ""
    return f"""
WITH r AS ({" UNION ALL ".join(parts)}
),
v AS (
  SELECT * FROM r
  WHERE n = width AND try_strptime(sd, '%Y-%m-%d') IS NOT NULL {time_ok}
    AND regexp_full_match(oid, '-?\\d+') {date_ok} AND fl IN ('0', '1')
    AND regexp_full_match(pr, '-?\\d+(\\.\\d+)?')
    AND (layout <> 'indexed' OR (dir IN ('There', 'Back') AND regexp_full_match(idx, '\\d+')))
)
SELECT file_path, line_no, try_strptime(sd, '%Y-%m-%d')::DATE AS scrape_date, {pad_sql('st')} AS scrape_time,
       cf AS country_from, ct AS country_to, CAST(oid AS BIGINT) AS offer_id, dir AS direction,
       try_strptime(fd, '%d/%m/%y')::DATE AS flight_date, al AS airline, fl = '1' AS has_change,
       CAST(pr AS DECIMAL(12,2)) AS price, {pad_sql('dt')} AS depart_time, dfm AS depart_from,
       {pad_sql('atime')} AS arrival_time, ato AS arrive_to,
       CAST(coalesce(TRY_CAST(idx AS INTEGER), row_number() OVER (
         PARTITION BY file_path, sd, {pad_sql('st')}, cf, ct, oid, dir ORDER BY line_no)) AS INTEGER) AS leg_seq
FROM v
"""


INGEST_LEG_FILES_SQL = _legs_file_sql(("directed", "undirected", "indexed"), True, True, True)

READ_LEGS_UNDIRECTED_SQL = ("SELECT * EXCLUDE (leg_seq) FROM ("
                            + _legs_file_sql(("undirected",), False, False, False) + ")")

READ_LEGS_INDEXED_SQL = ("SELECT file_path, line_no, scrape_date, scrape_time, country_from, country_to, offer_id, "
                         "direction, leg_seq, flight_date, airline, has_change, price, depart_time, depart_from, "
                         "arrival_time, arrive_to FROM ("
                         + _legs_file_sql(("indexed",), False, True, True) + ")")

READ_LEGS_SPACED_SQL = r"""
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS text FROM leg_files
  WHERE regexp_matches(file_path, '(^|/)spaced/[^/]*$')
),
m AS (
  SELECT *, regexp_extract(text, '^(\d{2}/\d{2}/\d{2}) (.+?) ([01]) (\d+(?:\.\d+)?) (\d{1,2}:\d{2}) (.+?) (\d{1,2}:\d{2}) (.+)$',
                           ['d', 'a', 'c', 'p', 't1', 'f', 't2', 'to']) AS g
  FROM l
  WHERE trim(text) <> '' AND text <> 'Data Przewoznik Czy_przesiadka Cena Godzina_odlotu Miejsce_odlotu Godzina_przylotu Miejsce_przylotu'
    AND regexp_full_match(text, '(\d{2}/\d{2}/\d{2}) (.+?) ([01]) (\d+(?:\.\d+)?) (\d{1,2}:\d{2}) (.+?) (\d{1,2}:\d{2}) (.+)')
)
SELECT file_path, line_no, try_strptime(g.d, '%d/%m/%y')::DATE AS flight_date, g.a AS airline, g.c = '1' AS has_change,
       CAST(g.p AS DECIMAL(12,2)) AS price, regexp_replace(g.t1, '^(\d):', '0\1:') AS depart_time, g.f AS depart_from,
       regexp_replace(g.t2, '^(\d):', '0\1:') AS arrival_time, g."to" AS arrive_to
FROM m WHERE try_strptime(g.d, '%d/%m/%y') IS NOT NULL
"""

APPEND_SNAPSHOT_LEGS_SQL = r"""
WITH p AS (
  SELECT * REPLACE (regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time) FROM fare_legs
),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src_file, line_no ORDER BY src_file) AS rk FROM p)
      WHERE rk = 1),
f AS (SELECT scrape_date, scrape_time, country_from, country_to, min(src_file) AS src_file FROM u GROUP BY ALL),
k AS (SELECT u.* FROM u JOIN f USING (scrape_date, scrape_time, country_from, country_to, src_file))
SELECT src_file, min(line_no) AS line_no, scrape_date, scrape_time, country_from, country_to, offer_id, direction,
       flight_date, airline, has_change, price, depart_time, depart_from, arrival_time, arrive_to
FROM k
GROUP BY src_file, scrape_date, scrape_time, country_from, country_to, offer_id, direction, flight_date, airline,
         has_change, price, depart_time, depart_from, arrival_time, arrive_to
"""


def usable_search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with a usable search URL."""
    return LK.usable_search_links(read_table(spark, data_dir, "search_links"))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered country pairs from the link list, with whether a usable link exists."""
    return LK.route_matrix(read_table(spark, data_dir, "search_links"))


def shard_routes(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The link list cut into ``n`` contiguous shards."""
    return LK.shard_routes(read_table(spark, data_dir, "search_links"), n)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leg_files")


def ingest_leg_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed legs from the directed, undirected and indexed leg files."""
    parsed = LF.ingest_leg_files(_lines(spark, data_dir))
    return parsed.where(F.col("reject_reason").isNull()).select(*LF.LEG_OUTPUT, "leg_seq")


def ingest_leg_files_to(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store typed legs partitioned by scrape date, and the rejected lines beside them."""
    parsed = LF.ingest_leg_files(_lines(spark, data_dir))
    ST.write_checked(parsed.select(*LF.LEG_OUTPUT, "leg_seq", "reject_reason"), out_dir)


def read_legs_undirected_to(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store the legs of the undirected layout by scrape date, and the rejected lines beside them."""
    ST.write_checked(LF.read_legs_undirected(_lines(spark, data_dir)), out_dir)


def read_legs_spaced_to(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store the legs of the space-separated layout, which has no scrape date, and the rejected lines beside them."""
    ST.write_checked(LF.read_legs_spaced(_lines(spark, data_dir)), out_dir, by=())


def read_legs_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of the undirected layout."""
    return LF.read_legs_undirected(_lines(spark, data_dir)).where(
        F.col("reject_reason").isNull()).select(*LF.LEG_OUTPUT)


def read_legs_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of the indexed layout; malformed lines dropped."""
    cols = LF.LEG_OUTPUT[:8] + ["leg_seq"] + LF.LEG_OUTPUT[8:]
    return LF.read_legs_indexed(_lines(spark, data_dir)).where(F.col("reject_reason").isNull()).select(*cols)


def read_legs_spaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of the earliest space-separated layout."""
    return LF.read_legs_spaced(_lines(spark, data_dir)).where(F.col("reject_reason").isNull()).drop("reject_reason")


def export_legs_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored legs written as ';' text with one header line, then read back."""
    stored = stored_legs(legs_table(spark, data_dir), with_location=False, pad=False)
    path = work_dir(spark, "legs-export")
    RP.write_with_single_header(stored, path, LF.DIRECTED_HEADER)
    schema = ", ".join(f"{c} {t}" for c, t in stored.dtypes)
    return RP.read_single_header(spark, path, LF.DIRECTED_HEADER, schema)


def reload_route_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route-minima report saved with ';' and with ',' and loaded back."""
    minima = route_minima(stored_legs(legs_table(spark, data_dir), with_location=False))
    base = work_dir(spark, "route-minima")
    out = None
    for name, sep in (("semicolon", ";"), ("comma", ",")):
        path = os.path.join(base, name)
        RP.write_delimited(minima, path, sep=sep)
        minima = RP.read_report(spark, path, "route_minima", sep=sep)  # the next report is written from this one
        back = minima.select(F.lit(sep).alias("sep"), "*")
        out = back if out is None else out.unionByName(back)
    return out


def append_snapshot_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs stored once per snapshot and route, as the daily store holds them."""
    path = work_dir(spark, "leg-store")
    ST.append_snapshot_legs(legs_table(spark, data_dir), path)
    return ST.read_store(spark, path)


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element counts per stored result page."""
    return PG.audit_pages(read_table(spark, data_dir, "result_pages"))


def count_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct absolute links per stored result page."""
    return PG.count_page_links(read_table(spark, data_dir, "result_pages"))


def number_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the complete offers on stored pages, running on across routes and runs within a day."""
    pages = read_table(spark, data_dir, "result_pages")
    return PG.number_offers(pages, complete=True).select("scrape_date", "scrape_time", "country_from", "country_to",
                                          "position_in_page", "page_id", "offer_id")


def extract_legs_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered legs from the stored result pages."""
    return PG.extract_legs(read_table(spark, data_dir, "result_pages"))


def daily_store_from_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The daily leg store after a run for each date on which result pages were fetched.

    Called again with the same ``store`` folder, it goes on after the last
    complete run; without one it starts afresh in the session's work folder.
    """
    runs = RunStore(spark, store or work_dir(spark, "page-legs"))
    PS.feed(runs, read_table(spark, data_dir, "result_pages"))
    return PS.read_legs(runs)


def filter_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-leg count of every saved filter, from one scan of the stored legs.

    The saved filters are a small settings table; they are read once and
    turned into one predicate each, and all counts come from one aggregation.
    """
    configs = [(r.config_id, r.match, r.body)
               for r in read_table(spark, data_dir, "filter_configs").select("config_id", "match", "body").collect()]
    legs = stored_legs(legs_table(spark, data_dir), with_location=False, pad=False)
    rows = FL.count_by_configs(legs, configs)
    return spark.createDataFrame(rows, "config_id bigint, status string, n_legs bigint")


_PAGE_OFFERS_CTE = r"""
WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scrape_date, scrape_time, country_from, country_to /* and run */
                                 ORDER BY fetched_at, page_id) AS rk
    FROM result_pages WHERE html IS NOT NULL
  ) WHERE rk = 1
),
s AS (SELECT page_id, scrape_date, scrape_time, country_from, country_to,
             string_split(html, '<div class="result">') AS parts FROM g),
o AS (SELECT page_id, scrape_date, scrape_time, country_from, country_to, i, parts[i] AS seg
      FROM (SELECT *, unnest(range(2, len(parts) + 1)) AS i FROM s)),
c AS (SELECT *,
        len(string_split(seg, '</div>')) > len(string_split(seg, '<div')) AS closed,
        string_split(seg, '<div class="journey">')[2:] AS journeys
      FROM o),
k AS (SELECT *, len(journeys) = 2
                AND len(list_filter(journeys, lambda j: len(string_split(j, '<div class="leg">')) >= 2)) = 2 AS complete
      FROM c)
"""

NUMBER_OFFERS_SQL = _PAGE_OFFERS_CTE + """
, n AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY i) AS position_in_page FROM k WHERE closed AND complete)
SELECT scrape_date, scrape_time, country_from, country_to, CAST(position_in_page AS INTEGER) AS position_in_page,
       page_id,
       row_number() OVER (PARTITION BY scrape_date ORDER BY scrape_time, country_from, country_to, page_id,
                          position_in_page) AS offer_id
FROM n
"""
# Pages that give no legs or are damaged, every fetch on its own.
PAGES_WITHOUT_OFFERS_SQL = _PAGE_OFFERS_CTE.replace("/* and run */", ", page_id") + r"""
SELECT page_id FROM result_pages
WHERE html IS NULL OR NOT regexp_matches(html, '</html>\s*$') OR page_id NOT IN (SELECT page_id FROM k WHERE closed AND complete)
"""

_PAGE_LEGS = r"""
, j AS (SELECT page_id, scrape_date, scrape_time, country_from, country_to, offer_id, jn, journeys[jn] AS journey
      FROM (SELECT *, unnest([1, 2]) AS jn FROM n)),
l AS (SELECT *, string_split(journey, '<div class="leg">') AS lp FROM j),
x AS (SELECT *, lp[ln] AS leg, ln - 1 AS leg_seq FROM (SELECT *, unnest(range(2, len(lp) + 1)) AS ln FROM l))
SELECT page_id, scrape_date, scrape_time, country_from, country_to, CAST(offer_id AS BIGINT) AS offer_id,
  CASE WHEN jn = 1 THEN 'There' ELSE 'Back' END AS direction, CAST(leg_seq AS INTEGER) AS leg_seq,
  try_strptime(regexp_extract(regexp_extract(journey, '<span[^>]*class="date"[^>]*>([^<]*)</span>', 1),
                              '(\d{2}/\d{2}/\d{2})', 1), '%d/%m/%y')::DATE AS flight_date,
  trim(regexp_extract(leg, '<span[^>]*class="airline"[^>]*>([^<]*)</span>', 1)) AS airline,
  trim(regexp_extract(journey, '<span[^>]*class="durcha"[^>]*>([^<]*)</span>', 1)) <> 'Changes: no' AS has_change,
  TRY_CAST(substring(regexp_extract(leg, '<span[^>]*class="legPrice"[^>]*>([^<]*)</span>', 1), 2) AS DECIMAL(12,2))
    AS price,
  regexp_replace(regexp_extract(leg, '<p[^>]*class="from"[^>]*>\S+\s+(\d{1,2}:\d{2})\s+([^<]*)</p>', 1),
                 '^(\d):', '0\1:') AS depart_time,
  trim(replace(regexp_extract(leg, '<p[^>]*class="from"[^>]*>\S+\s+(\d{1,2}:\d{2})\s+([^<]*)</p>', 2),
               chr(160), ' ')) AS depart_from,
  regexp_replace(regexp_extract(leg, '<p[^>]*class="to"[^>]*>(\d{1,2}:\d{2})\s+([^<]*)</p>', 1),
                 '^(\d):', '0\1:') AS arrival_time,
  trim(replace(regexp_extract(leg, '<p[^>]*class="to"[^>]*>(\d{1,2}:\d{2})\s+([^<]*)</p>', 2),
               chr(160), ' ')) AS arrive_to
FROM x
"""

EXTRACT_LEGS_FROM_PAGES_SQL = _PAGE_OFFERS_CTE + r"""
, n AS (
  SELECT *, row_number() OVER (PARTITION BY scrape_date ORDER BY scrape_time, country_from, country_to, page_id, i)
            AS offer_id
  FROM k WHERE closed AND complete
)
""" + _PAGE_LEGS

# Run by run: of each snapshot and route the first run with offers counts, and numbers go on from run to run.
DAILY_STORE_FROM_PAGES_SQL = _PAGE_OFFERS_CTE.replace("/* and run */", ", CAST(fetched_at AS DATE)") + """
, r AS (SELECT k.*, CAST(fetched_at AS DATE) AS run_date
        FROM k JOIN (SELECT page_id, fetched_at FROM result_pages) USING (page_id) WHERE closed AND complete),
f AS (SELECT *, min(run_date) OVER (PARTITION BY scrape_date, scrape_time, country_from, country_to) AS first_run FROM r),
n AS (
  SELECT *, row_number() OVER (PARTITION BY scrape_date ORDER BY run_date, scrape_time, country_from, country_to, i)
            AS offer_id
  FROM f WHERE run_date = first_run
), legs AS (SELECT * FROM (WITH unused AS (SELECT 1)""" + _PAGE_LEGS + """))
SELECT scrape_date, scrape_time, country_from, country_to, offer_id, direction, leg_seq, page_id,
       CAST(fetched_at AS DATE) AS run_date, flight_date, airline, has_change, price, depart_time, depart_from,
       arrival_time, arrive_to
FROM legs JOIN (SELECT page_id, fetched_at FROM result_pages) USING (page_id)
"""

EXPORT_LEGS_DELIMITED_SQL = r"""
SELECT DISTINCT scrape_date, scrape_time, country_from, country_to,
       offer_id, direction, flight_date, airline, has_change, price, depart_time, depart_from, arrival_time, arrive_to
FROM fare_legs
"""

RELOAD_ROUTE_MINIMA_SQL = r"""
WITH stored AS (
  SELECT DISTINCT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time,
         country_from, country_to, offer_id, direction, flight_date, airline, has_change,
         price, depart_time, depart_from, arrival_time, arrive_to
  FROM fare_legs
),
offers AS (
  SELECT scrape_date, scrape_time, country_from, country_to, offer_id,
         CASE WHEN count(price) = count(*) THEN sum(price) END AS total_price
  FROM stored GROUP BY ALL
),
minima AS (
  SELECT scrape_date, scrape_time, country_from, country_to, CAST(min(total_price) AS DECIMAL(12,2)) AS price
  FROM offers WHERE total_price IS NOT NULL GROUP BY ALL
)
SELECT ';' AS sep, * FROM minima UNION ALL SELECT ',' AS sep, * FROM minima
"""


FILTER_BY_CONFIG_SQL = r"""
WITH legs AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT DISTINCT scrape_date, scrape_time, country_from, country_to, offer_id, direction, flight_date, airline,
           has_change, price, depart_time, depart_from, arrival_time, arrive_to FROM fare_legs)
),
e AS (
  SELECT config_id, match, k AS name, json_extract_string(body, '$."' || k || '"') AS value
  FROM filter_configs, unnest(json_keys(body)) AS t(k)
),
bad AS (
  SELECT DISTINCT config_id FROM e WHERE name NOT IN ('Scrap_date', 'Scrap_time', 'Country_from', 'Country_to',
    'Flight_id', 'Flight_date', 'Airline', 'Change', 'Price', 'There_back', 'Depart_hour', 'Depart_from',
    'Arrival_hour', 'Arrive_to', 'Journey_from', 'Journey_to')
),
act AS (
  SELECT *, regexp_extract(value, '^\s*(>=|<=|>|<)?\s*(-?\d+(\.\d+)?)\s*$', 1) AS op,
            TRY_CAST(regexp_extract(value, '^\s*(>=|<=|>|<)?\s*(-?\d+(\.\d+)?)\s*$', 2) AS DECIMAL(12,2)) AS num
  FROM e WHERE value <> 'None' AND config_id NOT IN (SELECT config_id FROM bad)
),
hits AS (
  SELECT a.config_id, l.rid, coalesce(CASE a.name
      WHEN 'Scrap_date' THEN strftime(l.scrape_date, '%Y-%m-%d') = a.value
      WHEN 'Scrap_time' THEN l.scrape_time = a.value
      WHEN 'Country_from' THEN l.country_from = a.value
      WHEN 'Country_to' THEN l.country_to = a.value
      WHEN 'Flight_id' THEN CAST(l.offer_id AS VARCHAR) = a.value
      WHEN 'Flight_date' THEN l.flight_date = a.value
      WHEN 'Airline' THEN l.airline = a.value
      WHEN 'Change' THEN CAST(l.has_change AS VARCHAR) = a.value
      WHEN 'There_back' THEN l.direction = a.value
      WHEN 'Depart_hour' THEN l.depart_time = a.value
      WHEN 'Depart_from' THEN l.depart_from = a.value
      WHEN 'Journey_from' THEN l.depart_from = a.value
      WHEN 'Arrival_hour' THEN l.arrival_time = a.value
      WHEN 'Arrive_to' THEN l.arrive_to = a.value
      WHEN 'Journey_to' THEN l.arrive_to = a.value
      WHEN 'Price' THEN CASE a.op WHEN '>' THEN l.price > a.num WHEN '<' THEN l.price < a.num
                                  WHEN '>=' THEN l.price >= a.num WHEN '<=' THEN l.price <= a.num
                                  ELSE l.price = a.num END
    END, false) AS ok
  FROM act a CROSS JOIN legs l
),
per AS (
  SELECT config_id, rid, bool_or(ok) AS any_ok, bool_and(ok) AS all_ok FROM hits GROUP BY ALL
),
cnt AS (
  SELECT c.config_id,
    CASE WHEN c.config_id IN (SELECT config_id FROM bad) THEN NULL
         WHEN c.match = 'any' THEN (SELECT count(*) FROM per p WHERE p.config_id = c.config_id AND p.any_ok)
         WHEN NOT EXISTS (SELECT 1 FROM act a WHERE a.config_id = c.config_id) THEN (SELECT count(*) FROM legs)
         ELSE (SELECT count(*) FROM per p WHERE p.config_id = c.config_id AND p.all_ok) END AS n_legs
  FROM filter_configs c
)
SELECT config_id, CASE WHEN config_id IN (SELECT config_id FROM bad) THEN 'error' ELSE 'ok' END AS status,
       CAST(n_legs AS BIGINT) AS n_legs
FROM cnt
"""


SNAPSHOT_COVERAGE_SQL = r"""
WITH routes AS (
  SELECT DISTINCT trim(country_from) AS country_from, trim(country_to) AS country_to FROM search_links
  WHERE regexp_replace(url, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') <> 'https://search.fares.example/'
),
seen AS (
  SELECT DISTINCT scrape_date, regexp_replace(scrape_time, '^(\d):', '0\1:') AS scrape_time, country_from, country_to
  FROM fare_legs
),
snaps AS (SELECT DISTINCT scrape_date, scrape_time FROM seen),
hit AS (SELECT s.scrape_date, s.scrape_time, count(*) AS n FROM seen s
        JOIN routes r USING (country_from, country_to) GROUP BY ALL),
extra AS (SELECT s.scrape_date, s.scrape_time, count(*) AS n FROM seen s
          ANTI JOIN routes r USING (country_from, country_to) GROUP BY ALL)
SELECT snaps.scrape_date, snaps.scrape_time, (SELECT count(*) FROM routes) AS n_routes_listed,
       coalesce(hit.n, 0) AS n_routes_scraped,
       CAST((SELECT count(*) FROM routes) - coalesce(hit.n, 0) AS BIGINT) AS n_routes_missing,
       coalesce(extra.n, 0) AS n_routes_unlisted
FROM snaps LEFT JOIN hit USING (scrape_date, scrape_time) LEFT JOIN extra USING (scrape_date, scrape_time)
"""


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, how many routes with a usable search link were scraped, missed, or scraped unlisted.

    The listed routes are the usable search links (a table of at most one row
    per route); each snapshot's scraped routes come from one aggregation of
    the legs, so missed scraper runs show as missing routes.
    """
    links = LK.usable_search_links(read_table(spark, data_dir, "search_links")).select(
        F.trim("country_from").alias("country_from"), F.trim("country_to").alias("country_to")).distinct()
    legs = legs_table(spark, data_dir)
    seen = legs.select("scrape_date", pad_time("scrape_time").alias("scrape_time"),
                       "country_from", "country_to").distinct()
    listed = links.agg(F.count(F.lit(1)).alias("n_routes_listed"))
    marked = seen.join(links.withColumn("_listed", F.lit(1)), ["country_from", "country_to"], "left")
    per_snap = marked.groupBy("scrape_date", "scrape_time").agg(
        F.count(F.col("_listed")).alias("n_routes_scraped"),
        F.count(F.when(F.col("_listed").isNull(), 1)).alias("n_routes_unlisted"))
    n = listed.first()[0]
    return per_snap.select(
        "scrape_date", "scrape_time", F.lit(n).cast("bigint").alias("n_routes_listed"), "n_routes_scraped",
        (F.lit(n) - F.col("n_routes_scraped")).cast("bigint").alias("n_routes_missing"), "n_routes_unlisted")
