"""Laws of the jobs whose output is not fixed: approximations, seeded splits and draws."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from farelake.operators.stats import lead_bin_stats
from farelake.plans import leg_reports, trip_jobs


def _con(data_dir):
    con = duckdb.connect()
    for t in ("fare_legs", "fare_trips"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def test_route_quartiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r.country_from, r.country_to): r for r in leg_reports.approx_route_price_quantiles(spark, data_dir).collect()}
    con = _con(data_dir)
    totals = {}
    for cf, ct, total in con.execute(leg_reports.OFFER_TOTALS_SQL.replace(
            "SELECT scrape_date, scrape_time, country_from, country_to, offer_id, n_legs,\n       CAST(total_price AS DECIMAL(22,2)) AS total_price\nFROM offers",
            "SELECT country_from, country_to, total_price FROM offers WHERE total_price IS NOT NULL")).fetchall():
        totals.setdefault((cf, ct), []).append(float(total))
    assert set(got) == set(totals)
    for route, values in totals.items():
        values.sort()
        n = len(values)
        row = got[route]
        assert row.n_offers == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == float(v)]
            assert ranks, (route, q, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_flights_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r.airline, r.scrape_date): r.n_flights
           for r in leg_reports.approx_distinct_flights_per_airline(spark, data_dir).collect()}
    exact = dict(((a, d), n) for a, d, n in _con(data_dir).execute(
        "SELECT trim(airline), scrape_date, count(DISTINCT (flight_date, depart_time, depart_from, arrive_to)) "
        "FROM fare_legs GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_random_split_share_and_repeatability(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = trip_jobs.random_split(spark, data_dir).collect()
    assert len(rows) >= 10000
    share = sum(r.set == "train" for r in rows) / len(rows)
    assert abs(share - 0.6) <= 0.02
    again = trip_jobs.random_split(spark, data_dir).collect()
    assert [r.set for r in rows] == [r.set for r in again]
