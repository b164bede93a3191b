"""Leg-level reports on hand-built offers: keys, ties, nulls and empty input."""

from __future__ import annotations

import datetime
from decimal import Decimal
from farelake.operators import legs as L
from tests.rows import leg, legs_df

D1, D2 = datetime.date(2019, 5, 14), datetime.date(2019, 5, 15)


def _rows():
    return [
        # offer 1 in two snapshots of the same day: never one offer
        leg(1, "There", "21/06/19", "A", 10, "07:00", "X", "09:00", "Y", 2, scrape_time="02:00"),
        leg(1, "Back", "28/06/19", "A", 10, "07:00", "Y", "09:00", "X", 3, scrape_time="02:00"),
        leg(1, "There", "21/06/19", "A", 30, "07:00", "X", "09:00", "Y", 4, scrape_time="11:00"),
        leg(1, "Back", "28/06/19", "A", 30, "07:00", "Y", "09:00", "X", 5, scrape_time="11:00"),
        # a second route tied with offer 1 at 02:00
        leg(2, "There", "22/06/19", "B", 5, "07:00", "X", "09:00", "Z", 6, scrape_time="2:00", route=("Poland", "Italy")),
        leg(2, "Back", "29/06/19", "B", 15, "07:00", "Z", "09:00", "X", 7, scrape_time="2:00", route=("Poland", "Italy")),
        # an offer with a missing price never counts as cheapest
        leg(3, "There", "22/06/19", "B", None, "07:00", "X", "09:00", "Z", 8, scrape_time="11:00", route=("Poland", "Italy")),
        leg(3, "Back", "29/06/19", "B", 1, "07:00", "Z", "09:00", "X", 9, scrape_time="11:00", route=("Poland", "Italy")),
        # next day, one route
        leg(1, "There", "21/06/19", "A", 12, "07:00", "X", "09:00", "Y", 2, scrape_time="02:00", scrape_date=D2,
            src_file="scrape-00/2019-05-15.txt"),
        leg(1, "Back", "28/06/19", "A", 12, "07:00", "Y", "09:00", "X", 3, scrape_time="02:00", scrape_date=D2,
            src_file="scrape-00/2019-05-15.txt"),
    ]


def test_offer_keys_and_null_totals(spark):
    stored = L.stored_legs(legs_df(spark, _rows()))
    totals = {(r.scrape_date, r.scrape_time, r.country_to, r.offer_id): r.total_price
              for r in L.offer_totals(stored).collect()}
    assert totals[(D1, "02:00", "Spain", 1)] == Decimal("20.00")
    assert totals[(D1, "11:00", "Spain", 1)] == Decimal("60.00")
    assert totals[(D1, "11:00", "Italy", 3)] is None
    assert totals[(D1, "02:00", "Italy", 2)] == Decimal("20.00")


def test_hot_flights_keep_ties_and_daily_deals_break_them(spark):
    stored = L.stored_legs(legs_df(spark, _rows()))
    hot = sorted((r.scrape_date, r.scrape_time, r.country_to, r.price)
                 for r in L.hot_flights(L.route_minima(stored)).collect())
    assert hot == [(D1, "02:00", "Italy", Decimal("20.00")), (D1, "02:00", "Spain", Decimal("20.00")),
                   (D1, "11:00", "Spain", Decimal("60.00")), (D2, "02:00", "Spain", Decimal("24.00"))]
    deals = {r.scrape_date: r.label for r in L.daily_best_deals(L.hot_flights(L.route_minima(stored)), 7).collect()}
    assert deals == {D1: "Poland - Italy", D2: "Poland - Spain"}
    assert [r.min_price for r in L.cheapest_per_snapshot(stored).where("scrape_time = '11:00'").collect()] == [
        Decimal("60.00")]


def test_cheapest_by_lead_day_and_legs(spark):
    stored = L.stored_legs(legs_df(spark, _rows()))
    rows = sorted((r.scrape_date, r.scrape_time, r.days, r.country_to)
                  for r in L.cheapest_by_lead_day(stored).collect())
    assert (D1, "02:00", 38, "Spain") in rows and (D1, "02:00", 39, "Italy") in rows
    cheapest = L.cheapest_legs(stored).collect()
    assert [(r.offer_id, r.price) for r in cheapest] == [(3, Decimal("1.00"))]


def test_layovers_wrap_past_midnight(spark):
    from farelake.operators.quality import connection_layovers

    rows = [
        leg(5, "There", "21/06/19", "A", 10, "22:00", "X", "23:30", "Hub", 2),
        leg(5, "There", "21/06/19", "B", 10, "0:45", "Hub", "03:00", "Y", 3),
        leg(6, "There", "21/06/19", "A", 10, "10:00", "X", "12:00", "Hub", 4),
        leg(6, "There", "21/06/19", "B", 10, "14:00", "Elsewhere", "16:00", "Y", 5),
    ]
    out = {r.place: r for r in connection_layovers(L.stored_legs(legs_df(spark, rows))).collect()}
    hub = out["Hub"]
    assert (hub.n_connections, hub.n_mismatched, hub.min_layover_minutes) == (2, 1, 75)
    assert hub.mean_layover_minutes == (75 + 120) / 2
