"""Folding legs into trips on hand-built offers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from farelake.operators.legs import offer_totals, stored_legs
from farelake.operators.trips import build_trips, build_trips_with_rejects, fold_journeys
from tests.rows import leg, legs_df


def _offers():
    return [
        # 1: direct both ways
        leg(1, "There", "21/06/19", "Corvo Air", 20, "07:00", "Warsaw WAW", "10:00", "Madrid MAD", 2),
        leg(1, "Back", "28/06/19", "Corvo Air", 25, "18:00", "Madrid MAD", "21:00", "Warsaw WAW", 3),
        # 2: connecting both ways; second outbound leg past midnight, flag stale on the return
        leg(2, "There", "21/06/19", "Skyvale ", 10, "22:00", "Warsaw WAW", "23:30", "Berlin BER", 4, has_change=1),
        leg(2, "There", "21/06/19", "Azurline", 12, "00:30", "Berlin BER", "03:00", "Madrid MAD", 5, has_change=1),
        leg(2, "Back", "30/06/19", "Skyvale", 11, "06:00", "Madrid MAD", "08:00", "Rome FCO", 6, has_change=1),
        leg(2, "Back", "30/06/19", "Skyvale", 13, "12:00", "Rome FCO", "14:00", "Warsaw WAW", 7, has_change=1),
        # 3: one-way
        leg(3, "There", "22/06/19", "Corvo Air", 30, "07:00", "Warsaw WAW", "10:00", "Madrid MAD", 8),
        # 4: three outbound legs (a reused id)
        leg(4, "There", "23/06/19", "A", 1, "01:00", "X", "02:00", "Y", 9),
        leg(4, "There", "23/06/19", "A", 1, "03:00", "Y", "04:00", "Z", 10),
        leg(4, "There", "23/06/19", "A", 1, "05:00", "Z", "06:00", "W", 11),
        leg(4, "Back", "25/06/19", "A", 1, "05:00", "W", "06:00", "X", 12),
        # 5: unreadable outbound date
        leg(5, "There", "31/02/19", "A", 5, "01:00", "X", "02:00", "Y", 13),
        leg(5, "Back", "03/03/19", "A", 5, "01:00", "Y", "02:00", "X", 14),
        # 1 again: an exact copy and a re-scrape further down the file
        leg(1, "There", "21/06/19", "Corvo Air", 20, "07:00", "Warsaw WAW", "10:00", "Madrid MAD", 2),
        leg(1, "Back", "28/06/19", "Corvo Air", 25, "18:00", "Madrid MAD", "21:00", "Warsaw WAW", 40),
    ]


def test_trip_rows_and_rejects(spark):
    legs = legs_df(spark, _offers())
    out = {r.offer_id: r for r in build_trips_with_rejects(legs).collect()}
    assert out[1].reject_reason is None and out[2].reject_reason is None
    assert out[3].reject_reason.startswith("not one outbound")
    assert out[4].reject_reason == "journey over two legs"
    assert out[5].reject_reason == "unreadable flight date"
    t1, t2 = out[1], out[2]
    assert (t1.lead_days, t1.stay_days, t1.scrape_hour, t1.full_price) == (38, 7, 5, Decimal("45.00"))
    assert t1.airline2_there is None and t1.price2_back is None
    assert (t1.depart_part1_there, t1.arrival_part1_back) == ("morning", "evening")
    assert t2.airline1_there == "Skyvale" and t2.airline2_there == "Azurline"
    assert (t2.arrive_to1_there, t2.depart_from2_there, t2.arrive_to2_back) == ("Berlin BER", "Berlin BER", "Warsaw WAW")
    assert t2.depart_part2_there == "night" and t2.full_price == Decimal("46.00")


def test_trip_totals_equal_leg_totals(spark):
    legs = legs_df(spark, _offers())
    trips = build_trips(legs)
    totals = offer_totals(stored_legs(legs)).select("offer_id", "total_price")
    joined = trips.join(totals, "offer_id").where(F.col("full_price") != F.col("total_price"))
    assert joined.count() == 0


def test_same_result_under_shuffled_input(spark):
    legs = legs_df(spark, _offers())
    a = sorted(tuple(r) for r in build_trips(legs).collect())
    b = sorted(tuple(r) for r in build_trips(legs.repartition(5).orderBy(F.rand(3))).collect())
    assert a == b


def test_fold_keeps_first_and_last_leg(spark):
    legs = legs_df(spark, _offers())
    j = {(r.offer_id, r.direction): r for r in fold_journeys(stored_legs(legs, trim_airline=True)).collect()}
    assert (4, "There") not in j
    assert j[(2, "There")].airline1 == "Skyvale" and j[(2, "There")].depart_from2 == "Berlin BER"
    assert j[(1, "Back")].airline2 is None
