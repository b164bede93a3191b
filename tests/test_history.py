"""Offer ids mended on made-up lines: a reused id, a gap, a re-scrape."""

from __future__ import annotations

from farelake.operators.history import repair_offer_ids
from tests.rows import leg, legs_df


def _offer(offer_id, first_line, price, **more):
    return [leg(offer_id, "There", "21/06/19", "A ", price, "07:00", "X", "09:00", "Y", first_line, **more),
            leg(offer_id, "Back", "28/06/19", "A", price, "07:00", "Y", "09:00", "X", first_line + 1, **more)]


def test_offers_under_one_id_are_told_apart(spark):
    rows = [*_offer(5, 2, 10), *_offer(5, 4, 20),  # a reused id: a There leg right after a Back leg
            *_offer(5, 7, 10),  # the first offer scraped again
            *_offer(5, 10, 30, scrape_time="2:00"), *_offer(5, 10, 30, scrape_time="2:00")]  # an earlier snapshot, landed twice
    result = {r.line_no: (r.new_offer_id, r.leg_seq, r.airline) for r in repair_offer_ids(legs_df(spark, rows)).collect()}
    assert result == {10: (1, 1, "A"), 11: (1, 1, "A"), 2: (2, 1, "A"), 3: (2, 1, "A"), 4: (3, 1, "A"), 5: (3, 1, "A")}
