"""Saved JSON leg filters."""

from __future__ import annotations

import json

import pytest

from farelake.operators import filters as FL
from tests.rows import leg, legs_df


def _legs(spark):
    return legs_df(spark, [
        leg(1, "There", "21/06/19", "Corvo Air", 20, "07:00", "A", "10:00", "B", 2),
        leg(1, "Back", "28/06/19", "Corvo Air", 65, "18:00", "B", "21:00", "A", 3),
        leg(2, "There", "22/06/19", "Skyvale", 40, "07:00", "A", "10:00", "C", 4),
        leg(2, "Back", "29/06/19", "Skyvale", None, "17:00", "C", "20:00", "A", 5),
    ])


def _body(**active):
    body = {k: "None" for k in FL.FILTER_COLUMNS}
    body.update(active)
    return json.dumps(body)


@pytest.mark.parametrize("match,active,expected", [
    ("any", {}, 0),
    ("all", {}, 4),
    ("any", {"There_back": "Back", "Depart_from": "A"}, 4),
    ("all", {"There_back": "Back", "Depart_from": "B"}, 1),
    ("all", {"Price": ">30"}, 2),
    ("all", {"Price": "<=40"}, 2),
    ("all", {"Price": "20"}, 1),
    ("all", {"Flight_id": "2", "Journey_to": "C"}, 1),
    ("any", {"Scrap_date": "2019-05-14"}, 4),
])
def test_filter_counts(spark, match, active, expected):
    assert FL.filter_by_config(_legs(spark), _body(**active), match).count() == expected


def test_unknown_name_is_an_error(spark):
    rows = FL.count_by_configs(_legs(spark), [(1, "any", '{"Bogus": "1"}'), (2, "all", _body())])
    assert rows == [(1, "error", None), (2, "ok", 4)]
