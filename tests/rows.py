"""Small hand-built inputs for unit tests; all values are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

LEG_SCHEMA = (
    "scrape_date date, scrape_time string, country_from string, country_to string, offer_id bigint, "
    "direction string, flight_date string, airline string, has_change int, price decimal(12,2), "
    "depart_time string, depart_from string, arrival_time string, arrive_to string, src_file string, "
    "line_no bigint"
)


def leg(offer_id, direction, flight_date, airline, price, dep, dep_from, arr, arr_to, line_no,
        scrape_date=datetime.date(2019, 5, 14), scrape_time="05:00", route=("Poland", "Spain"),
        has_change=0, src_file="scrape-00/2019-05-14.txt"):
    return (scrape_date, scrape_time, route[0], route[1], offer_id, direction, flight_date, airline, has_change,
            None if price is None else Decimal(str(price)), dep, dep_from, arr, arr_to, src_file, line_no)


def legs_df(spark, rows):
    return spark.createDataFrame(rows, LEG_SCHEMA)
