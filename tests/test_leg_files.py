"""Delimited leg files: parsing, rejects and round trips through text."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from farelake.operators.legs import route_minima, stored_legs
from farelake.session import work_dir
from tests.rows import leg, legs_df


def _sample_legs(spark):
    # Made-up legs for the test; one empty flight date, one null price, one place with a no-break space.
    return legs_df(spark, [
        leg(1, "There", "21/06/19", "Corvo Air", 20, "07:00", "Warsaw WAW", "10:00", "Madrid MAD", 2),
        leg(1, "Back", "", "Corvo Air", None, "18:00", "Madrid MAD", "21:00", "Warsaw WAW", 3),
        leg(2, "There", "22/06/19", "Skyvale", 30.1, "7:00", "Warsaw WAW", "10:00", "Madrid MAD", 4),
        leg(2, "Back", "29/06/19", "Skyvale", 31, "17:00", "Madrid MAD", "20:00", "Warsaw WAW", 5),
    ])


def test_delimited_trips_and_links(spark, tmp_path):
    from farelake.sources.delimited import read_links, read_trips
    from farelake.schemas import TRIP_COLUMNS

    values = ["2019-05-14", "05:00", "Poland", "Spain", "3", "38", "7"] + ["Corvo Air", "Corvo Air", "none", "none"]
    values += ["20.00", "25.00", "0", "0"] + ["morning"] * 2 + ["none"] * 2 + ["A", "B", "none", "none"]
    values += ["evening"] * 2 + ["none"] * 2 + ["B", "A", "none", "none"] + ["45.00"]
    (tmp_path / "trips.txt").write_text(";".join(TRIP_COLUMNS) + "\n" + ";".join(values) + "\n")
    row = read_trips(spark, str(tmp_path / "trips.txt")).first()
    assert (row.scrape_hour, row.lead_days, str(row.full_price), row.airline2_there) == (5, 38, "45.00", "none")
    # A made-up link list for the test.
    (tmp_path / "links.txt").write_text("Poland;Spain;https://s.example/ps\n")
    assert read_links(spark, str(tmp_path / "links.txt")).count() == 1


def test_trip_lines_lose_nothing_and_name_bad_lines(spark, odd_dir):
    from farelake.session import work_dir
    from farelake.sources.delimited import read_trip_lines, write_trip_lines
    from farelake.sources.tables import read_table

    trips = read_table(spark, odd_dir, "fare_trips")
    texts = ["a;b", "%3B%25", "", "%00", "x\r\ny", None]
    made_up = trips.limit(1).crossJoin(spark.createDataFrame([(t,) for t in texts], "t string")).withColumn(
        "depart_from1_there", F.col("t")).select(*trips.columns)
    trips = trips.union(made_up)
    path = work_dir(spark, "test-trip-lines")
    write_trip_lines(trips, path)
    spark.createDataFrame([("a;b",), (";".join(["x"] * 32),)], "value string").write.mode("append").text(path)
    back = read_trip_lines(spark, path)
    good = back.where("reject_reason is null").select(*trips.columns)
    assert good.exceptAll(trips).count() == 0 and trips.exceptAll(good).count() == 0
    assert sorted(r[0] for r in back.where("reject_reason is not null").select("reject_reason").collect()) == [
        "unreadable scrape_date", "wrong number of fields"]
