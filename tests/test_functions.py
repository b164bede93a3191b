"""Column expressions on hand-built values."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from farelake.functions import (
    daypart, hour_of, keyed_int, keyed_normal, keyed_uniform, lead_band_upper, lead_bin_label,
    lead_bin_start, pad_time, parse_flight_date, weekday_sunday0,
)


def test_dayparts_at_boundaries(spark):
    times = ["00:00", "5:59", "06:00", "11:30", "12:00", "17:59", "18:00", "23:59", "24:00", "xx:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(daypart("t")).collect()]
    assert got == ["night", "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   None, None, None]


def test_pad_time_and_hour(spark):
    df = spark.createDataFrame([("2:00",), ("02:00",), ("20:30",), ("",)], "t string")
    rows = df.select(pad_time("t"), hour_of("t")).collect()
    assert [tuple(r) for r in rows] == [("02:00", 2), ("02:00", 2), ("20:30", 20), ("", None)]


def test_flight_dates_are_strict(spark):
    df = spark.createDataFrame([("05/08/19",), ("31/02/19",), ("",), ("2019-06-01",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_flight_date("d")).collect()]
    assert got == [datetime.date(2019, 8, 5), None, None, None, None]


def test_calendar_lead_time_across_clock_change(spark):
    df = spark.createDataFrame([(datetime.date(2019, 3, 30), "01/04/19")], "s date, d string")
    assert df.select(F.datediff(parse_flight_date("d"), "s")).first()[0] == 2


def test_bins_and_bands(spark):
    leads = [-1, 0, 4, 5, 89, 90, 91]
    df = spark.createDataFrame([(x,) for x in leads], "d int")
    rows = df.select(lead_bin_start("d"), lead_bin_label(lead_bin_start("d")), lead_band_upper("d")).collect()
    assert [r[0] for r in rows] == [-5, 0, 0, 5, 85, 90, 90]
    assert [r[1] for r in rows] == ["-5--1", "0-4", "0-4", "5-9", "85-89", "90-94", "90-94"]
    assert [r[2] for r in rows] == [0, 0, 6, 6, 90, 90, 93]


def test_weekday_sunday_zero(spark):
    df = spark.createDataFrame([(datetime.date(2019, 5, 12),), (datetime.date(2019, 5, 14),)], "d date")
    assert [r[0] for r in df.select(weekday_sunday0("d")).collect()] == [0, 2]


def test_keyed_draws_repeat_and_stay_in_range(spark):
    df = spark.range(2000).select(F.col("id"))
    a = df.select(keyed_uniform(5, "x", "id").alias("u"), keyed_int(5, "i", 0, 10, "id").alias("k"),
                  keyed_normal(5, "n", "id").alias("z"))
    b = df.repartition(7).select("id", keyed_uniform(5, "x", "id").alias("u")).orderBy("id")
    rows = a.collect()
    assert all(0.0 < r.u < 1.0 for r in rows)
    assert {r.k for r in rows} == set(range(11))
    assert [r.u for r in rows] == [r.u for r in b.collect()]
    mean_z = sum(r.z for r in rows) / len(rows)
    assert abs(mean_z) < 0.1


def test_capped_bands(spark):
    df = spark.createDataFrame([(1,), (5,), (50,), (51,), (300,)], "d int")
    got = [r[0] for r in df.select(lead_band_upper("d", 5, cap=50)).collect()]
    assert got == [5, 5, 50, None, None]


def test_short_place_forms(spark):
    from farelake.functions import short_place

    # Made-up place names in the long scraped form and in the short form.
    rows = [("Vemoum VIAVemoum (Vemoum Central) VIA W2184",), ("Vemoum VIA",),
            ("Taki TMIOther (Taki Central) TMI W1",)]
    df = spark.createDataFrame(rows, "p string")
    assert [r[0] for r in df.select(short_place("p")).collect()] == [
        "Vemoum VIA", "Vemoum VIA", "Taki TMIOther (Taki Central) TMI W1"]
