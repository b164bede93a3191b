"""The snapshot leg store, distributed row numbering and the link list."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from farelake.operators import links as LK
from farelake.operators.ordering import global_row_number
from farelake.session import work_dir
from farelake.sources import store as ST
from tests.rows import leg, legs_df


def test_store_takes_each_snapshot_once_and_reruns_add_nothing(spark):
    day2 = "scrape-00/2019-05-15.txt"
    rows = [
        leg(1, "There", "21/06/19", "A", 10, "07:00", "X", "09:00", "Y", 2, scrape_time="2:00"),
        leg(1, "Back", "28/06/19", "A", 11, "07:00", "Y", "09:00", "X", 3, scrape_time="02:00"),
        # re-scrape of the same group further down the same file
        leg(1, "Back", "28/06/19", "A", 11, "07:00", "Y", "09:00", "X", 30, scrape_time="02:00"),
        # the same line loaded twice
        leg(2, "There", "21/06/19", "B", 12, "08:00", "X", "10:00", "Y", 4),
        leg(2, "There", "21/06/19", "B", 12, "08:00", "X", "10:00", "Y", 4),
        # the same snapshot and route again in a later file
        leg(1, "There", "21/06/19", "A", 10, "07:00", "X", "09:00", "Y", 5, scrape_time="02:00", src_file=day2),
        leg(9, "There", "22/06/19", "C", 13, "08:00", "X", "10:00", "Y", 6, scrape_time="20:00", src_file=day2,
            scrape_date=datetime.date(2019, 5, 15)),
    ]
    legs = legs_df(spark, rows)
    path = work_dir(spark, "test-store")
    ST.append_snapshot_legs(legs, path)
    first = sorted(tuple(r) for r in ST.read_store(spark, path).collect())
    assert [(r[0].split("/")[-1], r[1]) for r in first] == [
        ("2019-05-14.txt", 2), ("2019-05-14.txt", 3), ("2019-05-14.txt", 4), ("2019-05-15.txt", 6)]
    assert all(r[3] in ("02:00", "05:00", "20:00") for r in first)
    ST.append_snapshot_legs(legs, path)
    assert sorted(tuple(r) for r in ST.read_store(spark, path).collect()) == first


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(9)
    out = global_row_number(df, [F.col("v")], "rn", total="n").collect()
    assert sorted(r.rn for r in out) == list(range(1, 1001))
    assert all(r.rn == r.v + 1 and r.n == 1000 for r in out)


def test_row_numbers_hold_with_columns_outside_the_order(spark, tmp_path):
    rows = spark.range(0, 300_000, numPartitions=7).select(
        F.xxhash64("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    global_row_number(rows, [F.col("v")], "rn").write.parquet(str(tmp_path / "numbered"))
    numbered = spark.read.parquet(str(tmp_path / "numbered"))
    assert numbered.agg(F.count_distinct("rn"), F.min("rn"), F.max("rn")).first()[:] == (300_000, 1, 300_000)
    by_number = numbered.select(F.max(F.struct("rn", "v")).alias("last"), F.min(F.struct("rn", "v")).alias("first"))
    ends = by_number.first()
    assert (ends["first"].v, ends["last"].v) == rows.agg(F.min("v"), F.max("v")).first()[:]


def test_shards_and_links(spark):
    # Made-up search URLs for the test.
    home = LK.HOME_URL
    rows = [("A", "A", "https://s.example/a\n"), ("A", "B", home + "\n"), ("A", "B", "https://s.example/ab"),
            ("B", "A", "https://s.example/ba"), ("B", "B", " https://s.example/bb "), ("B", "B", " https://s.example/bb ")]
    links = spark.createDataFrame(rows, "country_from string, country_to string, url string")
    usable = sorted(tuple(r) for r in LK.usable_search_links(links).collect())
    assert usable == [("A", "A", "https://s.example/a"), ("A", "B", "https://s.example/ab"),
                      ("B", "A", "https://s.example/ba"), ("B", "B", "https://s.example/bb")]
    matrix = {(r.country_from, r.country_to): r.has_link for r in LK.route_matrix(links).collect()}
    assert len(matrix) == 4 and all(matrix.values())
    shards = sorted((r.row_number, r.shard) for r in LK.shard_routes(links, n=2).collect())
    assert shards == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 1)]


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys):
    import os

    from farelake.__main__ import main
    from farelake.plans.catalog import jobs

    assert {"hot_flights_report", "build_trip_table", "stream_route_minima"} <= set(jobs())
    main(["--list"])
    assert "hot_flights_report:" in capsys.readouterr().out
    out = os.path.join(work_dir(spark, "test-cli"), "hot")
    main(["hot_flights_report", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_command_line_keeps_the_session_settings(spark, data_root, capsys):
    import os

    from farelake.__main__ import main

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        main(["usable_search_links", os.path.join(data_root, "sf0.001"), "--show", "1"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_lines_with_a_text_in_neighbouring_columns_stay_apart(spark):
    """Two lines that differ only in which of two columns is empty are different lines, also after a restart."""
    first = leg(1, "There", "21/06/19", "A", 10, "07:00", None, "09:00", "Y", 2, scrape_time="02:00")
    second = leg(1, "There", "21/06/19", "A", 10, None, "07:00", "09:00", "Y", 3, scrape_time="02:00")
    path = work_dir(spark, "test-store")
    ST.append_snapshot_legs(legs_df(spark, [first]), path)
    ST.append_snapshot_legs(legs_df(spark, [first, second]), path)
    assert sorted(r.line_no for r in ST.read_store(spark, path).collect()) == [2, 3]


def test_staged_tables_go_with_their_block(spark):
    """Only what was staged within a block is removed at its end, also after an error."""
    kept = ST.staged(spark.range(3), "kept")
    try:
        with ST.temporary_tables(spark):
            inner = ST.staged(kept, "inner")
            with ST.temporary_tables(spark):
                innermost = ST.staged(inner, "innermost")
            assert inner.count() == 3 and not ST.path_exists(spark, innermost.inputFiles()[0])
            raise ValueError
    except ValueError:
        pass
    assert kept.count() == 3 and not ST.path_exists(spark, inner.inputFiles()[0])
