"""Physical plan shape: no Python evaluation, pruned scans, pushed filters, no Cartesian products."""

from __future__ import annotations

import os

import pytest

from farelake.operators.legs import stored_legs
from farelake.plans import history_jobs, leg_reports, model_jobs, source_jobs, trip_jobs
from farelake.plans.common import legs_table
from farelake.sources.store import snapshot_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = leg_reports.cheapest_leg_by_direction(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "airline" not in read_schema and "price" in read_schema


def test_parameters_reach_the_scan(spark, data_root):
    df = leg_reports.parameterised_flight_sql(spark, os.path.join(data_root, "sf0.001"))
    pushed = _plan(df).split("PushedFilters: ")[1].split("]")[0]
    assert "country_from" in pushed and "direction" in pushed


def test_trips_fold_in_two_shuffles(spark, data_root):
    plan = _plan(trip_jobs.build_trip_table(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2


def test_feature_codes_are_joined_once(spark, data_root):
    plan = _plan(model_jobs.route_feature_vectors(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Join") == 1


def test_copies_are_removed_after_legs_are_dealt_out(spark, data_root):
    legs = legs_table(spark, os.path.join(data_root, "sf0.001"))
    for with_location in (False, True):
        plan = _plan(stored_legs(legs, with_location=with_location))
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_combined_flights_are_not_sorted_for_their_minimum(spark, data_root):
    plan = _plan(trip_jobs.self_transfer_journeys(spark, os.path.join(data_root, "sf0.001")))
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "first_price" in line]


def test_offers_are_mended_within_snapshot_and_route(spark, data_root):
    plan = _plan(history_jobs.repair_offer_ids(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange" in plan and "hashpartitioning(src_file" not in plan and "content" not in plan


def test_a_batch_is_dealt_out_once_for_the_store(spark, data_root):
    assert _plan(snapshot_rows(legs_table(spark, os.path.join(data_root, "sf0.001")))).count("Exchange") == 1


@pytest.mark.parametrize("job", ["place_name_forms", "fare_drop_alerts", "flight_price_changes"])
def test_leg_reports_group_nothing_where_legs_are_read(spark, data_root, job):
    plan = _plan(getattr(leg_reports, job)(spark, os.path.join(data_root, "sf0.001")))
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]


@pytest.mark.parametrize("job", ["place_name_forms", "fare_drop_alerts", "flight_price_changes"])
def test_legs_are_dealt_out_without_being_held_where_they_are_read(spark, data_root, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        plan = _plan(getattr(leg_reports, job)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    first = plan[plan.rindex("Exchange"):].splitlines()[0]
    assert ", 200), REPARTITION_BY_NUM" in first


@pytest.mark.parametrize("job", ["place_name_forms", "fare_drop_alerts", "flight_price_changes"])
def test_few_shuffle_partitions_do_not_make_large_shares_of_legs(spark, data_root, job):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 200
    plan = _plan(getattr(leg_reports, job)(spark, os.path.join(data_root, "sf0.001")))
    first = plan[plan.rindex("Exchange"):].splitlines()[0]
    assert ", 200), REPARTITION_BY_NUM" in first


@pytest.mark.parametrize("job", ["fare_drop_alerts", "flight_price_changes"])
def test_prices_of_a_flight_are_compared_in_shares_that_are_not_merged(spark, data_root, job):
    plan = _plan(getattr(leg_reports, job)(spark, os.path.join(data_root, "sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 2 and all("REPARTITION_BY_NUM" in line for line in exchanges)


def test_filters_count_legs_dealt_out_before_copies_are_removed(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(source_jobs.FL, "count_by_configs", lambda legs, configs: seen.append(_plan(legs)) or [])
    source_jobs.filter_by_config(spark, os.path.join(data_root, "sf0.001"))
    assert "Aggregate" in seen[0] and "Aggregate" not in seen[0][seen[0].rindex("Exchange"):]
