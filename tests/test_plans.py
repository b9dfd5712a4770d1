"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from ridewise.plans import drivers, quality, reports, rides, routes
from ridewise.sources.tables import clean_trip_table, table


@pytest.fixture
def static_plans(spark):
    """Plans as planned for large inputs: no size-based broadcast, no runtime re-planning."""
    old = {k: spark.conf.get(k) for k in ["spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.enabled"]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_top_k_limits_each_task_before_the_shuffle(spark, sf0001, static_plans, capsys):
    plan = _plan(drivers.top_drivers_per_month_job(spark, sf0001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_overall_top_k_ranks_values_and_not_rows(spark, sf0001, static_plans, capsys):
    for df in [reports.top_rides_by_tip_job(spark, sf0001), drivers.top_od_flows_job(spark, sf0001)]:
        assert "TakeOrderedAndProject" in _plan(df, capsys)


def test_ride_join_is_sort_merge_on_the_full_key(spark, sf0001, static_plans, capsys):
    # Between the sizes of the payment code table and the ride tables.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    built = rides.build_rides(table(spark, sf0001, "trips"), table(spark, sf0001, "fares"))
    plan = _plan(built, capsys)
    assert "SortMergeJoin [medallion" in plan and "pickup_datetime" in plan
    # The payment code table is small on disk, so Spark broadcasts it.
    assert "BroadcastHashJoin [payment_type" in plan


def test_shift_windows_shuffle_the_trips_once(spark, sf0001, static_plans, capsys):
    plan = _plan(drivers.driver_shifts_job(spark, sf0001), capsys)
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # No exchange hashes whole trip rows (as a plain distinct would)...
    assert not [k for k in keys if "store_and_fwd_flag_binary" in k]
    # ...and the trip rows are shuffled once, by driver and time bucket; later
    # references to that shuffle are reuses of the same exchange.
    assert len(set(re.findall(r"Exchange hashpartitioning\(hack_license#\d+, __bucket#\d+L, \d+\), "
                              r"REPARTITION_BY_COL", plan))) == 1
    # What came before each bucket is joined back once.
    assert plan.count("SortMergeJoin") == 1


def test_shift_cells_shuffle_the_trips_once(spark, sf0001, static_plans, capsys):
    plan = _plan(routes.shift_cells(clean_trip_table(spark, sf0001)), capsys)
    assert len(set(re.findall(r"REPARTITION_BY_COL, \[plan_id=\d+\]", plan))) == 1
    # Besides the trips, only what came before each bucket goes to the drivers and back, and the cells to the shifts.
    assert plan.count("ENSURE_REQUIREMENTS") == 3 and plan.count("SortMergeJoin") == 1


def test_match_rate_joins_the_key_aggregates_without_reshuffling(spark, sf0001, static_plans,
                                                                 capsys):
    plan = _plan(quality.match_rate_by_month_job(spark, sf0001), capsys)
    keyed = [line for line in plan.splitlines()
             if "Exchange hashpartitioning(medallion" in line]
    assert len(keyed) == 2
