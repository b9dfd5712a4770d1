"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from ridewise.plans import (cleaning, drivers, overlaps, places, presence, quality, reports, rides, steps,
                            takings)

CASES = [
    (cleaning.clean_trips_job, cleaning.CLEAN_TRIPS_SQL),
    (cleaning.clean_fares_job, cleaning.CLEAN_FARES_SQL),
    (rides.build_rides_job, rides.BUILT_RIDES_SQL),
    (rides.read_rides_conformed_job, rides.RIDES_AS_STORED_SQL),
    (rides.export_rides_csv_job, rides.RIDES_AS_STORED_SQL),
    (rides.write_rides_by_month_job, rides.RIDES_WITH_PICKUP_MONTH_SQL),
    (rides.rebuild_month_rides_job, rides.REBUILT_MONTH_ONE_RIDES_SQL),
    (reports.monthly_revenue_job, reports.MONTHLY_REVENUE_SQL),
    (reports.hourly_demand_job, reports.HOURLY_DEMAND_SQL),
    (reports.tip_rate_by_payment_job, reports.TIP_RATE_BY_PAYMENT_SQL),
    (reports.speed_by_hour_job, reports.SPEED_BY_HOUR_SQL),
    (reports.fare_per_mile_by_rate_code_job, reports.FARE_PER_MILE_BY_RATE_CODE_SQL),
    (reports.passenger_count_mix_job, reports.PASSENGER_COUNT_MIX_SQL),
    (reports.store_forward_share_job, reports.STORE_FORWARD_SHARE_SQL),
    (reports.distance_histogram_job, reports.DISTANCE_HISTOGRAM_SQL),
    (reports.revenue_rollup_job, reports.REVENUE_ROLLUP_SQL),
    (reports.payment_mix_pivot_job, reports.PAYMENT_MIX_PIVOT_SQL),
    (reports.fare_percentiles_by_month_job, reports.FARE_PERCENTILES_BY_MONTH_SQL),
    (reports.rolling_7d_revenue_job, reports.ROLLING_7D_REVENUE_SQL),
    (reports.grouped_fare_stats_job, reports.GROUPED_FARE_STATS_SQL),
    (reports.top_rides_by_tip_job, reports.TOP_RIDES_BY_TIP_SQL),
    (drivers.driver_earnings_job, drivers.DRIVER_EARNINGS_SQL),
    (drivers.top_drivers_per_month_job, drivers.TOP_DRIVERS_PER_MONTH_SQL),
    (drivers.medallion_daily_activity_job, drivers.MEDALLION_DAILY_ACTIVITY_SQL),
    (drivers.medallion_driver_pairs_job, drivers.MEDALLION_DRIVER_PAIRS_SQL),
    (drivers.daily_active_cabs_job, drivers.DAILY_ACTIVE_CABS_SQL),
    (drivers.first_last_ride_per_driver_day_job, drivers.FIRST_LAST_RIDE_PER_DRIVER_DAY_SQL),
    (drivers.driver_monthly_rank_job, drivers.DRIVER_MONTHLY_RANK_SQL),
    (drivers.driver_idle_gaps_job, drivers.DRIVER_IDLE_GAPS_SQL),
    (drivers.driver_shifts_job, drivers.DRIVER_SHIFTS_SQL),
    (drivers.pickup_grid_counts_job, drivers.PICKUP_GRID_COUNTS_SQL),
    (drivers.top_od_flows_job, drivers.TOP_OD_FLOWS_SQL),
    (drivers.fleet_utilization_by_hour_job, drivers.FLEET_UTILIZATION_BY_HOUR_SQL),
    (overlaps.driver_double_bookings_job, overlaps.DRIVER_DOUBLE_BOOKINGS_SQL),
    (overlaps.shareable_trips_job, overlaps.SHAREABLE_TRIPS_SQL),
    (takings.trips_with_last_fare_job, takings.TRIPS_WITH_LAST_FARE_SQL),
    (presence.driver_retention_job, presence.DRIVER_RETENTION_SQL),
    (presence.active_cabs_any_period_job, presence.ACTIVE_CABS_ANY_PERIOD_SQL),
    (places.demand_change_points_job, places.DEMAND_CHANGE_POINTS_SQL),
    (quality.trip_rejection_reasons_job, quality.TRIP_REJECTION_REASONS_SQL),
    (quality.fare_rejection_reasons_job, quality.FARE_REJECTION_REASONS_SQL),
    (quality.trip_null_profile_job, quality.TRIP_NULL_PROFILE_SQL),
    (quality.fare_null_profile_job, quality.FARE_NULL_PROFILE_SQL),
    (quality.implausible_trips_job, quality.IMPLAUSIBLE_TRIPS_SQL),
    (quality.distance_plausibility_job, quality.DISTANCE_PLAUSIBILITY_SQL),
    (quality.fare_reconciliation_job, quality.FARE_RECONCILIATION_SQL),
    (quality.duplicate_trip_rows_job, quality.DUPLICATE_TRIP_ROWS_SQL),
    (quality.dedupe_trips_job, quality.DEDUPED_TRIPS_SQL),
    (quality.duplicate_fare_keys_job, quality.DUPLICATE_FARE_KEYS_SQL),
    (quality.unmatched_trips_job, quality.UNMATCHED_TRIPS_SQL),
    (quality.unmatched_fares_job, quality.UNMATCHED_FARES_SQL),
    (quality.match_rate_by_month_job, quality.MATCH_RATE_BY_MONTH_SQL),
    (quality.near_match_fares_job, quality.NEAR_MATCH_FARES_SQL),
    (quality.fare_vs_driver_average_job, quality.FARE_VS_DRIVER_AVERAGE_SQL),
    (quality.payment_type_index_job, quality.PAYMENT_TYPE_INDEX_SQL),
    (quality.encode_payment_types_job, quality.ENCODED_PAYMENT_TYPES_SQL),
    (quality.label_payment_types_job, quality.LABELED_PAYMENT_TYPES_SQL),
    (steps.scan_rides_parquet_job, steps.STORED_RIDES_SQL),
    (steps.filter_distance_job, steps.FILTER_DISTANCE_SQL),
    (steps.filter_duration_job, steps.FILTER_DURATION_SQL),
    (steps.filter_rate_code_job, steps.FILTER_RATE_CODE_SQL),
    (steps.filter_passengers_job, steps.FILTER_PASSENGERS_SQL),
    (steps.filter_vendor_job, steps.FILTER_VENDOR_SQL),
    (steps.filter_fare_job, steps.FILTER_FARE_SQL),
    (steps.filter_charges_job, steps.FILTER_CHARGES_SQL),
    (steps.filter_total_job, steps.FILTER_TOTAL_SQL),
    (steps.drop_incomplete_job, steps.COMPLETE_TRIPS_SQL),
    (steps.drop_columns_job, steps.TRIPS_WITHOUT_VENDOR_AND_FLAG_SQL),
    (steps.encode_flag_job, steps.TRIPS_WITH_FLAG_SQL),
    (steps.pickup_month_job, steps.RIDES_WITH_MONTH_SQL),
    (steps.join_trips_fares_job, steps.JOINED_TRIPS_FARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
