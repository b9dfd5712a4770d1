"""Results do not depend on the session time zone: calendar parts and CSV times are UTC."""

from __future__ import annotations

import pytest

from ridewise.plans import drivers, feeds, reports


@pytest.mark.parametrize("job", [reports.monthly_revenue_job, reports.rolling_7d_revenue_job,
                                 drivers.daily_active_cabs_job, feeds.parse_trip_lines_job,
                                 feeds.late_trip_rows_job])
def test_same_result_in_new_york_session(spark, sf0001, job):
    utc = sorted(job(spark, sf0001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
