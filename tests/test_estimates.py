"""Sketches and samples against exact answers, including a key holding a third of the rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridewise.operators.sketches import heavy_hitters
from ridewise.plans import drivers, estimates, reports
from ridewise.functions.columns import month_of


def test_heavy_hitters_bounds_with_hot_key(spark):
    # Made-up items: one holds a third of all rows, the rest a long tail.
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 5000).cast("int").alias("a")).repartition(6)
    got = {r["item"]: r["est_count"] for r in heavy_hitters(df, F.col("a"), 0.005).collect()}
    exact = {r["a"]: r["c"] for r in df.groupBy("a").agg(F.count("*").alias("c")).collect()}
    for key, c in exact.items():
        if c >= 0.005 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.004 * n
        assert abs(exact[key] - est) <= 0.001 * n
    assert -1 in got


def test_heavy_pickup_cells_at_scale(spark, sf001):
    got = {(r.cell_lon, r.cell_lat): r.est_pickups
           for r in estimates.approx_heavy_pickup_cells_job(spark, sf001).collect()}
    exact = {(r.cell_lon, r.cell_lat): r.pickups
             for r in drivers.pickup_grid_counts_job(spark, sf001).collect()}
    n = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.005 * n} <= set(got)
    assert all(exact[k] >= 0.004 * n and abs(exact[k] - e) <= 0.001 * n for k, e in got.items())


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = estimates.approx_daily_distinct_cabs_job(spark, sf001)
    exact = drivers.daily_active_cabs_job(spark, sf001)
    rows = got.join(exact.withColumnRenamed("trips", "exact_trips"), "day").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.trips == r.exact_trips
        assert abs(r.est_cabs - r.cabs) <= round(0.05 * r.cabs)
        assert abs(r.est_drivers - r.drivers) <= round(0.05 * r.drivers)


def test_approx_quantiles_rank_error(spark, sf001):
    rides = spark.read.parquet(f"{sf001}/rides.parquet").where(
        "pickup_datetime IS NOT NULL AND total_amount IS NOT NULL").withColumn("month", month_of())
    values = {}
    for r in rides.select("month", "total_amount").collect():
        values.setdefault(r.month, []).append(r.total_amount)
    for r in reports.approx_fare_quantiles_job(spark, sf001).collect():
        vals = sorted(values[r.month])
        n = len(vals)
        assert r.rides == n
        for p, q in [(0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_stratified_sample_laws(spark, sf001):
    rides = spark.read.parquet(f"{sf001}/rides.parquet")
    sample = reports.stratified_ride_sample_job(spark, sf001)
    again = reports.stratified_ride_sample_job(spark, sf001)
    assert sample.exceptAll(again).count() == 0
    base = rides.where("pickup_datetime IS NOT NULL").withColumn("month", month_of())
    assert sample.exceptAll(base).count() == 0
    sizes = {r.month: r.c for r in sample.groupBy("month").agg(F.count("*").alias("c")).collect()}
    for r in base.groupBy("month").agg(F.count("*").alias("n")).collect():
        expect = 0.01 * r.n
        assert abs(sizes.get(r.month, 0) - expect) <= 4 * math.sqrt(expect) + 2
