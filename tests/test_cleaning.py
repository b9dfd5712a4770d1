"""Cleaning, coding and pairing on small hand-made CSV files and rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_fares, clean_trips
from ridewise.operators.encoding import encode_payment_types, fit_payment_codes
from ridewise.operators.joins import join_trips_fares
from ridewise.plans.cleaning import clean_trips_job, preview_clean_trips_job
from ridewise.schemas import CLEAN_FARE_COLUMNS, CLEAN_TRIP_COLUMNS
from ridewise.sources.files import read_fares_csv, read_trips_csv

# Made-up trip lines for the test: the first field names the case, and exactly
# the rows whose name starts with "keep" must survive cleaning.
TRIP_CSV = """medallion,hack_license,vendor_id,rate_code,store_and_fwd_flag,pickup_datetime,dropoff_datetime,passenger_count,trip_time_in_secs,trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude
keep_upper,H,CMT,6,Y,2013-01-05 10:00:00,2013-01-05 11:29:59,6,5399,21.99,-74,41,-74,41
keep_padded, H , CMT , 1 , Y , 2013-01-05 10:00:00 ,2013-01-05 10:10:00,1,600,2,-74,41,-74,41
keep_lower_y,H,CMT,1,y,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,-74,41,-74,41
keep_quoted_empty,H,CMT,1,"",2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,-74,41,-74,41
keep_implausible,H,CMT,-1,N,2013-01-05 10:00:00,2013-01-05 09:00:00,0,1,0.01,0,0,0,0
keep_extra_field,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,-74,41,-74,41,x
drop_distance_0,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,0,-74,41,-74,41
drop_rounds_to_22,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,21.9999999,-74,41,-74,41
drop_secs_0,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,0,2,-74,41,-74,41
drop_secs_5400,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,5400,2,-74,41,-74,41
drop_rate_7,H,CMT,7,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,-74,41,-74,41
drop_passengers_7,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,7,600,2,-74,41,-74,41
drop_vendor_case,H,cmt,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,-74,41,-74,41
drop_empty_flag,H,CMT,1,,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,-74,41,-74,41
drop_bad_time,H,CMT,1,N,05/01/2013,2013-01-05 10:10:00,1,600,2,-74,41,-74,41
drop_nan,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,NaN,41,-74,41
drop_short,H,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2,-74,41
"""

# Made-up fare lines for the test, named the same way.
FARE_CSV = """medallion, hack_license, vendor_id, pickup_datetime, payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
keep_zero_extras,H,CMT,2013-01-05 10:00:00,CSH,0.01,0,0,0,0,0.01
keep_upper,H,CMT,2013-01-05 10:00:00,CRD,79.99,0.5,0.5,9,0,89.99
keep_unreconciled,H,CMT,2013-01-05 10:00:00,CRD,10,0,0.5,500,0,11
keep_infinite_tip,H,CMT,2013-01-05 10:00:00,CRD,10,0,0.5,Inf,0,11
keep_text_null,H,CMT,2013-01-05 10:00:00,NULL,10,0,0.5,0,0,10.5
drop_null_token,H,CMT,2013-01-05 10:00:00,null,10,0,0.5,0,0,10.5
drop_fare_0,H,CMT,2013-01-05 10:00:00,CSH,0,0,0.5,0,0,0.5
drop_fare_80,H,CMT,2013-01-05 10:00:00,CSH,80,0,0.5,0,0,80.5
drop_surcharge,H,CMT,2013-01-05 10:00:00,CSH,10,-0.01,0.5,0,0,10.5
drop_tax,H,CMT,2013-01-05 10:00:00,CSH,10,0,-0.01,0,0,10.5
drop_tip,H,CMT,2013-01-05 10:00:00,CSH,10,0,0.5,-0.01,0,10.5
drop_tolls,H,CMT,2013-01-05 10:00:00,CSH,10,0,0.5,0,-0.01,10.5
drop_total_0,H,CMT,2013-01-05 10:00:00,CSH,10,0,0.5,0,0,0
drop_total_90,H,CMT,2013-01-05 10:00:00,CSH,10,0,0.5,0,0,90
drop_vendor,H,VTS,2013-01-05 10:00:00,CSH,10,0,0.5,0,0,10.5
drop_nan_tip,H,CMT,2013-01-05 10:00:00,CSH,10,0,0.5,NaN,0,10.5
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_trip_edge_rows(spark, scratch):
    df = clean_trips(read_trips_csv(spark, _write(scratch, "trips.csv", TRIP_CSV)))
    rows = {r["medallion"]: r for r in df.collect()}
    assert sorted(rows) == sorted(line.split(",")[0] for line in TRIP_CSV.splitlines()
                                  if line.startswith("keep"))
    assert df.columns == CLEAN_TRIP_COLUMNS
    flags = {m for m, r in rows.items() if r["store_and_fwd_flag_binary"] == 1}
    assert flags == {"keep_upper", "keep_padded"}
    assert rows["keep_padded"]["hack_license"] == "H"
    assert rows["keep_upper"]["pickup_datetime"] == dt.datetime(2013, 1, 5, 10, 0, 0)


def test_fare_edge_rows(spark, scratch):
    df = clean_fares(read_fares_csv(spark, _write(scratch, "fares.csv", FARE_CSV)))
    rows = {r["medallion"]: r for r in df.collect()}
    assert sorted(rows) == sorted(line.split(",")[0] for line in FARE_CSV.splitlines()
                                  if line.startswith("keep"))
    assert df.columns == CLEAN_FARE_COLUMNS
    assert rows["keep_text_null"]["payment_type"] == "NULL"
    assert rows["keep_infinite_tip"]["tip_amount"] == float("inf")


def test_cleaning_keeps_repeats_and_is_partition_independent(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    once = clean_trips(trips)
    doubled = clean_trips(trips.unionAll(trips).repartition(7))
    assert doubled.count() == 2 * once.count()
    assert doubled.exceptAll(once.unionAll(once)).count() == 0


def test_payment_codes_order_ties_by_label(spark):
    labels = ["z", "z", "z", "b", "b", "a", "a", "q"]
    fares = spark.createDataFrame([(x,) for x in labels], "payment_type string")
    codes = {r["payment_type"]: r["code"] for r in fit_payment_codes(fares).collect()}
    assert codes == {"z": 0, "a": 1, "b": 2, "q": 3}


@pytest.mark.parametrize("label", [None, "x"])
def test_payment_codes_reject_null_and_unseen(spark, label):
    fitted = fit_payment_codes(spark.createDataFrame([("z",), ("a",)], "payment_type string"))
    other = spark.createDataFrame([(label,)], "payment_type string")
    with pytest.raises(Exception, match="payment type without a fitted code"):
        encode_payment_types(other, fitted).collect()


def test_join_uses_the_whole_ride_key(spark):
    t0 = dt.datetime(2013, 1, 5, 10, 0, 0)
    t1 = dt.datetime(2013, 1, 5, 10, 0, 1)
    schema = "medallion string, hack_license string, pickup_datetime timestamp, v int"
    trips = spark.createDataFrame([("M1", "H1", t0, 1)], schema)
    fares = spark.createDataFrame([("M1", "H1", t0, 2), ("M2", "H1", t0, 3),
                                   ("M1", "H2", t0, 4), ("M1", "H1", t1, 5)], schema)
    assert join_trips_fares(trips, fares.withColumnRenamed("v", "w")).count() == 1


def test_cleaning_plan_is_one_pushed_down_stage(spark, sf0001, capsys):
    clean_trips(spark.read.parquet(f"{sf0001}/trips.parquet")).explain("formatted")
    clean_fares(spark.read.parquet(f"{sf0001}/fares.parquet")).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "PushedFilters: [GreaterThan(trip_distance,0.0), LessThan(trip_distance,22.0)" in plan
    assert "PushedFilters: [GreaterThan(fare_amount,0.0), LessThan(fare_amount,80.0)" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_shows_clean_trips(spark, scale):
    """The rows are clean trips, and none appears more often than in the table."""
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    shown = preview_clean_trips_job(spark, tables_dir)
    assert shown.count() == 5
    assert shown.exceptAll(clean_trips_job(spark, tables_dir)).isEmpty()
