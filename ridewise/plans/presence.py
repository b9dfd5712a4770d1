"""Which drivers and cabs were active when, from compact records instead of raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.columns import day_of
from ridewise.operators.sketches import GROUPS
from ridewise.plans.cleaning import with_clean_tables
from ridewise.sources.files import write_parquet
from ridewise.sources.tables import clean_trip_table
from ridewise.sources.workspace import new_work_dir


def driver_retention(trips: DataFrame, lg_k: int = 16) -> DataFrame:
    """For every pair of months: drivers of the earlier one that also drove in the later one, and that didn't.

    Each month keeps one theta sketch of its drivers, of at most 2^lg_k hashes.
    Sketches can be intersected and subtracted, so trips are read once however
    many pairs there are. Counts are exact up to about that many drivers; beyond, the
    standard error is 1 / sqrt(2^lg_k) of the drivers of both months, 0.4% by default.
    """
    # Sketches leave out empty text, hence the sign in front. They are merged per group of
    # tasks first, so that no task merges those of the whole scan.
    seen = trips.select(F.trunc(day_of(), "month").alias("month"), F.concat(F.lit("-"), "hack_license").alias("driver"),
                        F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("tasks"))
    sketches = (seen.groupBy("month", "tasks").agg(F.theta_sketch_agg("driver", lg_k).alias("drivers"))
                .groupBy("month").agg(F.theta_union_agg("drivers", lg_k).alias("drivers")))
    # Each month is sent to the months after it, up to the last one with trips.
    last = F.max("month").over(Window.partitionBy())
    later = F.explode(F.sequence(F.add_months("month", 1), "last", F.expr("INTERVAL 1 MONTH")))
    earlier = (sketches.withColumn("last", last).where(F.col("month") < F.col("last"))
               .select(F.col("month").alias("first_month"), F.col("drivers").alias("first_drivers"),
                       later.alias("later_month")))

    def drivers(sketch):
        return F.round(F.theta_sketch_estimate(sketch)).cast("long")

    return earlier.join(sketches.withColumnRenamed("month", "later_month"), "later_month").select(
        "first_month", "later_month", drivers(F.theta_intersection("first_drivers", "drivers")).alias("kept_drivers"),
        drivers(F.theta_difference("first_drivers", "drivers")).alias("lost_drivers"))


def daily_cab_records(trips: DataFrame) -> DataFrame:
    """Per day and earlier day: the cabs of that day that last worked on the earlier one; null for new cabs.

    At most one row per pair of days, whatever the number of cabs and trips. A
    cab counts in a span exactly on the first day it works there, which is the
    day whose last one before lies ahead of the span. So these rows suffice to
    count any span.
    """
    days = trips.select("medallion", day_of().alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("medallion").orderBy("day"))
    return days.withColumn("last_day", before).groupBy("day", "last_day").agg(F.count(F.lit(1)).alias("cabs"))


def cabs_in_every_period(records: DataFrame) -> DataFrame:
    """The exact number of different cabs in every span of days that starts and ends with trips.

    `records` are those of `daily_cab_records`: first_day, last_day, cabs.
    """
    # Days are numbered; there are as many as the calendar has.
    days = records.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    numbered = (records.join(days, "day").withColumnRenamed("number", "at")
                .join(days.select(F.col("day").alias("last_day"), F.col("number").alias("last")), "last_day", "left")
                .select("at", F.coalesce("last", F.lit(0)).alias("last"), "cabs"))
    # Cabs whose first day in a span is `at`, for each first day of the span up to it.
    firsts = days.select(F.col("number").alias("at"), F.explode(F.sequence(F.lit(0), F.col("number") - 1)).alias("last"))
    starting = (firsts.join(numbered, ["at", "last"], "left")
                .select("at", (F.col("last") + 1).alias("first"),
                        F.sum(F.coalesce("cabs", F.lit(0))).over(Window.partitionBy("at").orderBy("last")).alias("new")))
    spans = starting.select("first", "at", F.sum("new").over(Window.partitionBy("first").orderBy("at")).alias("cabs"))
    return (spans.join(days.select(F.col("number").alias("first"), F.col("day").alias("first_day")), "first")
            .join(days.select(F.col("number").alias("at"), F.col("day").alias("last_day")), "at")
            .select("first_day", "last_day", "cabs"))


def driver_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_retention(clean_trip_table(spark, tables_dir))


def active_cabs_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily records, then count all spans from them."""
    path = new_work_dir(spark, "daily-cab-records")
    write_parquet(daily_cab_records(clean_trip_table(spark, tables_dir)), path)
    return cabs_in_every_period(spark.read.parquet(path))


# Reference SQL (DuckDB dialect over tables registered under their names).

# Exact counts; the sketches stay within 3% of the drivers of both months.
DRIVER_RETENTION_SQL = with_clean_tables("""
, d AS (SELECT DISTINCT hack_license, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month FROM clean_trips),
m AS (SELECT DISTINCT month FROM d)
SELECT a.month AS first_month, b.month AS later_month,
       (SELECT count(*) FROM d x JOIN d y USING (hack_license) WHERE x.month = a.month AND y.month = b.month)
         AS kept_drivers,
       (SELECT count(*) FROM d x WHERE x.month = a.month) - (SELECT count(*) FROM d x JOIN d y USING (hack_license)
         WHERE x.month = a.month AND y.month = b.month) AS lost_drivers
FROM m a JOIN m b ON a.month < b.month
""")

ACTIVE_CABS_ANY_PERIOD_SQL = with_clean_tables("""
, d AS (SELECT DISTINCT medallion, CAST(pickup_datetime AS DATE) AS day FROM clean_trips),
days AS (SELECT DISTINCT day FROM d)
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT d.medallion) AS cabs
FROM days a JOIN days b ON a.day <= b.day JOIN d ON d.day BETWEEN a.day AND b.day
GROUP BY ALL
""")
