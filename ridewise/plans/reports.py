"""Finance and operations reports over the joined ride table.

Every report is one partially aggregated pass over `rides`: the shuffle moves
one row per group per task, so a hot month or code costs no more than a cold
one. Sums and means are taken in double precision over the 32-bit values.
Windows run only on the already aggregated rows (days, months, codes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.columns import day_of, hour_of, iso_day_of_week, month_of
from ridewise.operators.analytics import grouped_stats, money_sum, top_values_with_ties
from ridewise.schemas import RIDE_COLUMNS
from ridewise.sources.tables import table

MONEY = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]


def _complete(rides: DataFrame, used: list[str]) -> DataFrame:
    """Leave out rows with a NULL in a column the report uses.

    Not `na.drop`, which would also drop NaN values; those stay and carry into sums.
    """
    cond = F.lit(True)
    for c in used:
        cond = cond & F.col(c).isNotNull()
    return rides.where(cond)


def _mean(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


def monthly_revenue(rides: DataFrame) -> DataFrame:
    """Rides and the sum of each money component per pickup month."""
    names = ["fare_sum", "surcharge_sum", "tax_sum", "tip_sum", "tolls_sum", "total_sum"]
    df = _complete(rides, ["pickup_datetime", *MONEY]).withColumn("month", month_of())
    return df.groupBy("month").agg(
        F.count(F.lit(1)).alias("rides"),
        *[money_sum(c).alias(n) for c, n in zip(MONEY, names)])


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Rides, mean duration and mean distance per ISO weekday and pickup hour."""
    df = _complete(rides, ["pickup_datetime", "trip_time_in_secs", "trip_distance"])
    return (df.groupBy(iso_day_of_week().alias("day_of_week"), hour_of().alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 _mean("trip_time_in_secs").alias("avg_trip_secs"),
                 _mean("trip_distance").alias("avg_distance")))


def tip_rate_by_payment(rides: DataFrame) -> DataFrame:
    """Share of rides tipped and tip relative to fare per payment code."""
    df = _complete(rides, ["payment_type_encoded", "tip_amount", "fare_amount"])
    tip, fare = F.col("tip_amount").cast("double"), F.col("fare_amount").cast("double")
    return df.groupBy("payment_type_encoded").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(tip > 0, 1)).alias("tipped_rides"),
        F.avg(F.when(fare > 0, tip / fare)).alias("avg_tip_rate"),
        F.try_divide(F.sum(tip), F.sum(fare)).alias("tip_share"))


def speed_by_hour(rides: DataFrame) -> DataFrame:
    """Mean and pooled travel speed (mph) per pickup hour."""
    df = _complete(rides, ["pickup_datetime", "trip_time_in_secs", "trip_distance"]).where(
        (F.col("trip_time_in_secs") > 0) & (F.col("trip_distance") > 0))
    miles_x3600 = F.col("trip_distance").cast("double") * 3600
    return df.groupBy(hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(miles_x3600 / F.col("trip_time_in_secs")).alias("avg_mph"),
        (F.sum(miles_x3600) / F.sum(F.col("trip_time_in_secs").cast("double"))).alias("overall_mph"))


def fare_per_mile_by_rate_code(rides: DataFrame) -> DataFrame:
    """Mean fare, mean fare per mile and pooled fare per mile per rate code."""
    df = _complete(rides, ["rate_code", "fare_amount", "trip_distance"]).where(
        F.col("trip_distance") > 0)
    fare, miles = F.col("fare_amount").cast("double"), F.col("trip_distance").cast("double")
    return df.groupBy("rate_code").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(fare).alias("avg_fare"),
        F.avg(fare / miles).alias("avg_fare_per_mile"),
        (F.sum(fare) / F.sum(miles)).alias("pooled_fare_per_mile"))


def passenger_count_mix(rides: DataFrame) -> DataFrame:
    """Rides per month and passenger count, with the share of the month's rides."""
    df = _complete(rides, ["pickup_datetime", "passenger_count"])
    counts = df.groupBy(month_of().alias("month"), "passenger_count").agg(
        F.count(F.lit(1)).alias("rides"))
    month_total = F.sum("rides").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("rides") / month_total)


def store_forward_share(rides: DataFrame) -> DataFrame:
    """Monthly rides, rides stored and forwarded later, and their share."""
    df = _complete(rides, ["pickup_datetime", "store_and_fwd_flag_binary"])
    return (df.groupBy(month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count(F.when(F.col("store_and_fwd_flag_binary") == 1, 1)).alias("stored_rides"))
            .withColumn("share", F.col("stored_rides") / F.col("rides")))


def distance_histogram(rides: DataFrame) -> DataFrame:
    """Rides, mean fare and mean total per whole-mile distance band."""
    df = _complete(rides, ["trip_distance", "fare_amount", "total_amount"])
    return df.groupBy(F.floor(F.col("trip_distance").cast("double")).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("rides"),
        _mean("fare_amount").alias("avg_fare"),
        _mean("total_amount").alias("avg_total"))


def revenue_rollup(rides: DataFrame) -> DataFrame:
    """Revenue by month, payment code and rate code with subtotals and a grand total.

    level 0 is the finest grouping; each higher level drops the last key.
    """
    df = _complete(rides, ["pickup_datetime", "payment_type_encoded", "rate_code", "total_amount"])
    return (df.withColumn("month", month_of())
            .rollup("month", "payment_type_encoded", "rate_code")
            .agg(F.bit_count(F.grouping_id()).cast("int").alias("level"),
                 F.count(F.lit(1)).alias("rides"),
                 money_sum("total_amount").alias("total_sum"))
            .select("level", "month", "payment_type_encoded", "rate_code", "rides", "total_sum"))


def payment_mix_pivot(rides: DataFrame, codes: int = 5) -> DataFrame:
    """Per month, ride counts for payment codes 0..codes-1 as columns, plus the rest."""
    df = _complete(rides, ["pickup_datetime", "payment_type_encoded"])
    code = F.col("payment_type_encoded")
    per_code = [F.count(F.when(code == k, 1)).alias(f"code{k}_rides") for k in range(codes)]
    other = F.count(F.when(~code.between(0, codes - 1), 1)).alias("other_rides")
    return df.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("rides"), *per_code, other)


def fare_percentiles_by_month(rides: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (k-th smallest, k = ceil(p n)) of totals per month.

    percentile_disc keeps a value -> count map per group, so memory follows the
    number of distinct totals, not the number of rides.
    """
    df = _complete(rides, ["pickup_datetime", "total_amount"])
    return df.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total_amount)").cast("float")
        .alias("median_total"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY total_amount)").cast("float")
        .alias("p90_total"))


def rolling_7d_revenue(rides: DataFrame) -> DataFrame:
    """Daily revenue and its trailing seven-calendar-day total."""
    df = _complete(rides, ["pickup_datetime", "total_amount"])
    daily = df.groupBy(day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), money_sum("total_amount").alias("total_sum"))
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("total_7d", F.sum("total_sum").over(trailing))


def grouped_fare_stats(rides: DataFrame) -> DataFrame:
    """Per payment code (NULL its own group): rides and avg/min/max/sum of fare, tip, total."""
    return grouped_stats(rides, ["payment_type_encoded"],
                         {"fare_amount": "fare", "tip_amount": "tip", "total_amount": "total"})


def top_rides_by_tip(rides: DataFrame, k: int = 100) -> DataFrame:
    """The k rides with the largest tips, every row tied at the boundary included."""
    df = rides.where(F.col("tip_amount").isNotNull())
    return top_values_with_ties(df, "tip_amount", k, "tip_rank").select(
        *RIDE_COLUMNS, "tip_rank")


def approx_fare_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per month.

    percentile_approx keeps a bounded sketch per group; its rank error is at
    most n / accuracy.
    """
    df = _complete(rides, ["pickup_datetime", "total_amount"])
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy(month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("rides"), q.alias("q"))
            .select("month", "rides", *[F.col("q")[i].cast("float").alias(n)
                                        for i, n in enumerate(["q50", "q90", "q99"])]))


def stratified_ride_sample(rides: DataFrame, fraction: float = 0.01, seed: int = 2013) -> DataFrame:
    """Each ride kept independently with probability `fraction`, within each pickup month."""
    df = rides.where(F.col("pickup_datetime").isNotNull()).withColumn("month", month_of())
    return df.sampleBy("month", {m: fraction for m in range(1, 13)}, seed).select(
        *RIDE_COLUMNS, "month")


# Jobs over a folder of tables.

def _rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "rides")


def monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue(_rides(spark, tables_dir))


def hourly_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_demand(_rides(spark, tables_dir))


def tip_rate_by_payment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_rate_by_payment(_rides(spark, tables_dir))


def speed_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_by_hour(_rides(spark, tables_dir))


def fare_per_mile_by_rate_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_per_mile_by_rate_code(_rides(spark, tables_dir))


def passenger_count_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_count_mix(_rides(spark, tables_dir))


def store_forward_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_forward_share(_rides(spark, tables_dir))


def distance_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_histogram(_rides(spark, tables_dir))


def revenue_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_rollup(_rides(spark, tables_dir))


def payment_mix_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix_pivot(_rides(spark, tables_dir))


def fare_percentiles_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_percentiles_by_month(_rides(spark, tables_dir))


def rolling_7d_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7d_revenue(_rides(spark, tables_dir))


def grouped_fare_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grouped_fare_stats(_rides(spark, tables_dir))


def top_rides_by_tip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rides_by_tip(_rides(spark, tables_dir))


def approx_fare_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_fare_quantiles(_rides(spark, tables_dir))


def stratified_ride_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_ride_sample(_rides(spark, tables_dir))


# Reference SQL (DuckDB dialect over tables registered under their names).

_MONTH = "CAST(month(pickup_datetime) AS INTEGER)"

MONTHLY_REVENUE_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS rides,
       sum(CAST(fare_amount AS DOUBLE)) AS fare_sum, sum(CAST(surcharge AS DOUBLE)) AS surcharge_sum,
       sum(CAST(mta_tax AS DOUBLE)) AS tax_sum, sum(CAST(tip_amount AS DOUBLE)) AS tip_sum,
       sum(CAST(tolls_amount AS DOUBLE)) AS tolls_sum, sum(CAST(total_amount AS DOUBLE)) AS total_sum
FROM rides
WHERE pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL AND surcharge IS NOT NULL
  AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
  AND total_amount IS NOT NULL
GROUP BY 1
"""

HOURLY_DEMAND_SQL = """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS rides,
       avg(CAST(trip_time_in_secs AS DOUBLE)) AS avg_trip_secs,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM rides
WHERE pickup_datetime IS NOT NULL AND trip_time_in_secs IS NOT NULL AND trip_distance IS NOT NULL
GROUP BY 1, 2
"""

TIP_RATE_BY_PAYMENT_SQL = """
SELECT payment_type_encoded, count(*) AS rides,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_rides,
       avg(CASE WHEN fare_amount > 0 THEN CAST(tip_amount AS DOUBLE) / fare_amount END)
         AS avg_tip_rate,
       CASE WHEN sum(CAST(fare_amount AS DOUBLE)) = 0 THEN NULL
            ELSE sum(CAST(tip_amount AS DOUBLE)) / sum(CAST(fare_amount AS DOUBLE)) END AS tip_share
FROM rides
WHERE payment_type_encoded IS NOT NULL AND tip_amount IS NOT NULL AND fare_amount IS NOT NULL
GROUP BY 1
"""

SPEED_BY_HOUR_SQL = """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS rides,
       avg(CAST(trip_distance AS DOUBLE) * 3600 / trip_time_in_secs) AS avg_mph,
       sum(CAST(trip_distance AS DOUBLE) * 3600) / sum(CAST(trip_time_in_secs AS DOUBLE))
         AS overall_mph
FROM rides
WHERE pickup_datetime IS NOT NULL AND trip_time_in_secs > 0 AND trip_distance > 0
GROUP BY 1
"""

FARE_PER_MILE_BY_RATE_CODE_SQL = """
SELECT rate_code, count(*) AS rides, avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
       avg(CAST(fare_amount AS DOUBLE) / trip_distance) AS avg_fare_per_mile,
       sum(CAST(fare_amount AS DOUBLE)) / sum(CAST(trip_distance AS DOUBLE)) AS pooled_fare_per_mile
FROM rides
WHERE rate_code IS NOT NULL AND fare_amount IS NOT NULL AND trip_distance > 0
GROUP BY 1
"""

PASSENGER_COUNT_MIX_SQL = f"""
SELECT month, passenger_count, rides,
       CAST(rides AS DOUBLE) / sum(rides) OVER (PARTITION BY month) AS share
FROM (SELECT {_MONTH} AS month, passenger_count, count(*) AS rides FROM rides
      WHERE pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL GROUP BY 1, 2) m
"""

STORE_FORWARD_SHARE_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS rides,
       count(*) FILTER (WHERE store_and_fwd_flag_binary = 1) AS stored_rides,
       CAST(count(*) FILTER (WHERE store_and_fwd_flag_binary = 1) AS DOUBLE) / count(*) AS share
FROM rides
WHERE pickup_datetime IS NOT NULL AND store_and_fwd_flag_binary IS NOT NULL
GROUP BY 1
"""

DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(floor(CAST(trip_distance AS DOUBLE)) AS INTEGER) AS band, count(*) AS rides,
       avg(CAST(fare_amount AS DOUBLE)) AS avg_fare, avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM rides
WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL AND total_amount IS NOT NULL
GROUP BY 1
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CAST(CASE GROUPING(month, payment_type_encoded, rate_code)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       month, payment_type_encoded, rate_code, count(*) AS rides,
       sum(CAST(total_amount AS DOUBLE)) AS total_sum
FROM (SELECT {_MONTH} AS month, payment_type_encoded, rate_code, total_amount FROM rides
      WHERE pickup_datetime IS NOT NULL AND payment_type_encoded IS NOT NULL
        AND rate_code IS NOT NULL AND total_amount IS NOT NULL) r
GROUP BY ROLLUP (month, payment_type_encoded, rate_code)
"""

PAYMENT_MIX_PIVOT_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS rides,
       count(*) FILTER (WHERE payment_type_encoded = 0) AS code0_rides,
       count(*) FILTER (WHERE payment_type_encoded = 1) AS code1_rides,
       count(*) FILTER (WHERE payment_type_encoded = 2) AS code2_rides,
       count(*) FILTER (WHERE payment_type_encoded = 3) AS code3_rides,
       count(*) FILTER (WHERE payment_type_encoded = 4) AS code4_rides,
       count(*) FILTER (WHERE payment_type_encoded NOT BETWEEN 0 AND 4) AS other_rides
FROM rides
WHERE pickup_datetime IS NOT NULL AND payment_type_encoded IS NOT NULL
GROUP BY 1
"""

FARE_PERCENTILES_BY_MONTH_SQL = f"""
WITH r AS (SELECT {_MONTH} AS month, total_amount FROM rides
           WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL),
o AS (SELECT month, total_amount,
             row_number() OVER (PARTITION BY month ORDER BY total_amount) AS k,
             count(*) OVER (PARTITION BY month) AS n FROM r)
SELECT month, max(n) AS rides,
       max(CASE WHEN k = ceil(n * 0.5) THEN total_amount END) AS median_total,
       max(CASE WHEN k = ceil(n * 0.9) THEN total_amount END) AS p90_total
FROM o GROUP BY month
"""

ROLLING_7D_REVENUE_SQL = """
SELECT day, rides, total_sum,
       sum(total_sum) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         AS total_7d
FROM (SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS rides,
             sum(CAST(total_amount AS DOUBLE)) AS total_sum
      FROM rides WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1) d
"""

GROUPED_FARE_STATS_SQL = """
SELECT payment_type_encoded, count(*) AS rides,
       avg(CAST(fare_amount AS DOUBLE)) AS fare_avg, min(fare_amount) AS fare_min,
       max(fare_amount) AS fare_max, sum(CAST(fare_amount AS DOUBLE)) AS fare_sum,
       avg(CAST(tip_amount AS DOUBLE)) AS tip_avg, min(tip_amount) AS tip_min,
       max(tip_amount) AS tip_max, sum(CAST(tip_amount AS DOUBLE)) AS tip_sum,
       avg(CAST(total_amount AS DOUBLE)) AS total_avg, min(total_amount) AS total_min,
       max(total_amount) AS total_max, sum(CAST(total_amount AS DOUBLE)) AS total_sum
FROM rides GROUP BY 1
"""

TOP_RIDES_BY_TIP_SQL = """
SELECT * FROM (
  SELECT payment_type_encoded, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount,
         total_amount, rate_code, store_and_fwd_flag_binary, pickup_datetime, dropoff_datetime,
         passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude,
         dropoff_longitude, dropoff_latitude,
         CAST(rank() OVER (ORDER BY tip_amount DESC) AS INTEGER) AS tip_rank
  FROM rides WHERE tip_amount IS NOT NULL) r
WHERE tip_rank <= 100
"""
