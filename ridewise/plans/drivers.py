"""Driver and cab activity from clean trips (and matched fares).

A driver is a hack_license and a cab a medallion, compared as exact text.
Counts and sums are partial aggregations; distinct counts use Spark's
two-phase distinct aggregation, which shuffles on (group, value) first, so a
busy cab's drivers spread over many tasks. Per-driver sequences (shifts, idle
gaps) use the bucketed sequence operators, never a window over one driver's
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.columns import cell, day_of, month_of, point_counts
from ridewise.operators.analytics import money_sum, top_values_with_ties, top_with_ties
from ridewise.operators.joins import join_trips_fares
from ridewise.operators.sequence import BUCKET, distinct_by_bucket, with_previous, with_running_max
from ridewise.plans.cleaning import with_clean_tables
from ridewise.sources.tables import clean_fare_table, clean_trip_table

SHIFT_BREAK_SECONDS = 4 * 3600


def matched_rides(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Every clean trip paired with every clean fare of the same ride key."""
    return join_trips_fares(trips, fares)


def driver_earnings(matched: DataFrame) -> DataFrame:
    """Per driver: rides, fare/tip/total sums, seconds driven, distance, first and last pickup."""
    return matched.groupBy("hack_license").agg(
        F.count(F.lit(1)).alias("rides"),
        money_sum("fare_amount").alias("fare_sum"),
        money_sum("tip_amount").alias("tip_sum"),
        money_sum("total_amount").alias("total_sum"),
        F.sum(F.col("trip_time_in_secs").cast("long")).alias("driven_secs"),
        money_sum("trip_distance").alias("distance_sum"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"))


def top_drivers_per_month(matched: DataFrame, k: int = 10) -> DataFrame:
    """Each month's k highest-earning drivers by total, ties at the boundary included."""
    per_driver = matched.groupBy(month_of().alias("month"), "hack_license").agg(
        F.count(F.lit(1)).alias("rides"), money_sum("total_amount").alias("total_sum"))
    return top_with_ties(per_driver, F.col("total_sum").desc(), k, "rank", ["month"])


def medallion_daily_activity(trips: DataFrame) -> DataFrame:
    """Per cab and UTC day: trips, first pickup, last dropoff, occupied seconds, drivers."""
    return trips.groupBy("medallion", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("dropoff_datetime").alias("last_dropoff"),
        F.sum(F.col("trip_time_in_secs").cast("long")).alias("occupied_secs"),
        F.countDistinct("hack_license").alias("drivers"))


def medallion_driver_pairs(trips: DataFrame) -> DataFrame:
    """Per cab-driver pair: trips and first and last pickup."""
    return trips.groupBy("medallion", "hack_license").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"))


def daily_active_cabs(trips: DataFrame) -> DataFrame:
    """Per UTC day: trips, distinct cabs and distinct drivers."""
    return trips.groupBy(day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("medallion").alias("cabs"),
        F.countDistinct("hack_license").alias("drivers"))


def first_last_ride_per_driver_day(trips: DataFrame) -> DataFrame:
    """Per driver and UTC day: trips, first pickup and its cab, last dropoff."""
    first = F.min(F.struct("pickup_datetime", "medallion"))
    return (trips.groupBy("hack_license", day_of().alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), first.alias("__first"),
                 F.max("dropoff_datetime").alias("last_dropoff"))
            .select("hack_license", "day", "trips",
                    F.col("__first.pickup_datetime").alias("first_pickup"),
                    F.col("__first.medallion").alias("first_medallion"), "last_dropoff"))


def driver_monthly_rank(trips: DataFrame) -> DataFrame:
    """Dense rank of each driver's monthly trip count within the month.

    The rank is computed over the month's distinct counts (few) and joined
    back, so no task ever holds all drivers of a month.
    """
    counts = trips.groupBy(month_of().alias("month"), "hack_license").agg(
        F.count(F.lit(1)).alias("trips"))
    levels = counts.select("month", "trips").distinct()
    ranked = levels.withColumn(
        "dense_rank",
        F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("trips"))).cast("int"))
    return counts.join(ranked, ["month", "trips"]).select("month", "hack_license", "trips",
                                                          "dense_rank")


def driver_idle_gaps(trips: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Seconds between a driver's previous dropoff and each pickup (distinct trips)."""
    distinct = distinct_by_bucket(trips, ["hack_license"], "pickup_datetime", bucket_seconds)
    order = ["pickup_datetime", "dropoff_datetime", "medallion"]
    seq = with_previous(distinct, ["hack_license"], order, ["dropoff_datetime"],
                        "pickup_datetime", bucket_seconds)
    idle = F.unix_seconds("pickup_datetime") - F.unix_seconds("prev_dropoff_datetime")
    return seq.select("hack_license", "medallion", "pickup_datetime", "dropoff_datetime",
                      idle.cast("long").alias("idle_secs"))


def trips_with_shift(trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Each driver's distinct trips with `shift_start`, the first pickup since a break longer than `break_seconds`.

    Breaks inside a time bucket are found there. What came before a bucket is settled on a table
    with one row per driver and bucket, which is joined back once.
    """
    key, order = ["hack_license"], ["pickup_datetime", "dropoff_datetime"]

    def start_after(previous_dropoff: Column) -> Column:
        gap = F.unix_micros("pickup_datetime") - F.unix_micros(previous_dropoff)
        return F.when(previous_dropoff.isNull() | (gap > break_seconds * 1_000_000), F.col("pickup_datetime"))

    in_bucket = Window.partitionBy(*key, BUCKET).orderBy(*order)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.row_number().over(in_bucket) > 1, start_after(F.lag("dropoff_datetime").over(in_bucket)))
    marked = (distinct_by_bucket(trips, key, "pickup_datetime", bucket_seconds)
              .withColumn("last_start", start)
              .withColumn("last_start", F.max("last_start").over(so_far))
              .withColumn("first_pickup", F.first("pickup_datetime").over(so_far)))
    buckets = marked.groupBy(*key, BUCKET).agg(
        F.min("pickup_datetime").alias("pickup_datetime"),
        F.max_by("dropoff_datetime", F.struct(*order)).alias("dropoff_datetime"),
        F.max("last_start").alias("last_start"))
    before = with_previous(buckets, key, [BUCKET], ["dropoff_datetime", "last_start"], "pickup_datetime",
                           whole_key=True)
    starts = F.coalesce(start_after(F.col("prev_dropoff_datetime")), "prev_last_start")
    opened = with_running_max(before, key, [BUCKET], starts, "opening_start", whole_key=True)
    # A missing licence matches no bucket; its trips count from the first pickup of theirs.
    shift_start = F.coalesce(F.greatest("last_start", "opening_start"), "first_pickup")
    return (marked.join(opened.select(*key, BUCKET, "opening_start"), [*key, BUCKET], "left")
            .select(*trips.columns, shift_start.alias("shift_start")))


def driver_shifts(trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Split each driver's distinct trips into shifts at breaks longer than `break_seconds`."""
    marked = trips_with_shift(trips, break_seconds, bucket_seconds)
    return marked.groupBy("hack_license", "shift_start").agg(
        F.max("dropoff_datetime").alias("shift_end"),
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("medallion").alias("medallions"))


def pickup_grid_counts(trips: DataFrame) -> DataFrame:
    """Pickups and mean distance per 0.01-degree pickup cell."""
    return (trips.where(point_counts("pickup_longitude", "pickup_latitude"))
            .groupBy(cell("pickup_longitude").alias("cell_lon"),
                     cell("pickup_latitude").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("pickups"),
                 F.avg(F.col("trip_distance").cast("double")).alias("avg_distance")))


def od_cells(trips: DataFrame, *keep: str) -> DataFrame:
    """Trips whose pickup and dropoff both count, with their four cell indexes and the columns to keep."""
    return (trips.where(point_counts("pickup_longitude", "pickup_latitude")
                        & point_counts("dropoff_longitude", "dropoff_latitude"))
            .select(cell("pickup_longitude").alias("o_cell_lon"),
                    cell("pickup_latitude").alias("o_cell_lat"),
                    cell("dropoff_longitude").alias("d_cell_lon"),
                    cell("dropoff_latitude").alias("d_cell_lat"), *keep))


def top_od_flows(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest origin-destination cell pairs, ties at the boundary included."""
    flows = od_cells(trips).groupBy("o_cell_lon", "o_cell_lat", "d_cell_lon", "d_cell_lat").agg(
        F.count(F.lit(1)).alias("trips"))
    return top_values_with_ties(flows, "trips", k)


def fleet_utilization_by_hour(trips: DataFrame) -> DataFrame:
    """Per UTC clock hour: cabs with a trip in it, their occupied seconds and occupied share.

    Each trip is split at hour boundaries. Within a cab's hour the pieces are
    taken by start, and each adds only what lies beyond the latest end so
    far, so overlapping and repeated trips count once. Trips whose dropoff is
    not after their pickup occupy nothing and are left out.
    """
    pickup, dropoff = F.unix_seconds("pickup_datetime"), F.unix_seconds("dropoff_datetime")
    spans = trips.where(dropoff > pickup).select(
        "medallion", pickup.alias("__p"), dropoff.alias("__d"),
        F.explode(F.sequence(F.floor(pickup / 3600), F.floor((dropoff - 1) / 3600))).alias("__h"))
    start = F.col("__h") * 3600
    pieces = spans.select("medallion", "__h", F.greatest("__p", start).alias("__from"),
                          F.least("__d", start + 3600).alias("__to"))
    earlier = (Window.partitionBy("medallion", "__h").orderBy("__from", "__to")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.coalesce(F.max("__to").over(earlier), F.col("__from"))
    added = F.greatest(F.lit(0), F.col("__to") - F.greatest("__from", covered))
    per_hour = (pieces.withColumn("__s", added.cast("long"))
                .groupBy("medallion", "__h").agg(F.sum("__s").alias("__s"))
                .groupBy("__h").agg(F.count(F.lit(1)).alias("cabs"), F.sum("__s").alias("occupied_secs")))
    return per_hour.select(
        F.timestamp_seconds(F.col("__h") * 3600).alias("hour_start"), "cabs", "occupied_secs",
        (F.col("occupied_secs") / (F.col("cabs") * 3600.0)).alias("utilization"))


# Jobs over a folder of tables.

def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_rides(clean_trip_table(spark, tables_dir), clean_fare_table(spark, tables_dir))


def driver_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_earnings(_matched(spark, tables_dir))


def top_drivers_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_drivers_per_month(_matched(spark, tables_dir))


def medallion_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medallion_daily_activity(clean_trip_table(spark, tables_dir))


def medallion_driver_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medallion_driver_pairs(clean_trip_table(spark, tables_dir))


def daily_active_cabs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_cabs(clean_trip_table(spark, tables_dir))


def first_last_ride_per_driver_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_last_ride_per_driver_day(clean_trip_table(spark, tables_dir))


def driver_monthly_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_monthly_rank(clean_trip_table(spark, tables_dir))


def driver_idle_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_idle_gaps(clean_trip_table(spark, tables_dir))


def driver_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_shifts(clean_trip_table(spark, tables_dir))


def pickup_grid_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_grid_counts(clean_trip_table(spark, tables_dir))


def top_od_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_od_flows(clean_trip_table(spark, tables_dir))


# Reference SQL (DuckDB dialect over tables registered under their names).

_MATCHED = """
matched AS (
  SELECT t.*, f.payment_type, f.fare_amount, f.surcharge, f.mta_tax, f.tip_amount,
         f.tolls_amount, f.total_amount
  FROM clean_trips t JOIN clean_fares f
    ON t.medallion = f.medallion AND t.hack_license = f.hack_license
   AND t.pickup_datetime = f.pickup_datetime)
"""

CELL_SQL = "CAST(floor(CAST({c} AS DOUBLE) * 100) AS INTEGER)"
POINT_COUNTS_SQL = ("{lon} IS NOT NULL AND {lat} IS NOT NULL AND NOT isnan({lon}) AND NOT isnan({lat})"
                 " AND {lon} <> 0 AND {lat} <> 0 AND {lon} BETWEEN -180 AND 180"
                 " AND {lat} BETWEEN -90 AND 90")

DRIVER_EARNINGS_SQL = with_clean_tables(f"""
, {_MATCHED}
SELECT hack_license, count(*) AS rides, sum(CAST(fare_amount AS DOUBLE)) AS fare_sum,
       sum(CAST(tip_amount AS DOUBLE)) AS tip_sum, sum(CAST(total_amount AS DOUBLE)) AS total_sum,
       CAST(sum(trip_time_in_secs) AS BIGINT) AS driven_secs,
       sum(CAST(trip_distance AS DOUBLE)) AS distance_sum,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM matched GROUP BY hack_license
""")

TOP_DRIVERS_PER_MONTH_SQL = with_clean_tables(f"""
, {_MATCHED}
SELECT * FROM (
  SELECT month, hack_license, rides, total_sum,
         CAST(rank() OVER (PARTITION BY month ORDER BY total_sum DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(month(pickup_datetime) AS INTEGER) AS month, hack_license,
               count(*) AS rides, sum(CAST(total_amount AS DOUBLE)) AS total_sum
        FROM matched GROUP BY 1, 2) g) r
WHERE rank <= 10
""")

MEDALLION_DAILY_ACTIVITY_SQL = with_clean_tables("""
SELECT medallion, CAST(pickup_datetime AS DATE) AS day, count(*) AS trips,
       min(pickup_datetime) AS first_pickup, max(dropoff_datetime) AS last_dropoff,
       CAST(sum(trip_time_in_secs) AS BIGINT) AS occupied_secs,
       count(DISTINCT hack_license) AS drivers
FROM clean_trips GROUP BY 1, 2
""")

MEDALLION_DRIVER_PAIRS_SQL = with_clean_tables("""
SELECT medallion, hack_license, count(*) AS trips, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM clean_trips GROUP BY 1, 2
""")

DAILY_ACTIVE_CABS_SQL = with_clean_tables("""
SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS trips,
       count(DISTINCT medallion) AS cabs, count(DISTINCT hack_license) AS drivers
FROM clean_trips GROUP BY 1
""")

FIRST_LAST_RIDE_PER_DRIVER_DAY_SQL = with_clean_tables("""
, d AS (SELECT hack_license, CAST(pickup_datetime AS DATE) AS day, pickup_datetime,
               dropoff_datetime, medallion FROM clean_trips),
firsts AS (SELECT hack_license, day, pickup_datetime AS first_pickup, medallion AS first_medallion
           FROM (SELECT *, row_number() OVER (PARTITION BY hack_license, day
                                              ORDER BY pickup_datetime, medallion) AS rn FROM d) x
           WHERE rn = 1)
SELECT g.hack_license, g.day, g.trips, f.first_pickup, f.first_medallion, g.last_dropoff
FROM (SELECT hack_license, day, count(*) AS trips, max(dropoff_datetime) AS last_dropoff
      FROM d GROUP BY 1, 2) g
JOIN firsts f ON f.hack_license = g.hack_license AND f.day = g.day
""")

DRIVER_MONTHLY_RANK_SQL = with_clean_tables("""
SELECT month, hack_license, trips,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INTEGER) AS dense_rank
FROM (SELECT CAST(month(pickup_datetime) AS INTEGER) AS month, hack_license, count(*) AS trips
      FROM clean_trips GROUP BY 1, 2) g
""")

DRIVER_IDLE_GAPS_SQL = with_clean_tables("""
SELECT hack_license, medallion, pickup_datetime, dropoff_datetime,
       CAST((epoch_us(pickup_datetime) - epoch_us(lag(dropoff_datetime) OVER w)) // 1000000
            AS BIGINT) AS idle_secs
FROM (SELECT DISTINCT * FROM clean_trips) d
WINDOW w AS (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime, medallion)
""")

DRIVER_SHIFTS_SQL = with_clean_tables("""
, d AS (SELECT DISTINCT * FROM clean_trips),
s AS (SELECT *, lag(dropoff_datetime) OVER (PARTITION BY hack_license
                                            ORDER BY pickup_datetime, dropoff_datetime) AS prev
      FROM d),
f AS (SELECT *, CASE WHEN prev IS NULL OR pickup_datetime > prev + INTERVAL 4 HOUR
                     THEN 1 ELSE 0 END AS new_shift FROM s),
g AS (SELECT *, sum(new_shift) OVER (PARTITION BY hack_license
                                     ORDER BY pickup_datetime, dropoff_datetime
                                     ROWS UNBOUNDED PRECEDING) AS shift_no FROM f)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end,
       count(*) AS trips, count(DISTINCT medallion) AS medallions
FROM g GROUP BY hack_license, shift_no
""")

PICKUP_GRID_COUNTS_SQL = with_clean_tables(f"""
SELECT {CELL_SQL.format(c="pickup_longitude")} AS cell_lon,
       {CELL_SQL.format(c="pickup_latitude")} AS cell_lat,
       count(*) AS pickups, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM clean_trips
WHERE {POINT_COUNTS_SQL.format(lon="pickup_longitude", lat="pickup_latitude")}
GROUP BY 1, 2
""")

TOP_OD_FLOWS_SQL = with_clean_tables(f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT {CELL_SQL.format(c="pickup_longitude")} AS o_cell_lon,
               {CELL_SQL.format(c="pickup_latitude")} AS o_cell_lat,
               {CELL_SQL.format(c="dropoff_longitude")} AS d_cell_lon,
               {CELL_SQL.format(c="dropoff_latitude")} AS d_cell_lat, count(*) AS trips
        FROM clean_trips
        WHERE {POINT_COUNTS_SQL.format(lon="pickup_longitude", lat="pickup_latitude")}
          AND {POINT_COUNTS_SQL.format(lon="dropoff_longitude", lat="dropoff_latitude")}
        GROUP BY 1, 2, 3, 4) g) r
WHERE rank <= 20
""")


def fleet_utilization_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_utilization_by_hour(clean_trip_table(spark, tables_dir))


FLEET_UTILIZATION_BY_HOUR_SQL = with_clean_tables("""
, t AS (SELECT medallion, epoch_us(pickup_datetime) // 1000000 AS p,
               epoch_us(dropoff_datetime) // 1000000 AS d
        FROM clean_trips WHERE dropoff_datetime > pickup_datetime),
h AS (SELECT medallion, p, d, unnest(generate_series(p // 3600, (d - 1) // 3600)) AS hr FROM t),
piece AS (SELECT medallion, hr, greatest(p, hr * 3600) AS s, least(d, hr * 3600 + 3600) AS e FROM h),
later AS (SELECT medallion, hr, s, e, max(e) OVER (PARTITION BY medallion, hr ORDER BY s, e
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM piece),
added AS (SELECT medallion, hr, greatest(0, e - greatest(s, coalesce(seen, s))) AS secs FROM later)
SELECT to_timestamp(hr * 3600) AS hour_start, count(DISTINCT medallion) AS cabs,
       CAST(sum(secs) AS BIGINT) AS occupied_secs,
       CAST(sum(secs) AS DOUBLE) / (count(DISTINCT medallion) * 3600.0) AS utilization
FROM added GROUP BY hr
""")
