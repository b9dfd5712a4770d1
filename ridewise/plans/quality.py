"""Data-quality checks: why rows are rejected, what is missing, what looks wrong.

Each profile is a single aggregation pass that computes every clause or
column at once and unpivots the one-row result, so the cost is one scan
whatever the number of rules. Match checks aggregate each side per ride key
first (map-side combine) and then join the two key tables, which are already
partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.columns import great_circle_miles, month_of, point_counts
from ridewise.functions.rules import fare_clauses, trip_clauses
from ridewise.operators.analytics import window_stats
from ridewise.operators.encoding import attach_lookup, encode_payment_types, fit_payment_codes
from ridewise.operators.joins import fares_without_trip, trips_without_fare
from ridewise.plans.cleaning import with_clean_tables
from ridewise.schemas import CLEAN_FARE_COLUMNS, CLEAN_TRIP_COLUMNS, FARE, RIDE_KEY, TRIP
from ridewise.sources.files import read_table
from ridewise.sources.tables import clean_fare_table, clean_trip_table, table
from ridewise.sources.workspace import new_work_dir

# Whole-string match of Unicode white space, including the no-break space.
BLANK_PATTERN = r"^\p{IsWhite_Space}*$"


def _unpivot(one_row: DataFrame, names: list[str], fields: list[str], label: str) -> DataFrame:
    """Turn a one-row aggregate with `<name>__<field>` columns into one row per name."""
    rows = F.array(*[
        F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{f}").alias(f) for f in fields])
        for n in names])
    return one_row.select(F.inline(rows))


def rejection_reasons(raw: DataFrame, clauses: dict[str, Column]) -> DataFrame:
    """Per cleaning clause: rows failing it, and rows failing it and no other."""
    failed = {n: ~F.coalesce(c, F.lit(False)) for n, c in clauses.items()}
    flags = raw.select(*[f.cast("int").alias(n) for n, f in failed.items()])
    total = sum((F.col(n) for n in failed), F.lit(0))
    flags = flags.withColumn("__failures", total)
    aggs = []
    for n in failed:
        aggs += [F.sum(n).cast("long").alias(f"{n}__failed_rows"),
                 F.sum(F.when((F.col(n) == 1) & (F.col("__failures") == 1), 1).otherwise(0))
                 .cast("long").alias(f"{n}__sole_rows")]
    return _unpivot(flags.agg(*aggs), list(failed), ["failed_rows", "sole_rows"], "clause")


def null_profile(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Per column: rows, NULLs, NaNs (float columns) and blank strings (string columns)."""
    aggs = []
    for f in schema.fields:
        c = F.col(f.name)
        is_float = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        is_text = isinstance(f.dataType, T.StringType)
        nan = F.count(F.when(F.isnan(c), 1)) if is_float else F.lit(0).cast("long")
        blank = F.count(F.when(c.rlike(BLANK_PATTERN), 1)) if is_text else F.lit(0).cast("long")
        aggs += [F.count(F.lit(1)).alias(f"{f.name}__rows"),
                 F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__null_rows"),
                 nan.alias(f"{f.name}__nan_rows"), blank.alias(f"{f.name}__blank_rows")]
    return _unpivot(raw.agg(*aggs), schema.fieldNames(),
                    ["rows", "null_rows", "nan_rows", "blank_rows"], "column_name")


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Clean trips that look wrong, each with its list of reasons."""
    lon = ["pickup_longitude", "dropoff_longitude"]
    lat = ["pickup_latitude", "dropoff_latitude"]
    coords = lon + lat
    elapsed = F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")
    off_earth = F.lit(False)
    for c in lon:
        off_earth = off_earth | (F.col(c) < -180) | (F.col(c) > 180)
    for c in lat:
        off_earth = off_earth | (F.col(c) < -90) | (F.col(c) > 90)
    zero = F.lit(False)
    for c in coords:
        zero = zero | (F.col(c) == 0)
    reasons = [
        ("no_passengers", F.col("passenger_count") <= 0),
        ("rate_code", F.col("rate_code") < 1),
        ("time_order", F.col("dropoff_datetime") <= F.col("pickup_datetime")),
        ("zero_coordinate", zero),
        ("off_earth", off_earth),
        ("duration_mismatch", F.abs(F.col("trip_time_in_secs").cast("long") - elapsed) > 60),
    ]
    listed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]))
    return (trips.withColumn("reasons", listed).where(F.size("reasons") > 0)
            .select(*CLEAN_TRIP_COLUMNS, "reasons"))


def distance_plausibility(trips: DataFrame) -> DataFrame:
    """Reported distance against the great-circle distance between pickup and dropoff."""
    usable = (point_counts("pickup_longitude", "pickup_latitude")
              & point_counts("dropoff_longitude", "dropoff_latitude")
              & ~((F.col("pickup_longitude") == F.col("dropoff_longitude"))
                  & (F.col("pickup_latitude") == F.col("dropoff_latitude"))))
    straight = great_circle_miles("pickup_longitude", "pickup_latitude",
                                  "dropoff_longitude", "dropoff_latitude")
    return (trips.where(usable)
            .select("medallion", "hack_license", "pickup_datetime", "trip_distance",
                    straight.alias("straight_miles"))
            .withColumn("ratio", F.col("trip_distance").cast("double") / F.col("straight_miles")))


def fare_reconciliation(fares: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Clean fares whose total differs from the sum of its parts by more than `tolerance`."""
    parts = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]
    computed = sum((F.col(c).cast("double") for c in parts[1:]), F.col(parts[0]).cast("double"))
    infinite = F.lit(False)
    for c in [*parts, "total_amount"]:
        infinite = infinite | (F.abs(F.col(c).cast("double")) == float("inf"))
    df = fares.select("medallion", "hack_license", "pickup_datetime", "payment_type",
                      "total_amount", computed.alias("computed_total"), infinite.alias("__inf"))
    df = df.withColumn("difference", F.when(~F.col("__inf"), F.col("total_amount").cast("double")
                                            - F.col("computed_total")))
    return df.where(F.col("__inf") | (F.abs("difference") > tolerance)).drop("__inf")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL, NaN equals NaN), with sizes."""
    return (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_fare_keys(fares: DataFrame) -> DataFrame:
    """Ride keys held by more than one clean fare, with distinct versions and total range."""
    return (fares.groupBy(*RIDE_KEY)
            .agg(F.count(F.lit(1)).alias("fare_rows"),
                 F.countDistinct(F.struct(*CLEAN_FARE_COLUMNS)).alias("versions"),
                 F.min("total_amount").alias("min_total"),
                 F.max("total_amount").alias("max_total"))
            .where(F.col("fare_rows") > 1))


def match_rate_by_month(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Per pickup month: clean and matched trips and fares, and joined ride rows."""
    tk = trips.groupBy(*RIDE_KEY).agg(F.count(F.lit(1)).alias("tc"))
    fk = fares.groupBy(*RIDE_KEY).agg(F.count(F.lit(1)).alias("fc"))
    keys = tk.join(fk, RIDE_KEY, "full_outer").fillna(0, ["tc", "fc"])
    return keys.groupBy(month_of().alias("month")).agg(
        F.sum("tc").alias("clean_trips"),
        F.sum(F.when(F.col("fc") > 0, F.col("tc")).otherwise(0)).alias("matched_trips"),
        F.sum("fc").alias("clean_fares"),
        F.sum(F.when(F.col("tc") > 0, F.col("fc")).otherwise(0)).alias("matched_fares"),
        F.sum(F.col("tc") * F.col("fc")).alias("ride_rows"))


def near_match_fares(trips: DataFrame, fares: DataFrame, max_offset_secs: int = 5) -> DataFrame:
    """Clean fares with no exact trip whose trip pickup is within a few seconds.

    A range join made an equi-join: times are cut into buckets at least as
    wide as the tolerance, each fare probes its own and both neighbouring
    buckets, and the bucket joins the ride key columns. The join key is then
    nearly unique, so even a very busy cab spreads over many tasks. Equal fare
    rows are matched once and expanded back to their number of copies, which
    keeps the result deterministic under task retries.
    """
    width = max(1, max_offset_secs)
    fare_cols = ["medallion", "hack_license", "fare_pickup", "payment_type", "total_amount"]
    lonely = (fares_without_trip(fares, trips)
              .select("medallion", "hack_license", F.col("pickup_datetime").alias("fare_pickup"),
                      "payment_type", "total_amount")
              .groupBy(*fare_cols).agg(F.count(F.lit(1)).alias("__copies")))
    tb = trips.select("medallion", "hack_license",
                      F.col("pickup_datetime").alias("trip_pickup"),
                      F.floor(F.unix_seconds("pickup_datetime") / width).alias("__b")).distinct()
    fb = lonely.withColumn("__b", F.explode(F.sequence(
        F.floor(F.unix_seconds("fare_pickup") / width) - 1,
        F.floor(F.unix_seconds("fare_pickup") / width) + 1)))
    offset = F.unix_seconds("trip_pickup") - F.unix_seconds("fare_pickup")
    pairs = (fb.join(tb, ["medallion", "hack_license", "__b"])
             .withColumn("offset_secs", offset.cast("int"))
             .where(F.abs("offset_secs") <= max_offset_secs))
    best = F.min(F.struct(F.abs("offset_secs").alias("d"), F.col("trip_pickup")))
    return (pairs.groupBy(*fare_cols, "__copies").agg(best.alias("__best"))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))))
            .select(*fare_cols, F.col("__best.trip_pickup").alias("trip_pickup"),
                    (F.unix_seconds(F.col("__best.trip_pickup"))
                     - F.unix_seconds("fare_pickup")).cast("int").alias("offset_secs")))


# Jobs over a folder of tables.

def trip_rejection_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejection_reasons(table(spark, tables_dir, "trips"), trip_clauses())


def fare_rejection_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejection_reasons(table(spark, tables_dir, "fares"), fare_clauses())


def trip_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(table(spark, tables_dir, "trips"), TRIP)


def fare_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(table(spark, tables_dir, "fares"), FARE)


def implausible_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return implausible_trips(clean_trip_table(spark, tables_dir))


def distance_plausibility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_plausibility(clean_trip_table(spark, tables_dir))


def fare_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_reconciliation(clean_fare_table(spark, tables_dir))


def duplicate_trip_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows(table(spark, tables_dir, "trips"))


def dedupe_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop exact repeats of raw trips, write the deduplicated table, and read it back."""
    path = new_work_dir(spark, "trips-deduped")
    table(spark, tables_dir, "trips").dropDuplicates().write.mode("overwrite").parquet(path)
    return read_table(spark, path)


def duplicate_fare_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_fare_keys(clean_fare_table(spark, tables_dir))


def unmatched_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_without_fare(clean_trip_table(spark, tables_dir), clean_fare_table(spark, tables_dir))


def unmatched_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares_without_trip(clean_fare_table(spark, tables_dir), clean_trip_table(spark, tables_dir))


def match_rate_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_rate_by_month(clean_trip_table(spark, tables_dir), clean_fare_table(spark, tables_dir))


def near_match_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_match_fares(clean_trip_table(spark, tables_dir), clean_fare_table(spark, tables_dir))


def fare_vs_driver_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean fare beside its driver's fare count and mean fare."""
    fares = clean_fare_table(spark, tables_dir)
    return window_stats(fares, ["hack_license"], "fare_amount", "driver_fares",
                        "driver_avg_fare").select(*CLEAN_FARE_COLUMNS, "driver_fares",
                                                  "driver_avg_fare")


def payment_type_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted payment code table: label, its clean fare rows, its code."""
    return fit_payment_codes(clean_fare_table(spark, tables_dir))


def encode_payment_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fares = clean_fare_table(spark, tables_dir)
    return encode_payment_types(fares, fit_payment_codes(fares))


def label_payment_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fares with the pinned payment code and description of the lookup table."""
    lookup = table(spark, tables_dir, "payment_codes").select(
        "payment_type", "payment_code", "description")
    return attach_lookup(clean_fare_table(spark, tables_dir), lookup, "payment_type")


# Reference SQL (DuckDB dialect over tables registered under their names).

_TRIP_CLAUSES_SQL = {
    "distance": "trip_distance > 0 AND trip_distance < 22",
    "duration": "trip_time_in_secs > 0 AND trip_time_in_secs < 5400",
    "rate_code": "rate_code <= 6",
    "passengers": "passenger_count <= 6",
    "vendor": "vendor_id = 'CMT'",
    "complete": " AND ".join(
        [f"{c} IS NOT NULL" for c in TRIP.fieldNames()]
        + [f"NOT isnan({f.name})" for f in TRIP.fields if isinstance(f.dataType, T.FloatType)]),
}

_FARE_CLAUSES_SQL = {
    "fare": "fare_amount > 0 AND fare_amount < 80",
    "surcharge": "surcharge >= 0",
    "mta_tax": "mta_tax >= 0",
    "tip": "tip_amount >= 0",
    "tolls": "tolls_amount >= 0",
    "total": "total_amount > 0 AND total_amount < 90",
    "vendor": "vendor_id = 'CMT'",
    "complete": " AND ".join(
        [f"{c} IS NOT NULL" for c in FARE.fieldNames()]
        + [f"NOT isnan({f.name})" for f in FARE.fields if isinstance(f.dataType, T.FloatType)]),
}


def _rejection_sql(source: str, clauses: dict[str, str]) -> str:
    flags = ", ".join(f"CAST(NOT coalesce(({sql}), false) AS INTEGER) AS {n}"
                      for n, sql in clauses.items())
    total = " + ".join(clauses)
    parts = [f"SELECT '{n}' AS clause, CAST(sum({n}) AS BIGINT) AS failed_rows, "
             f"CAST(count(*) FILTER (WHERE {n} = 1 AND failures = 1) AS BIGINT) AS sole_rows FROM f"
             for n in clauses]
    return (f"WITH f AS (SELECT *, {total} AS failures FROM (SELECT {flags} FROM {source}) x)\n"
            + "\nUNION ALL\n".join(parts))


def _null_profile_sql(source: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        nan = (f"count(*) FILTER (WHERE isnan({f.name}))"
               if isinstance(f.dataType, T.FloatType) else "0")
        blank = (f"count(*) FILTER (WHERE regexp_full_match({f.name}, "
                 r"'[\t\n\x0B\f\r\x{85}\pZ]*'))"
                 if isinstance(f.dataType, T.StringType) else "0")
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) AS rows, "
                     f"count(*) - count({f.name}) AS null_rows, CAST({nan} AS BIGINT) AS nan_rows, "
                     f"CAST({blank} AS BIGINT) AS blank_rows FROM {source}")
    return "\nUNION ALL\n".join(parts)


TRIP_REJECTION_REASONS_SQL = _rejection_sql("trips", _TRIP_CLAUSES_SQL)
FARE_REJECTION_REASONS_SQL = _rejection_sql("fares", _FARE_CLAUSES_SQL)
TRIP_NULL_PROFILE_SQL = _null_profile_sql("trips", TRIP)
FARE_NULL_PROFILE_SQL = _null_profile_sql("fares", FARE)

IMPLAUSIBLE_TRIPS_SQL = with_clean_tables("""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN passenger_count <= 0 THEN 'no_passengers' END,
      CASE WHEN rate_code < 1 THEN 'rate_code' END,
      CASE WHEN dropoff_datetime <= pickup_datetime THEN 'time_order' END,
      CASE WHEN pickup_longitude = 0 OR dropoff_longitude = 0 OR pickup_latitude = 0
                OR dropoff_latitude = 0 THEN 'zero_coordinate' END,
      CASE WHEN pickup_longitude NOT BETWEEN -180 AND 180
                OR dropoff_longitude NOT BETWEEN -180 AND 180
                OR pickup_latitude NOT BETWEEN -90 AND 90
                OR dropoff_latitude NOT BETWEEN -90 AND 90 THEN 'off_earth' END,
      CASE WHEN abs(trip_time_in_secs
                    - (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000) > 60
           THEN 'duration_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM clean_trips) t
WHERE len(reasons) > 0
""")

_USABLE_POINT = ("NOT isnan({lon}) AND NOT isnan({lat}) AND {lon} <> 0 AND {lat} <> 0"
                 " AND {lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90")

DISTANCE_PLAUSIBILITY_SQL = with_clean_tables(f"""
, p AS (
  SELECT medallion, hack_license, pickup_datetime, trip_distance,
         radians(CAST(pickup_latitude AS DOUBLE)) AS p1, radians(CAST(dropoff_latitude AS DOUBLE)) AS p2,
         radians(CAST(pickup_longitude AS DOUBLE)) AS l1,
         radians(CAST(dropoff_longitude AS DOUBLE)) AS l2
  FROM clean_trips
  WHERE {_USABLE_POINT.format(lon="pickup_longitude", lat="pickup_latitude")}
    AND {_USABLE_POINT.format(lon="dropoff_longitude", lat="dropoff_latitude")}
    AND NOT (pickup_longitude = dropoff_longitude AND pickup_latitude = dropoff_latitude)),
d AS (
  SELECT *, 2 * 3958.8 * asin(least(1.0, sqrt(pow(sin((p2 - p1) / 2), 2)
                             + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2)))) AS straight_miles
  FROM p)
SELECT medallion, hack_license, pickup_datetime, trip_distance, straight_miles,
       CAST(trip_distance AS DOUBLE) / straight_miles AS ratio
FROM d
""")

FARE_RECONCILIATION_SQL = with_clean_tables("""
, c AS (
  SELECT medallion, hack_license, pickup_datetime, payment_type, total_amount,
         CAST(fare_amount AS DOUBLE) + surcharge + mta_tax + tip_amount + tolls_amount
           AS computed_total,
         isinf(fare_amount) OR isinf(surcharge) OR isinf(mta_tax) OR isinf(tip_amount)
           OR isinf(tolls_amount) OR isinf(total_amount) AS infinite
  FROM clean_fares)
SELECT medallion, hack_license, pickup_datetime, payment_type, total_amount, computed_total,
       CASE WHEN infinite THEN NULL ELSE CAST(total_amount AS DOUBLE) - computed_total END
         AS difference
FROM c
WHERE infinite OR abs(CAST(total_amount AS DOUBLE) - computed_total) > 0.01
""")

DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {", ".join(TRIP.fieldNames())}, count(*) AS copies
FROM trips GROUP BY ALL HAVING count(*) > 1
"""

DEDUPED_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

DUPLICATE_FARE_KEYS_SQL = with_clean_tables("""
SELECT medallion, hack_license, pickup_datetime, count(*) AS fare_rows,
       count(DISTINCT (payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount,
                       total_amount)) AS versions,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM clean_fares GROUP BY 1, 2, 3 HAVING count(*) > 1
""")

_SAME_RIDE = ("{a}.medallion = {b}.medallion AND {a}.hack_license = {b}.hack_license"
              " AND {a}.pickup_datetime = {b}.pickup_datetime")

UNMATCHED_TRIPS_SQL = with_clean_tables(f"""
SELECT * FROM clean_trips t
WHERE NOT EXISTS (SELECT 1 FROM clean_fares f WHERE {_SAME_RIDE.format(a="t", b="f")})
""")

UNMATCHED_FARES_SQL = with_clean_tables(f"""
SELECT * FROM clean_fares f
WHERE NOT EXISTS (SELECT 1 FROM clean_trips t WHERE {_SAME_RIDE.format(a="t", b="f")})
""")

MATCH_RATE_BY_MONTH_SQL = with_clean_tables(f"""
, tk AS (SELECT medallion, hack_license, pickup_datetime, count(*) AS tc FROM clean_trips
         GROUP BY 1, 2, 3),
fk AS (SELECT medallion, hack_license, pickup_datetime, count(*) AS fc FROM clean_fares
       GROUP BY 1, 2, 3),
k AS (SELECT coalesce(tk.pickup_datetime, fk.pickup_datetime) AS pickup_datetime,
             coalesce(tc, 0) AS tc, coalesce(fc, 0) AS fc
      FROM tk FULL OUTER JOIN fk ON {_SAME_RIDE.format(a="tk", b="fk")})
SELECT CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(sum(tc) AS BIGINT) AS clean_trips,
       CAST(sum(CASE WHEN fc > 0 THEN tc ELSE 0 END) AS BIGINT) AS matched_trips,
       CAST(sum(fc) AS BIGINT) AS clean_fares,
       CAST(sum(CASE WHEN tc > 0 THEN fc ELSE 0 END) AS BIGINT) AS matched_fares,
       CAST(sum(tc * fc) AS BIGINT) AS ride_rows
FROM k GROUP BY 1
""")

NEAR_MATCH_FARES_SQL = with_clean_tables(f"""
, lonely AS (
  SELECT row_number() OVER () AS rid, * FROM clean_fares f
  WHERE NOT EXISTS (SELECT 1 FROM clean_trips t WHERE {_SAME_RIDE.format(a="t", b="f")})),
c AS (
  SELECT l.rid, l.medallion, l.hack_license, l.pickup_datetime AS fare_pickup, l.payment_type,
         l.total_amount, t.pickup_datetime AS trip_pickup,
         CAST((epoch_us(t.pickup_datetime) - epoch_us(l.pickup_datetime)) // 1000000 AS INTEGER)
           AS offset_secs
  FROM lonely l JOIN clean_trips t
    ON t.medallion = l.medallion AND t.hack_license = l.hack_license
   AND abs(epoch_us(t.pickup_datetime) - epoch_us(l.pickup_datetime)) <= 5000000)
SELECT medallion, hack_license, fare_pickup, payment_type, total_amount, trip_pickup, offset_secs
FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY abs(offset_secs), trip_pickup) AS rn
      FROM c) x
WHERE rn = 1
""")

FARE_VS_DRIVER_AVERAGE_SQL = with_clean_tables("""
SELECT *, count(*) OVER (PARTITION BY hack_license) AS driver_fares,
       avg(CAST(fare_amount AS DOUBLE)) OVER (PARTITION BY hack_license) AS driver_avg_fare
FROM clean_fares
""")

PAYMENT_TYPE_INDEX_SQL = with_clean_tables("""
SELECT payment_type, count(*) AS fare_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_type) - 1 AS INTEGER) AS code
FROM clean_fares GROUP BY payment_type
""")

ENCODED_PAYMENT_TYPES_SQL = with_clean_tables("""
, codes AS (SELECT payment_type,
                   CAST(row_number() OVER (ORDER BY count(*) DESC, payment_type) - 1 AS INTEGER)
                     AS code
            FROM clean_fares GROUP BY payment_type)
SELECT f.*, c.code AS payment_type_encoded
FROM clean_fares f JOIN codes c ON c.payment_type = f.payment_type
""")

LABELED_PAYMENT_TYPES_SQL = with_clean_tables("""
SELECT f.*, p.payment_code, p.description
FROM clean_fares f LEFT JOIN payment_codes p ON p.payment_type = f.payment_type
""")
