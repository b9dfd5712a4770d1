"""Fixed schemas of the taxi trip, fare and joined ride tables.

Raw CSV files carry no usable header: columns bind by position to these
schemas. Money, distance and coordinates are 32-bit floats, as in the source
data, so range checks see the rounded 32-bit value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw trip record: the 14 columns of a trip CSV file, in file order.
TRIP = T.StructType([
    T.StructField("medallion", T.StringType()),
    T.StructField("hack_license", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("rate_code", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_time_in_secs", T.IntegerType()),
    T.StructField("trip_distance", T.FloatType()),
    T.StructField("pickup_longitude", T.FloatType()),
    T.StructField("pickup_latitude", T.FloatType()),
    T.StructField("dropoff_longitude", T.FloatType()),
    T.StructField("dropoff_latitude", T.FloatType()),
])

# Raw fare record: the 11 columns of a fare CSV file, in file order.
FARE = T.StructType([
    T.StructField("medallion", T.StringType()),
    T.StructField("hack_license", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amount", T.FloatType()),
    T.StructField("surcharge", T.FloatType()),
    T.StructField("mta_tax", T.FloatType()),
    T.StructField("tip_amount", T.FloatType()),
    T.StructField("tolls_amount", T.FloatType()),
    T.StructField("total_amount", T.FloatType()),
])

# Joined ride: a trip with its fare, without identifiers or raw payment text.
RIDE = T.StructType([
    T.StructField("payment_type_encoded", T.IntegerType()),
    T.StructField("fare_amount", T.FloatType()),
    T.StructField("surcharge", T.FloatType()),
    T.StructField("mta_tax", T.FloatType()),
    T.StructField("tip_amount", T.FloatType()),
    T.StructField("tolls_amount", T.FloatType()),
    T.StructField("total_amount", T.FloatType()),
    T.StructField("rate_code", T.IntegerType()),
    T.StructField("store_and_fwd_flag_binary", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_time_in_secs", T.IntegerType()),
    T.StructField("trip_distance", T.FloatType()),
    T.StructField("pickup_longitude", T.FloatType()),
    T.StructField("pickup_latitude", T.FloatType()),
    T.StructField("dropoff_longitude", T.FloatType()),
    T.StructField("dropoff_latitude", T.FloatType()),
])

# Columns of a cleaned trip: vendor and raw flag dropped, binary flag appended.
CLEAN_TRIP_COLUMNS = [
    "medallion", "hack_license", "rate_code", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_time_in_secs", "trip_distance", "pickup_longitude",
    "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag_binary",
]

# Columns of a cleaned fare: vendor dropped, payment type kept as text.
CLEAN_FARE_COLUMNS = [
    "medallion", "hack_license", "pickup_datetime", "payment_type", "fare_amount",
    "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
]

# The key that pairs a trip with its fare.
RIDE_KEY = ["medallion", "hack_license", "pickup_datetime"]

RIDE_COLUMNS = RIDE.fieldNames()


def _cast(name: str, data_type: T.DataType) -> Column:
    # try_cast turns values the declared type cannot hold into NULL instead of failing.
    return F.col(name).try_cast(data_type).alias(name)


def conform(df: DataFrame, schema: T.StructType = RIDE) -> DataFrame:
    """Select the schema's columns in its order, each cast to its declared type.

    Columns outside the schema are dropped; a value the declared type cannot
    represent becomes NULL.
    """
    return df.select(*[_cast(f.name, f.dataType) for f in schema.fields])
