"""The ride ledger: one current record per ride that either feed reports.

Every micro-batch of landed trip and fare files appends the latest trip line
and fare line that it brings for each ride. The ledger takes the latest of each
over all batches. So files may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewise.schemas import CLEAN_FARE_COLUMNS, CLEAN_TRIP_COLUMNS, RIDE_KEY
from ridewise.streaming.jobs import (LINE_ORDER, clean_fare_stream, clean_trip_stream, replayed_feeds,
                                     run_stream)
from ridewise.streaming.merge import append_keyed, read_keyed

TRIP_VALUES = [c for c in CLEAN_TRIP_COLUMNS if c not in RIDE_KEY]
FARE_VALUES = [c for c in CLEAN_FARE_COLUMNS if c not in RIDE_KEY]


def _latest(lines: DataFrame) -> DataFrame:
    """Per ride its latest trip and fare; the structs start with what orders them."""
    return lines.groupBy(*RIDE_KEY).agg(F.max("trip").alias("trip"), F.max("fare").alias("fare"))


def update_ledger(spark: SparkSession, trip_landing: str, fare_landing: str, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery | None:
    """Take newly landed trip and fare files into the ledger at `out`."""
    trips = clean_trip_stream(spark, trip_landing).select(
        *RIDE_KEY, F.struct(*LINE_ORDER, *TRIP_VALUES).alias("trip"))
    fares = clean_fare_stream(spark, fare_landing).select(
        *RIDE_KEY, F.struct(*LINE_ORDER, *FARE_VALUES).alias("fare"))
    lines = trips.unionByName(fares, allowMissingColumns=True)
    return run_stream(lines.writeStream
                      .foreachBatch(lambda batch, batch_id: append_keyed(_latest(batch), out, batch_id, _latest))
                      .option("checkpointLocation", checkpoint), trigger)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every ride with its trip values, its fare values and whether one of them is missing."""
    status = (F.when(F.col("trip").isNull(), "no_trip").when(F.col("fare").isNull(), "no_fare")
              .otherwise("complete"))
    return _latest(read_keyed(spark, path)).select(
        *[F.col(c) if c in RIDE_KEY else F.col(f"trip.{c}") for c in CLEAN_TRIP_COLUMNS],
        *[F.col(f"fare.{c}") for c in FARE_VALUES], status.alias("status"))


def ride_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after both recorded feeds have landed, delivery by delivery."""
    return read_ledger(spark, replayed_feeds(spark, tables_dir, "ledger", ["trip_feed", "fare_feed"], update_ledger))
