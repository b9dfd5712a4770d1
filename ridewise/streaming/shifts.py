"""Drivers' shifts, kept current as trip files land in any order.

A trip's span runs from its pickup to four hours after its dropoff. Spans of a driver
that overlap or touch form a shift. Every micro-batch puts its new trips together with
the shifts of their drivers and writes only the shifts that changed. A late
trip can join two shifts; the one that has lost its start is then marked as gone.

A shift is stored as one row per cab, with the span, trips and last dropoff in
that cab. Such rows can be joined again and again, and still tell how many
different cabs there were. A driver has few shifts a day, so a batch's work grows with its own trips
and the calendar, not with all trips so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewise.functions.columns import day_of
from ridewise.operators.sequence import with_chain_start
from ridewise.schemas import CLEAN_TRIP_COLUMNS
from ridewise.streaming.jobs import clean_trip_stream, replayed_feeds, run_stream
from ridewise.streaming.merge import BATCH, append_batch, append_keyed, read_if_exists, read_keyed

SHIFT = ["hack_license", "shift_start"]

# How long after a dropoff the next trip still belongs to the shift.
BREAK = "INTERVAL 4 HOURS"

MONTH = "pickup_month"


def new_trips(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the trips that no earlier batch brought, by pickup month, and return them."""
    trips = batch.select(*CLEAN_TRIP_COLUMNS).distinct().withColumn(MONTH, F.date_format(F.trunc(day_of(), "month"), "yyyy-MM"))
    stored = read_if_exists(spark, path) if batch_id else None
    if stored is not None:
        months = [r[0] for r in trips.select(MONTH).distinct().collect()]
        earlier = stored.where((F.col(BATCH) < batch_id) & F.col(MONTH).cast("string").isin(months))
        trips = trips.join(earlier.select(*CLEAN_TRIP_COLUMNS), CLEAN_TRIP_COLUMNS, "left_anti")
    append_batch(trips, path, batch_id, [MONTH])
    schema = trips.select(*CLEAN_TRIP_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{path}/{BATCH}={batch_id}")


def current_shifts(rows: DataFrame) -> DataFrame:
    """The valid rows per shift and cab: those of the latest batch that wrote the shift, unless it is gone."""
    latest = F.max(BATCH).over(Window.partitionBy(*SHIFT))
    return rows.withColumn("__latest", latest).where(F.col(BATCH) == F.col("__latest")).drop("__latest").where("trips > 0")


def changed_shifts(trips: DataFrame, shifts: DataFrame | None) -> DataFrame:
    """The shifts that new trips make or change, and those that they end, per cab."""
    until = F.greatest("pickup_datetime", "dropoff_datetime") + F.expr(BREAK)
    pieces = trips.select(
        "hack_license", F.lit(None).cast("timestamp").alias("old_start"), "medallion",
        F.col("pickup_datetime").alias("first"), until.alias("until"), F.col("dropoff_datetime").alias("shift_end"),
        F.lit(1).cast("long").alias("trips"))
    if shifts is not None:
        known = shifts.join(trips.select("hack_license").distinct(), "hack_license", "left_semi")
        pieces = pieces.unionByName(known.select("hack_license", F.col("shift_start").alias("old_start"), "medallion",
                                                 "first", "until", "shift_end", "trips"))
    totals = [F.min("first").alias("first"), F.max("until").alias("until"), F.max("shift_end").alias("shift_end"),
              F.sum("trips").alias("trips")]
    parts = (with_chain_start(pieces, ["hack_license"], "first", "until", "shift_start")
             .groupBy(*SHIFT, "old_start", "medallion").agg(*totals))
    # A shift without any new trip stays as it is stored.
    changed = (parts.withColumn("new", F.max(F.col("old_start").isNull()).over(Window.partitionBy(*SHIFT)))
               .where("new").drop("new"))
    gone = (changed.where("old_start <> shift_start").select("hack_license", F.col("old_start").alias("shift_start"))
            .distinct().withColumn("trips", F.lit(0).cast("long")))
    return changed.groupBy(*SHIFT, "medallion").agg(*totals).unionByName(gone, allowMissingColumns=True)


def update_shifts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery | None:
    """Take newly landed trip files into the shifts at `out`."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        trips = new_trips(session, batch, f"{out}/trips", batch_id)
        # A replay must not see what its own first attempt wrote.
        shifts = (current_shifts(read_keyed(session, f"{out}/shifts").where(F.col(BATCH) < batch_id))
                  if batch_id else None)
        append_keyed(changed_shifts(trips, shifts), f"{out}/shifts", batch_id, current_shifts)

    return run_stream(clean_trip_stream(spark, landing).writeStream.foreachBatch(merge)
                      .option("checkpointLocation", checkpoint), trigger)


def read_shifts(spark: SparkSession, path: str) -> DataFrame:
    """Every shift with its last dropoff, trips and number of different cabs."""
    return (current_shifts(read_keyed(spark, f"{path}/shifts")).groupBy(*SHIFT)
            .agg(F.max("shift_end").alias("shift_end"), F.sum("trips").alias("trips"),
                 F.count("medallion").alias("medallions")))


def stream_driver_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shifts after the recorded trip feed has landed, delivery by delivery."""
    return read_shifts(spark, replayed_feeds(spark, tables_dir, "driver-shifts", ["trip_feed"], update_shifts))
