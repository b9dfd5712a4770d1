"""Streaming jobs over landed trip and fare files.

Every job reads a landing folder as a file stream (`readStream.csv`), parses
and cleans with the batch rules, and keeps its progress in a checkpoint
folder: the file source records which files each micro-batch took, so a
restarted query neither skips nor repeats a file. Appends go to the file
sink, whose commit log makes them exactly-once; keyed results go to a folder
per micro-batch, which a replay overwrites, so a replayed batch changes
nothing. By default queries run with the `availableNow` trigger: they take
every file that has landed, stop, and resume from the checkpoint on the next
run; pass a `trigger` to keep one running instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewise.operators.cleaning import clean_fares, clean_trips
from ridewise.schemas import CLEAN_FARE_COLUMNS, CLEAN_TRIP_COLUMNS, FARE, RIDE_KEY, TRIP
from ridewise.sources.files import read_table
from ridewise.sources.landing import PROVENANCE, stream_landed, stream_landed_lines
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir
from ridewise.streaming.merge import (BATCH, append_batch, append_keyed, latest_rows, pick_per_key,
                                      read_if_exists, read_keyed)
from ridewise.streaming.replay import replay

FARE_AMOUNTS = CLEAN_FARE_COLUMNS[3:]

# Keeps the state of a stream in RocksDB instead of executor memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def join_state(spark: SparkSession) -> dict[str, str]:
    """Settings for a join of two streams, whose state is kept on disk.

    Every micro-batch commits all parts of the state, however little they hold, and a stream keeps
    the number of parts that it first started with. So there are as many as tasks can run
    at once (`spark.default.parallelism`), whatever number the session's other shuffles use.
    Stored rows aren't counted, as that takes a read before every write.
    """
    return STATE_ON_DISK | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
                            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def run_stream(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery | None:
    """Start the query. By default take every landed file, stop, and raise any failure;
    with a `trigger` (for example {"processingTime": "1 minute"}) keep running and
    return the query."""
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start(path) if path else writer.start()
    if trigger is not None:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Queries started within keep these settings; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Stream definitions (unstarted), each a DataFrame over a landing folder.

def clean_trip_stream(spark: SparkSession, landing: str) -> DataFrame:
    return clean_trips(stream_landed(spark, landing, TRIP), keep=[*PROVENANCE, "received_at"])


def clean_fare_stream(spark: SparkSession, landing: str) -> DataFrame:
    return clean_fares(stream_landed(spark, landing, FARE), keep=[*PROVENANCE, "received_at"])


# Starters: each takes every landed file not yet processed and stops.

def append_clean_trips(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery | None:
    """Append the clean rows of newly landed trip files to the clean trip table."""
    rows = clean_trip_stream(spark, landing).select(*CLEAN_TRIP_COLUMNS, *PROVENANCE)
    return run_stream(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint),
                trigger, out)


def append_clean_fares(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery | None:
    """Append the clean rows of newly landed fare files to the clean fare table."""
    rows = clean_fare_stream(spark, landing).select(*CLEAN_FARE_COLUMNS, *PROVENANCE)
    return run_stream(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint),
                trigger, out)


def append_paired_rides(spark: SparkSession, trip_landing: str, fare_landing: str, out: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Pair clean trip and fare lines as both feeds land (stream-stream inner join).

    No watermark: a fare may land any time after its trip, so both sides stay
    in the state store, which is kept on disk.
    """
    trips = clean_trip_stream(spark, trip_landing).select(
        F.col("file_name").alias("trip_file"), F.col("line_no").alias("trip_line_no"),
        *CLEAN_TRIP_COLUMNS)
    fares = clean_fare_stream(spark, fare_landing).select(
        F.col("file_name").alias("fare_file"), F.col("line_no").alias("fare_line_no"),
        *[F.col(c).alias(f"__f_{c}") if c in RIDE_KEY else F.col(c) for c in CLEAN_FARE_COLUMNS])
    cond = [trips[c] == fares[f"__f_{c}"] for c in RIDE_KEY]
    pairs = trips.join(fares, cond, "inner").select(
        "trip_file", "trip_line_no", "fare_file", "fare_line_no", *CLEAN_TRIP_COLUMNS,
        *FARE_AMOUNTS)
    with settings(spark, join_state(spark)):
        return run_stream(pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint),
                    trigger, out)


LINE_ORDER = ["received_at", "file_name", "line_no"]
LATEST_FARES = latest_rows(RIDE_KEY, LINE_ORDER)


def merge_fare_corrections(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery | None:
    """Keep one fare per ride key, the clean line of the latest received file: see `current_fares`."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        append_keyed(pick_per_key(batch, RIDE_KEY, LINE_ORDER), out, batch_id, LATEST_FARES)

    return run_stream(clean_fare_stream(spark, landing).writeStream.foreachBatch(merge)
                .option("checkpointLocation", checkpoint), trigger)


def current_fares(spark: SparkSession, path: str) -> DataFrame:
    """The fare table that `merge_fare_corrections` keeps at `path`."""
    return LATEST_FARES(read_keyed(spark, path)).select(*CLEAN_FARE_COLUMNS, *PROVENANCE)


def base_name(col: str = "file_name") -> Column:
    """The file name of the first delivery: a '-resent' before '.csv' removed."""
    return F.regexp_replace(F.col(col), r"-resent(\.csv)$", "$1")


def append_first_copies(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery | None:
    """Append each data line once: the earliest copy of the first micro-batch that brings it.

    Stored lines are kept in one folder per source folder, so a batch is
    compared with the lines of the source folders that its own files name.
    """
    lines = (stream_landed_lines(spark, landing).where(F.col("line_no") > 1)
             .withColumn("base_name", base_name())
             # An empty folder name would be read back as null, hence the dot.
             .withColumn("source_folder", F.concat(F.lit("./"), F.regexp_replace("base_name", "[^/]*$", ""))))
    copy_key = ["base_name", "line_no", "line"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        first = pick_per_key(batch, copy_key, ["received_at", "file_name"], keep="first")
        stored = read_if_exists(spark, out) if batch_id else None
        if stored is not None:
            folders = [r[0] for r in batch.select("source_folder").distinct().collect()]
            earlier = stored.where((F.col(BATCH) < batch_id) & F.col("source_folder").isin(folders))
            first = first.join(earlier.select(*copy_key), copy_key, "left_anti")
        append_batch(first, out, batch_id, ["source_folder"])

    return run_stream(lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint),
                trigger)


def _append_changed(agg: DataFrame, key: str, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery | None:
    """Append the changed groups of a streaming aggregation after every micro-batch."""
    return run_stream(agg.writeStream.outputMode("update")
                .foreachBatch(lambda batch, batch_id: append_keyed(batch, out, batch_id, latest_rows([key])))
                .option("checkpointLocation", checkpoint), trigger)


def count_pickups_15min(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery | None:
    """Running trip and passenger counts per 15-minute pickup window."""
    trips = clean_trip_stream(spark, landing)
    agg = (trips.groupBy(F.window("pickup_datetime", "15 minutes").alias("w"))
           .agg(F.count(F.lit(1)).alias("trips"),
                F.sum(F.col("passenger_count").cast("long")).alias("passengers"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "trips", "passengers"))
    return _append_changed(agg, "window_start", out, checkpoint, trigger)


def sum_driver_earnings(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery | None:
    """Running fare count, total and latest arrival per driver."""
    fares = clean_fare_stream(spark, landing)
    agg = (fares.groupBy("hack_license")
           .agg(F.count(F.lit(1)).alias("fares"),
                F.sum(F.col("total_amount").cast("double")).alias("total_sum"),
                F.max("received_at").alias("last_received_at")))
    return _append_changed(agg, "hack_license", out, checkpoint, trigger)


def count_with_watermark(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         delay_secs: int = 86_400, window: str = "1 hour",
                         trigger: dict | None = None) -> StreamingQuery | None:
    """Hourly trip counts that drop lines behind a one-day event-time watermark.

    The watermark follows Spark's rule: at each micro-batch it is the largest
    pickup seen in earlier batches minus the delay. Each batch writes its own
    counted and dropped contributions under its batch id (overwritten on
    replay), plus the largest pickup seen so far, so reruns stay exact.
    """
    trips = clean_trip_stream(spark, landing)
    delay = F.expr(f"INTERVAL {delay_secs} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark = spark.read.parquet(f"{out}/max_seen/{batch_id - 1}").first()[0] if batch_id else None
        batch = batch.select("pickup_datetime").persist()
        b = batch.withColumn("late", F.lit(False) if mark is None else
                             F.col("pickup_datetime") < (F.lit(mark) - delay))
        contrib = (b.groupBy(F.window("pickup_datetime", window).alias("w"))
                   .agg(F.count(F.when(~F.col("late"), 1)).alias("trips"),
                        F.count(F.when(F.col("late"), 1)).alias("dropped_lines"))
                   .select(F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "trips", "dropped_lines"))
        contrib.write.mode("overwrite").parquet(f"{out}/contributions/batch_id={batch_id}")
        (batch.agg(F.greatest(F.max("pickup_datetime"), F.lit(mark).cast("timestamp")).alias("max_pickup"))
         .write.mode("overwrite").parquet(f"{out}/max_seen/{batch_id}"))
        batch.unpersist()

    return run_stream(trips.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint),
                trigger)


def watermark_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final hourly counts and dropped lines from the per-batch contributions."""
    contrib = read_if_exists(spark, f"{out}/contributions")
    if contrib is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                         "trips bigint, dropped_lines bigint")
    return (contrib.groupBy("window_start", "window_end")
            .agg(F.sum("trips").alias("trips"), F.sum("dropped_lines").alias("dropped_lines")))


# Jobs over a folder of tables: replay the recorded feeds and run the stream after each delivery.

def replayed_feeds(spark: SparkSession, tables_dir: str, name: str, feeds: list[str],
              start: Callable[..., None]) -> str:
    work = new_work_dir(spark, name)
    landings = [f"{work}/landing-{f}" for f in feeds]
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    recorded = [(table(spark, tables_dir, f), folder) for f, folder in zip(feeds, landings)]
    replay(recorded, lambda: start(spark, *landings, out, checkpoint))
    return out


def ingest_trip_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "ingest-trips", ["trip_feed"], append_clean_trips)
    return read_table(spark, out)


def ingest_fare_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "ingest-fares", ["fare_feed"], append_clean_fares)
    return read_table(spark, out)


def stream_build_rides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "stream-rides", ["trip_feed", "fare_feed"],
                    append_paired_rides)
    return read_table(spark, out)


def upsert_fare_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "fare-corrections", ["fare_feed"], merge_fare_corrections)
    return current_fares(spark, out)


def stream_dedupe_redelivered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "first-copies", ["trip_feed"], append_first_copies)
    return read_table(spark, out).select("file_name", "line_no", "received_at", "line")


def stream_pickup_counts_15min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "pickups-15min", ["trip_feed"], count_pickups_15min)
    return latest_rows(["window_start"])(read_keyed(spark, out)).select("window_start", "window_end", "trips", "passengers")


def stream_driver_running_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "driver-earnings", ["fare_feed"], sum_driver_earnings)
    return latest_rows(["hack_license"])(read_keyed(spark, out)).select("hack_license", "fares", "total_sum",
                                                                         "last_received_at")


def stream_late_line_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = replayed_feeds(spark, tables_dir, "late-drops", ["trip_feed"], count_with_watermark)
    return watermark_counts(spark, out)
