"""Trips whose fare hasn't arrived in time, reported while both feeds land.

The feeds meet in a stream-stream outer join on the ride key and the times of
arrival. Its clock is the arrival time that both feeds have reached: once no
fare can come in time any more, the trip is reported and forgotten, and so is
a fare that no later trip can use. State therefore covers the allowed delays
and not the whole past.

Files must land in the order of `received_at`; lines of a file that arrives
behind the clock are ignored.

Spark forgets on a restart how far each single feed has come. So every start
notes the latest arrival of either feed in a folder that the join reads too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewise.functions.rules import fare_rule, trip_rule
from ridewise.schemas import FARE, RIDE_KEY, TRIP
from ridewise.sources.landing import LANDED_UNTIL, LINE_NO, stream_landed_rows
from ridewise.streaming.jobs import join_state, replayed_feeds, run_stream, settings

# A fare may come up to so many days after its trip line, and before it.
DAYS_AFTER, DAYS_BEFORE = 7, 120


def _arrivals(spark: SparkSession, landing: str, noted: str) -> DataFrame:
    """Note the latest arrival in the landing folder, and stream all notes."""
    landed = [int(us) for file in spark.read.text(landing).inputFiles() for us in re.findall(rf"/{LANDED_UNTIL}=(\d+)/", file)]
    latest = spark.createDataFrame([(max(landed),)] if landed else [], "received_us long")
    latest.write.mode("append").parquet(noted)
    return (spark.readStream.schema("received_us long").parquet(noted)
            .select(F.timestamp_micros("received_us").alias("received_at")))


def _clean_lines(spark: SparkSession, landing: str, noted: str, schema: T.StructType, rule: Column) -> DataFrame:
    """The clean lines of a feed, on a clock that every landed file moves on, also one without clean lines."""
    lines = (stream_landed_rows(spark, landing, schema)
             .unionByName(_arrivals(spark, landing, noted), allowMissingColumns=True)
             .withWatermark("received_at", "0 seconds"))
    # Spark would filter before it reads the clock, but not by a condition on the clock's own column.
    return (lines.where(F.when(F.col("received_at").isNotNull(), (F.col(LINE_NO) > 1) & rule))
            .withColumn("ride", F.struct(*RIDE_KEY)))


def report_unpaired_trips(spark: SparkSession, trip_landing: str, fare_landing: str, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery | None:
    """Append each clean trip line that no fare line has paired with by the time it is due."""
    trips = (_clean_lines(spark, trip_landing, f"{checkpoint}-arrivals/trips", TRIP, trip_rule())
             .select("ride", "file_name", "line_no", "received_at"))
    fares = (_clean_lines(spark, fare_landing, f"{checkpoint}-arrivals/fares", FARE, fare_rule())
             .select(F.col("ride").alias("paid_ride"), F.col("received_at").alias("fare_received_at")))
    in_time = ((F.col("fare_received_at") <= F.col("received_at") + F.expr(f"INTERVAL {DAYS_AFTER} DAYS"))
               & (F.col("fare_received_at") >= F.col("received_at") - F.expr(f"INTERVAL {DAYS_BEFORE} DAYS")))
    # A day has 24 hours in UTC, also when clocks change.
    with settings(spark, join_state(spark) | {"spark.sql.session.timeZone": "UTC"}):
        unpaired = (trips.join(fares, (F.col("ride") == F.col("paid_ride")) & in_time, "left_outer")
                    .where(F.col("fare_received_at").isNull())
                    .select("file_name", "line_no", "received_at", "ride.*"))
        return run_stream(unpaired.writeStream.format("parquet").option("checkpointLocation", checkpoint), trigger, out)


def stream_unpaired_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips reported after both recorded feeds have landed, delivery by delivery."""
    out = replayed_feeds(spark, tables_dir, "unpaired-trips", ["trip_feed", "fare_feed"], report_unpaired_trips)
    return spark.read.parquet(out)
