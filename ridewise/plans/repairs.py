"""Quarantined trip lines that can be completed: of pickup, dropoff and trip time, any two give the third."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_trips
from ridewise.plans.feeds import parsed_lines, quarantine, recorded_lines
from ridewise.schemas import TRIP
from ridewise.sources.files import read_table, write_parquet
from ridewise.sources.landing import PROVENANCE, bad_columns
from ridewise.sources.workspace import new_work_dir

SECOND = 1_000_000


def _missing_times() -> dict[str, Column]:
    """What each time follows from; null if its type can't hold the value."""
    pickup, dropoff = F.unix_micros("pickup_datetime"), F.unix_micros("dropoff_datetime")
    driven = F.col("trip_time_in_secs").cast("long") * SECOND
    whole_seconds = F.floor((dropoff - pickup) / F.lit(SECOND).cast("decimal(7,0)")).cast("long")
    return {"pickup_datetime": F.timestamp_micros(dropoff - driven),
            "dropoff_datetime": F.timestamp_micros(pickup + driven),
            "trip_time_in_secs": whole_seconds.try_cast("int")}


def repaired_trips(lines: DataFrame) -> DataFrame:
    """The clean trips of lines that lack exactly one of the three times, with the name of the column filled."""
    times, bad = _missing_times(), bad_columns(TRIP)
    lacks_time = reduce(Column.__or__, [F.col(name).isNull() for name in times])
    damaged = (parsed_lines(lines.where(F.col("line_no") > 1), TRIP).where(lacks_time)
               .withColumn("repaired_column", F.when(F.size(bad) == 1, bad[0])))
    filled = damaged.where(F.col("repaired_column").isin(*times)).withColumns(
        {name: F.coalesce(name, value) for name, value in times.items()})
    return clean_trips(filled, keep=[*PROVENANCE, "repaired_column"])


def repair_quarantine(spark: SparkSession, lines: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Append the repaired trips to the clean trip table and leave all other damaged lines in quarantine.

    The clean table has `file_name`, `line_no` and `repaired_column` beside the trip columns.
    Lines that it already holds are not added again, so the job can be repeated.
    `lines` are read several times; a stored copy of `parsed_lines` saves parsing them each time.
    """
    repaired = repaired_trips(lines).dropDuplicates(PROVENANCE)
    held = read_table(spark, clean_path).select(*PROVENANCE)
    repaired.join(held, PROVENANCE, "left_anti").write.mode("append").parquet(clean_path)
    write_parquet(quarantine(lines, TRIP).join(repaired.select(*PROVENANCE), PROVENANCE, "left_anti"), quarantine_path)


def repair_quarantined_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the recorded trip lines, repair what can be repaired, and return what that added to the clean table.

    The parsed lines are stored first: Spark moves filters below the parsing and would parse a line for each condition.
    """
    folder = new_work_dir(spark, "repaired-trips")
    lines = recorded_lines(spark, tables_dir, "trip")
    write_parquet(parsed_lines(lines.where(F.col("line_no") > 1), TRIP), f"{folder}/parsed")
    parsed = read_table(spark, f"{folder}/parsed")
    clean = clean_trips(parsed, keep=PROVENANCE)
    write_parquet(clean.withColumn("repaired_column", F.lit(None).cast("string")), f"{folder}/clean")
    repair_quarantine(spark, parsed, f"{folder}/clean", f"{folder}/quarantine")
    added = read_table(spark, f"{folder}/clean").where(F.col("repaired_column").isNotNull())
    return added.select(*PROVENANCE, *[c for c in clean.columns if c not in PROVENANCE], "repaired_column")
