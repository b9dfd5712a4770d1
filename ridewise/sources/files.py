"""Readers and writers of the project's file formats.

Raw trip and fare data arrive as CSV files with a header line. The reader
binds fields to the fixed schema by position, trims unquoted padding, reads
the token `null` as NULL and leaves unparseable fields NULL (PERMISSIVE mode),
so bad lines never fail a job; cleaning removes them later. Tables between
jobs are Parquet, which keeps 32-bit floats and microsecond timestamps exact
and lets scans skip columns and row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.schemas import FARE, TRIP

# Reader options of the raw CSV files.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "nullValue": "null",
    "mode": "PERMISSIVE",
    "timeZone": "UTC",
}

# Timestamps in raw files: ISO form, the same with a blank, or a bare date; anything shorter is none.
RAW_TIMESTAMPS = {"timestampFormat": "[yyyy-MM-dd'T'HH:mm:ss][yyyy-MM-dd HH:mm:ss][yyyy-MM-dd]"}

# What raw files may hold as a float. Java would also take texts such as `2f`, `0x1p3` or `Infinity`.
FLOAT_TEXT = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Inf)$"

# Writer options of CSV exports: header per part, full microsecond timestamps in UTC.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             **options) -> DataFrame:
    """Read CSV files or folders with a fixed schema bound by position."""
    opts = {**CSV_OPTIONS, **{k: str(v) for k, v in options.items()}}
    return spark.read.schema(schema).options(**opts).csv(path)


def floats_as_text(schema: T.StructType) -> T.StructType:
    """The schema to read raw fields with; `typed_columns` then converts the floats."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.FloatType) else f.dataType)
                         for f in schema.fields])


def typed_columns(schema: T.StructType, row: str = "") -> list[Column]:
    """The schema's columns of fields read with `floats_as_text`, from the struct `row` if named."""
    columns = []
    for f in schema.fields:
        value = F.col(f"{row}.{f.name}" if row else f.name)
        if isinstance(f.dataType, T.FloatType):
            value = F.when(value.rlike(FLOAT_TEXT), value.try_cast(f.dataType))
        columns.append(value.alias(f.name))
    return columns


def _read_raw(spark: SparkSession, path: str | list[str], schema: T.StructType, options: dict) -> DataFrame:
    return read_csv(spark, path, floats_as_text(schema), **RAW_TIMESTAMPS | options).select(*typed_columns(schema))


def read_trips_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Raw trip records from trip CSV files (14 typed columns)."""
    return _read_raw(spark, path, TRIP, options)


def read_fares_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Raw fare records from fare CSV files (11 typed columns)."""
    return _read_raw(spark, path, FARE, options)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table: a file or a folder of part files."""
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, each with a header, replacing an earlier folder."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                  only_present_partitions: bool = False) -> None:
    """Write a Parquet table, replacing an earlier copy.

    Rows are gathered by partition folder first, and large folders split, so
    that the number of files follows the size of the data.
    With `only_present_partitions`, only the partition folders that the new
    rows fall into are replaced and all others are left untouched.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_present_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
