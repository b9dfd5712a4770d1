"""Landed CSV files: writing a line table out as files, and reading them back.

Each delivery writes its lines to one sub-folder of the landing folder,
`landed_until_us=<latest arrival of a file in it, microseconds since the epoch>/`.
The lines of many small delivered files share one landed file there, so the
number of files to list and open follows the amount of data. Every written line is
`<received_us>,<file name>,<line_no>,<original line>`: the leading fields carry
the arrival, the name and the source line number through Spark's CSV reader, and
the original fields follow them untouched, so they bind by position to the fixed
schema exactly as in the source file. The arrival time is a number, so it reads
back the same in any session time zone; the name is URL-encoded, so it holds no
comma or quote. Line 1 is the header and is dropped by number, whatever it says.
Empty lines are not written; any other line, even one of blanks, is a data
line whose fields simply come out NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.sources.files import CSV_OPTIONS, RAW_TIMESTAMPS, floats_as_text, typed_columns

LINE_NO = "line_no"
PROVENANCE = ["file_name", "line_no"]


# The sub-folder of a delivery, named by its latest arrival.
LANDED_UNTIL = "landed_until_us"


def land_lines(lines: DataFrame, folder: str) -> None:
    """Append a (file_name, received_at, line_no, line) table to a landing folder as CSV files."""
    lines = lines.where(F.col("line") != "").withColumn("received_us", F.unix_micros("received_at"))
    latest = lines.agg(F.max("received_us")).first()[0]
    # The dot keeps names such as `null` from being read as a missing value.
    name = F.url_encode(F.concat(F.lit("./"), "file_name")).alias("file_name")
    (lines.select(F.concat(F.to_csv(F.struct("received_us", name, LINE_NO)), F.lit(","), "line").alias("value"),
                  F.lit(latest).cast("long").alias(LANDED_UNTIL))
     .write.mode("append").partitionBy(LANDED_UNTIL).text(folder))


def landed_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("received_us", T.LongType()),
                         T.StructField("file_name", T.StringType()),
                         T.StructField(LINE_NO, T.IntegerType())] + floats_as_text(schema).fields + [
        T.StructField(LANDED_UNTIL, T.LongType())])


def _reader_options() -> dict[str, str]:
    return {**CSV_OPTIONS, **RAW_TIMESTAMPS, "header": "false"}


def _received_at() -> Column:
    return F.timestamp_micros(F.col("received_us")).alias("received_at")


def _file_name() -> Column:
    return F.expr("substring(try_url_decode(file_name), 3)").alias("file_name")


def data_rows(df: DataFrame, schema: T.StructType, with_received_at: bool) -> DataFrame:
    """Typed data rows (header dropped) as file_name, line_no, the schema's columns."""
    extra = [_received_at()] if with_received_at else []
    return df.where(F.col(LINE_NO) > 1).select(_file_name(), LINE_NO, *typed_columns(schema), *extra)


def read_landed(spark: SparkSession, folder: str, schema: T.StructType,
                with_received_at: bool = False) -> DataFrame:
    """Read every landed file with the fixed schema bound by position."""
    df = spark.read.schema(landed_schema(schema)).options(**_reader_options()).csv(folder)
    return data_rows(df, schema, with_received_at)


def _stream_fields(spark: SparkSession, folder: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(landed_schema(schema)).options(**_reader_options())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def stream_landed(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as `read_landed`, as a stream of files landing in the folder."""
    return data_rows(_stream_fields(spark, folder, schema, max_files_per_trigger), schema, True)


def stream_landed_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every landed line as a typed row with its provenance and arrival, header lines included."""
    return _stream_fields(spark, folder, schema).select(_file_name(), LINE_NO, *typed_columns(schema), _received_at())


LINE_TEXT = T.StructType([T.StructField("value", T.StringType()),
                          T.StructField(LANDED_UNTIL, T.LongType())])


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line as text: file_name, received_at, line_no, line (header included)."""
    return _split_origin(spark.read.schema(LINE_TEXT).text(folder))


def stream_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same lines as `read_landed_lines`, as a stream of files landing in the folder."""
    return _split_origin(spark.readStream.schema(LINE_TEXT).text(folder))


def _split_origin(raw: DataFrame) -> DataFrame:
    part = F.split("value", ",", 4)
    return (raw.select(part[0].cast("long").alias("received_us"), part[1].alias("file_name"),
                       part[2].cast("int").alias(LINE_NO), part[3].alias("line"))
            .select(_file_name(), _received_at(), LINE_NO, "line"))


def parse_lines(schema: T.StructType, line: str = "line") -> Column:
    """The line parsed by the CSV reader's rules into a struct, for `typed_columns` to convert."""
    return F.from_csv(F.col(line), floats_as_text(schema).simpleString(), _reader_options())


def field_count(line: str = "line") -> Column:
    """Number of comma-separated fields, a quoted field's commas not counted."""
    quoted = r'(?<=^|,)[ \t]*"(?:[^"]|"")*+(?:"|$)'
    stripped = F.regexp_replace(F.col(line), quoted, "q")
    return (F.length(stripped) - F.length(F.regexp_replace(stripped, ",", "")) + 1).cast("int")


def bad_columns(schema: T.StructType) -> Column:
    """Names, in schema order, of the schema's columns that are NULL or NaN in the row."""
    flags = []
    for f in schema.fields:
        c = F.col(f.name)
        bad = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            bad = bad | F.isnan(c)
        flags.append(F.when(bad, F.lit(f.name)))
    return F.array_compact(F.array(*flags))


def header_matches(schema: T.StructType, line: str = "line") -> Column:
    """True when the line's comma-separated names, trimmed and case-folded, are the schema's."""
    names = F.transform(F.split(F.col(line), ",", -1), lambda x: F.lower(F.trim(x)))
    expected = F.array(*[F.lit(n.lower()) for n in schema.fieldNames()])
    return F.coalesce(names == expected, F.lit(False))
