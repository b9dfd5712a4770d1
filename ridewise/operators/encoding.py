"""Frequency-based payment type codes and pinned lookups.

Fitting counts labels with a partial (map-side) aggregation, so the shuffle
carries one row per label per task however skewed the labels are. Labels are
numbered along a distributed sort. The code table is written and read back, so
Spark knows its true size and plans the join that applies it: a broadcast while
the table is small, which also spares the labels that most rows share a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.sources.workspace import new_work_dir


def label_counts(fares: DataFrame, label: str = "payment_type") -> DataFrame:
    return (fares.where(F.col(label).isNotNull())
            .groupBy(label).agg(F.count(F.lit(1)).alias("fare_rows")))


def fit_payment_codes(fares: DataFrame, label: str = "payment_type") -> DataFrame:
    """Columns payment_type, fare_rows and code, the table that `encode_payment_types` applies.

    Code 0 for the most frequent label, then by descending count; ties by label code points.
    """
    spark = fares.sparkSession
    folder = new_work_dir(spark, "payment-codes")
    (label_counts(fares, label).withColumnRenamed(label, "payment_type")
     .orderBy(F.desc("fare_rows"), F.asc("payment_type"))
     .select("payment_type", "fare_rows", F.spark_partition_id().alias("part"),
             F.monotonically_increasing_id().alias("place"))
     .write.parquet(f"{folder}/ordered"))
    ordered = spark.read.parquet(f"{folder}/ordered")
    # One row per task of the sort: how many labels come before it, and its first place.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("part").agg(F.count(F.lit(1)).alias("labels"), F.min("place").alias("start"))
             .select("part", "start", F.coalesce(F.sum("labels").over(before), F.lit(0)).alias("ahead")))
    (ordered.join(parts, "part")
     .select("payment_type", "fare_rows", (F.col("ahead") + F.col("place") - F.col("start")).cast("int").alias("code"))
     .write.parquet(f"{folder}/codes"))
    return spark.read.parquet(f"{folder}/codes")


def encode_payment_types(fares: DataFrame, codes: DataFrame, label: str = "payment_type",
                         out: str = "payment_type_encoded") -> DataFrame:
    """Append the fitted code of each row's label.

    A NULL or unseen label fails the job instead of receiving a guessed code.
    """
    table = codes.select(F.col("payment_type").alias("__label"), F.col("code").alias("__code"))
    joined = fares.join(table, F.col(label) == F.col("__label"), "left")
    code = F.when(F.col("__code").isNull(),
                  F.raise_error(F.concat(F.lit("payment type without a fitted code: "),
                                         F.coalesce(F.col(label), F.lit("<null>")))))
    return (joined.withColumn(out, code.otherwise(F.col("__code")).cast("int"))
            .drop("__label", "__code"))


def attach_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left-join a keyed lookup table; rows without a match get NULLs.

    The lookup must have unique keys, so no row is dropped or repeated.
    """
    other = [c for c in lookup.columns if c != on]
    right = lookup.select(F.col(on).alias("__key"), *other)
    return df.join(right, F.col(on) == F.col("__key"), "left").drop("__key")
