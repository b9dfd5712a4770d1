"""Ordered per-key sequences (a driver's trips in time order) without hot-key tasks.

A plain window partitioned by driver sends all of one driver's rows to one
task, which fails when one key holds a large share of the data. These
operators partition the window by (key, time bucket) instead and stitch the
buckets together through a small per-bucket summary: the last row of each
bucket, and the running state at its end. The summary has one row per key and
bucket, so the only per-key window runs over at most one row per bucket
(hours of the data's time span), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def with_time_bucket(df: DataFrame, ts: str, bucket_seconds: int = 3600) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(ts)) / (bucket_seconds * 1_000_000)))


def distinct_by_bucket(df: DataFrame, key: Sequence[str], ts: str,
                       bucket_seconds: int = 3600) -> DataFrame:
    """Distinct rows, hash-partitioned by (key, time bucket).

    The one shuffle serves both the deduplication (a hash on a subset of the
    grouping columns already clusters equal rows) and the bucketed windows
    that follow, which need exactly this partitioning.
    """
    return (with_time_bucket(df, ts, bucket_seconds)
            .repartition(*[F.col(k) for k in key], F.col(BUCKET)).distinct())


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], ts: str, bucket_seconds: int = 3600,
                  prefix: str = "prev_", whole_key: bool = False) -> DataFrame:
    """Add `prev_<c>` for each carried column: its value on the key's previous row.

    Rows are ordered by `order`, whose first column is the timestamp `ts`.
    The key's first row gets NULLs. `whole_key` takes each key in one window,
    for tables that have few rows per key, such as one per bucket.
    """
    key = list(key)
    if whole_key:
        w_key = Window.partitionBy(*key).orderBy(*order)
        return df.select("*", *[F.lag(c).over(w_key).alias(prefix + c) for c in carry])
    if BUCKET not in df.columns:
        df = with_time_bucket(df, ts, bucket_seconds)
    w_in = Window.partitionBy(*key, BUCKET).orderBy(*order)
    inner = df.select("*", *[F.lag(c).over(w_in).alias(prefix + c) for c in carry],
                      (F.row_number().over(w_in) == 1).alias("__first"))
    last = (inner.groupBy(*key, BUCKET)
            .agg(F.max_by(F.struct(*carry), _order_struct(order)).alias("__last")))
    w_b = Window.partitionBy(*key).orderBy(BUCKET)
    stitched = last.select(*key, BUCKET, F.lag("__last").over(w_b).alias("__before"))
    joined = inner.join(stitched, [*key, BUCKET], "left")
    fixed = [F.when(F.col("__first"), F.col("__before")[c]).otherwise(F.col(prefix + c))
             .alias(prefix + c) for c in carry]
    keep = [c for c in df.columns if c != BUCKET]
    return joined.select(*keep, *fixed, BUCKET)


def with_running_max(df: DataFrame, key: Sequence[str], order: Sequence[str],
                     value: Column, name: str, whole_key: bool = False) -> DataFrame:
    """Add `name`: the running maximum of `value` over the key's rows up to this one.

    Expects the bucket column of `with_previous` or `with_time_bucket`, unless
    `whole_key` takes each key in one window, as in `with_previous`.
    """
    key = list(key)
    if whole_key:
        w_key = (Window.partitionBy(*key).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(name, F.max(value).over(w_key))
    w_in = (Window.partitionBy(*key, BUCKET).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("__v", value).withColumn(name, F.max("__v").over(w_in))
    per_bucket = inner.groupBy(*key, BUCKET).agg(F.max("__v").alias("__bmax"))
    w_b = (Window.partitionBy(*key).orderBy(BUCKET)
           .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(*key, BUCKET, F.max("__bmax").over(w_b).alias("__carried"))
    joined = inner.join(carried, [*key, BUCKET], "left")
    return joined.withColumn(name, F.greatest(F.col(name), F.col("__carried"))).drop(
        "__v", "__carried")


def with_chain_start(df: DataFrame, key: Sequence[str], start: str, until: str, name: str,
                     bucket_seconds: int = 86_400) -> DataFrame:
    """Add `name`: the start of the chain that the row's span from `start` to `until` belongs to.

    Spans of a key that overlap or touch, directly or through others, form a chain.
    """
    key, order = list(key), [start, until]
    df = with_time_bucket(df, start, bucket_seconds)
    earlier = Window.partitionBy(*key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = (df.groupBy(*key, BUCKET).agg(F.max(until).alias("__until"))
               .select(*key, BUCKET, F.max("__until").over(before).alias("__carried")))
    reached = (df.withColumn("__reached", F.max(until).over(earlier)).join(carried, [*key, BUCKET], "left")
               .withColumn("__reached", F.greatest("__reached", "__carried")).drop("__carried"))
    begins = F.when(F.col("__reached").isNull() | (F.col(start) > F.col("__reached")), F.col(start))
    return with_running_max(reached, key, order, begins, name).drop("__reached", BUCKET)
