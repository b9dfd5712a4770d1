"""General table operators: preview, grouped and windowed statistics, top-k with ties.

Grouped statistics use partial aggregation, so skewed keys cost one row per
key per task in the shuffle. Top-k filters on `rank()` let Spark insert a
partial window group limit before the shuffle, so each task forwards only its
own top rows (ties kept) instead of its whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order: Sequence[str | Column] = ()) -> DataFrame:
    """Any `n` rows, or the first `n` in `order` when given (a top-k, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def money_sum(c: str) -> Column:
    """Sum of a 32-bit column in double precision; infinite when a summed value is."""
    return F.sum(F.col(c).cast("double"))


def grouped_stats(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Row count plus avg, min, max and double sum of each measure per key.

    `measures` maps an input column to its output prefix.
    """
    aggs = [F.count(F.lit(1)).alias("rides")]
    for column, prefix in measures.items():
        aggs += [
            F.avg(F.col(column).cast("double")).alias(f"{prefix}_avg"),
            F.min(column).alias(f"{prefix}_min"),
            F.max(column).alias(f"{prefix}_max"),
            money_sum(column).alias(f"{prefix}_sum"),
        ]
    return df.groupBy(*keys).agg(*aggs)


def window_stats(df: DataFrame, keys: Sequence[str], measure: str,
                 count_name: str, avg_name: str) -> DataFrame:
    """Attach each group's row count and mean of `measure` to every row of the group.

    Computed as an aggregate joined back on the key rather than an unordered
    window, so a hot key is pre-aggregated per task instead of being gathered
    whole into one task.
    """
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                  F.avg(F.col(measure).cast("double")).alias(avg_name))
    return df.join(stats, list(keys), "inner")


def top_with_ties(df: DataFrame, order: Column, k: int, rank_name: str, partition_by: Sequence[str]) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead in `order`) in their partition is at most k."""
    w = Window.partitionBy(*partition_by).orderBy(order)
    return df.withColumn(rank_name, F.rank().over(w).cast("int")).where(F.col(rank_name) <= k)


def top_values_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank by descending `value` over the whole table is at most k.

    Values are counted first. The k largest, which hold at least k rows, are
    ranked and joined back, so rows that tie never gather in one task.
    """
    largest = df.groupBy(value).agg(F.count(F.lit(1)).alias("__rows")).orderBy(F.desc(value)).limit(k)
    ahead = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (largest.withColumn(rank_name, (F.coalesce(F.sum("__rows").over(ahead), F.lit(0)) + 1).cast("int"))
             .where(F.col(rank_name) <= k).select(F.col(value).alias("__value"), rank_name))
    return df.join(ranks, F.col(value) == F.col("__value")).drop("__value")
