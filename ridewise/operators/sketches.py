"""Heavy hitters in bounded memory, from Spark's frequent-items sketch.

A sketch keeps a fixed number of items with their counts. Sketches merge, so
they are combined in two steps: first per group of tasks, then over the groups.
No task merges more than a share of them, however many tasks the scan has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups of tasks whose sketches are merged side by side.
GROUPS = 256


def heavy_hitters(df: DataFrame, item: Column, support: float) -> DataFrame:
    """Items (one value each) that hold at least `support` of all rows: item, est_count.

    Counts are never too low, and too high by less than a tenth of `support` of
    all rows. So every item at or above `support` is reported, and none below
    nine tenths of it.
    """
    tracked = int(round(20 / support))
    sketch = F.expr(f"approx_top_k_accumulate(item, {tracked})")
    groups = (df.select(item.alias("item"), F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("tasks"))
              .groupBy("tasks").agg(sketch.alias("sketch"), F.count("item").alias("rows")))
    merged = groups.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"),
                        F.sum("rows").alias("rows")).where(F.col("rows") > 0)
    return (merged.select("rows", F.explode(F.expr(f"approx_top_k_estimate(sketch, {tracked})")).alias("found"))
            .where(F.col("found.count") >= F.col("rows") * support)
            .select("found.item", F.col("found.count").alias("est_count")))
