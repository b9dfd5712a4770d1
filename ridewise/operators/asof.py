"""As-of join: each row beside the latest earlier row of another table with the same key.

Both tables are merged into one time order per key and time bucket, and the
last right-hand row is carried along. Across buckets it is carried through one
row per key and bucket. So a key that holds a large share of all rows is
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.operators.sequence import BUCKET, with_time_bucket


def with_last_before(left: DataFrame, right: DataFrame, key: Sequence[str], ts: str, last: str,
                     bucket_seconds: int = 86_400) -> DataFrame:
    """Add the struct column `last`: the right-hand row of the key with the latest `ts` before the left row's.

    `right` has the key, `ts` and further columns; its latest row is the largest in the order of
    its columns after the key. Without an earlier row `last` is null. Rows whose
    key or time is null pair with nothing.
    """
    key = list(key)
    carried = F.struct(ts, *[c for c in right.columns if c not in {*key, ts}])
    # At equal times left rows come first, so that they see only what is strictly earlier.
    events = with_time_bucket(
        left.select(*key, ts, F.struct(*left.columns).alias("__row")).unionByName(
            right.dropna(subset=[*key, ts]).select(*key, ts, carried.alias("__last")), allowMissingColumns=True),
        ts, bucket_seconds)
    so_far = (Window.partitionBy(*key, BUCKET).orderBy(ts, F.col("__row").isNull(), "__last")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = events.withColumn("__here", F.last("__last", ignorenulls=True).over(so_far))
    before = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (events.groupBy(*key, BUCKET).agg(F.max("__last").alias("__last"))
               .select(*key, BUCKET, F.last("__last", ignorenulls=True).over(before).alias("__earlier")))
    same = [merged[c].eqNullSafe(buckets[c]) if c == BUCKET else merged[c] == buckets[c] for c in [*key, BUCKET]]
    return (merged.where(F.col("__row").isNotNull()).join(buckets, same, "left")
            .select("__row.*", F.coalesce("__here", "__earlier").alias(last)))
