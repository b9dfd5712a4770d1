"""Bucketed per-key sequences equal plain windows, across bucket edges and a hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridewise.operators.sequence import with_previous, with_running_max


def _rows():
    # Made-up trips: one hot driver with most rows, a few others, gaps of all sizes.
    rng = random.Random(7)
    start = dt.datetime(2013, 1, 1)
    rows = []
    for key, n in [("hot", 600), ("b", 40), ("c", 1), ("d", 25)]:
        t = start
        for i in range(n):
            t += dt.timedelta(seconds=rng.choice([30, 600, 3000, 20000, 90000]))
            rows.append((key, t, t + dt.timedelta(seconds=rng.randrange(60, 4000)), i))
    return rows


def test_previous_and_running_max_match_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, p timestamp, d timestamp, i int")
    seq = with_previous(df, ["k"], ["p", "d"], ["d"], "p", bucket_seconds=3600)
    starts = F.when(F.col("prev_d").isNull() | (F.col("p") > F.col("prev_d")), F.col("p"))
    got = with_running_max(seq, ["k"], ["p", "d"], starts, "m").select("k", "i", "prev_d", "m")
    w = Window.partitionBy("k").orderBy("p", "d")
    ref = df.withColumn("prev_d", F.lag("d").over(w))
    ref = ref.withColumn("m", F.max(F.when(F.col("prev_d").isNull() | (F.col("p") > F.col("prev_d")),
                                           F.col("p"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ref = ref.select("k", "i", "prev_d", "m")
    assert got.count() == df.count()
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0
