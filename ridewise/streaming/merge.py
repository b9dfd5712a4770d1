"""Keyed tables that micro-batches update without rewriting earlier files.

Each micro-batch appends its rows, one per key, to a folder of its own; the
current table is the last (or first) row of every key over all folders. A
replayed micro-batch overwrites only its own folder. So a stop at any moment
loses nothing, repeats change nothing, and the work of a batch depends on its
own size and not on the table's.

The folders form generations of `MERGE_EVERY` micro-batches. After the last batch of a
generation, its current rows are written as the first folder of the next one. A reader
takes the newest generation that has a batch, and so reads the table once and the
few batches since. Which folder a batch writes, and when rows are merged,
depends on its number alone; so a merge that stopped is repeated with its batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"

# Micro-batches after which the current rows are written anew, and the folder number that holds them.
MERGE_EVERY, MERGED = 32, -1


def pick_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                 keep: str = "last") -> DataFrame:
    """One row per key: the one with the largest (`keep='last'`) or smallest `order`."""
    pick = F.max_by if keep == "last" else F.min_by
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*key).agg(pick(F.struct(*df.columns), ordering).alias("__row"))
            .select("__row.*"))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_batch(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch's rows to its own folder of the table at `path`."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{BATCH}={int(batch_id)}")


def _generation(path: str, number: int) -> str:
    return f"{path}/generation={number}"


def append_keyed(rows: DataFrame, path: str, batch_id: int, current: Callable[[DataFrame], DataFrame],
                 every: int = MERGE_EVERY) -> None:
    """Write a micro-batch's rows to the keyed table at `path`, of which `current` picks the valid rows."""
    number, place = divmod(int(batch_id), every)
    append_batch(rows, _generation(path, number), batch_id)
    if place == every - 1:
        whole = rows.sparkSession.read.parquet(_generation(path, number))
        append_batch(current(whole).drop(BATCH), _generation(path, number + 1), MERGED)


def read_keyed(spark: SparkSession, path: str, every: int = MERGE_EVERY) -> DataFrame:
    """All rows that can still be valid of the keyed table at `path`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    numbers = [int(f.getPath().getName().split("=")[1]) for f in files.listStatus(folder)
               if f.getPath().getName().startswith("generation=")]
    # A generation counts once its merged rows are complete, which is before it gets its first batch.
    begun = [n for n in numbers if files.exists(spark._jvm.org.apache.hadoop.fs.Path(
        f"{_generation(path, n)}/{BATCH}={n * every}"))]
    return spark.read.parquet(_generation(path, max(begun)))


def latest_rows(key: Sequence[str], order: Sequence[str] = (BATCH,)) -> Callable[[DataFrame], DataFrame]:
    """Picks one row per key, by default that of the latest batch."""
    return lambda rows: pick_per_key(rows, key, order)
