"""The exact k largest inner products of each query, over vectors sorted by length.

An inner product is at most the product of both lengths (Cauchy-Schwarz). So
long vectors come first, and a query is done once even the next length can't
reach its k-th best product. This holds between tasks and within one:

1. Vectors are dealt to shards by descending length. Every query first meets
   the few longest vectors of all, which gives it a lower bound for its k-th best
   product, and then visits only shards whose longest vector can reach that.
2. A shard passes its vectors in blocks. They and the queries are rotated to
   their main axes (SVD), where the first few components hold most of a vector.
   Their partial sum plus the product of both remaining lengths bounds the whole
   product, and only what passes is multiplied out, exactly.

The axes come from a sample of vectors, and change the speed and not the
result. Vectors consist of whole numbers; products must fit 64 bits. Ties go to
the smaller id.

A vector that is null or empty, or has a null component, takes no part, nor does a row
without an id. `quantised` makes such vectors of real ones, and gives null for those
with a component that is null or not finite. Vectors of different lengths
are never compared. Zero vectors count like any others. A query never finds its own id.
Of rows that repeat a query's id, the one with the smallest vector asks; repeated
candidates each count. Fewer than k candidates give fewer rows, empty tables
none. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

# Longest vectors that every query meets first, and vectors that the axes are taken from.
HEAD_ROWS, SAMPLE_ROWS = 2048, 4096

# Vectors and queries that are multiplied at once.
BLOCK, GROUP = 2048, 512

# Share of the rotated components whose partial sum is looked at first.
FIRST_AXES = 0.25

# Whole numbers up to here are exact in double precision.
EXACT = 2.0 ** 53

NO_SCORE, LAST_ID = np.iinfo("i8").min, np.iinfo("i8").max

FOUND_SCHEMA = "query_id long, vec_id long, score long"

# One row in this many of `embeddings` is a query.
QUERY_STEP = 20


def quantised(vector: str | Column, steps: int = 64) -> Column:
    """Each component as the whole number of 1/steps below it; null if one is null or not finite."""
    vector = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x * steps)))


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a list column as one matrix per number of components, with their row numbers."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    size = np.diff(offsets)
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        yield rows, values[offsets[rows][:, None] + np.arange(n)]


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype("f8"), axis=1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices."""
    reach = lengths(left).max(initial=0) * lengths(right).max(initial=0)
    if reach < EXACT:
        return (left.astype("f8") @ right.astype("f8").T).astype("i8")
    return left @ right.T


class Best:
    """The k best scores of each query so far, in no order, with their ids.

    `floor` is a score that k candidates are known to reach. A candidate with
    just that score needs an id up to `last_id`.
    """

    def __init__(self, floor: np.ndarray, k: int):
        self.scores = np.full((len(floor), k), NO_SCORE)
        self.ids = np.full((len(floor), k), LAST_ID)
        self.floor, self.last_id = floor.copy(), np.full(len(floor), LAST_ID)

    def offer(self, who: np.ndarray, own_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take what is among the k best from the scores of queries (rows) with candidates (columns)."""
        floor, last_id = self.floor[who, None], self.last_id[who, None]
        better = (scores > floor) | (scores == floor) & (ids <= last_id)
        row, column = np.nonzero(better & (ids != own_ids[:, None]))
        changed, k = np.unique(row), self.scores.shape[1]
        if not len(changed):
            return
        at = np.concatenate([np.repeat(changed, k), row])
        who = who[changed]
        score = np.concatenate([self.scores[who].ravel(), scores[row, column]])
        found = np.concatenate([self.ids[who].ravel(), ids[column]])
        order = np.lexsort((found, ~score, at))
        kept = order[np.searchsorted(at[order], changed)[:, None] + np.arange(k)]
        self.scores[who], self.ids[who] = score[kept], found[kept]
        worst = score[kept[:, -1]]
        full = worst >= self.floor[who]
        self.floor[who[full]], self.last_id[who[full]] = worst[full], found[kept[full, -1]]


class Shard:
    """Vectors of one number of components, longest first, with their rotated beginnings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray | None):
        size = lengths(vectors)
        order = np.lexsort((ids, -size))
        self.ids, self.vectors, self.size = ids[order], vectors[order], size[order]
        self.axes = axes
        self.first, self.rest = self.split(self.vectors, self.size)

    def split(self, vectors: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first rotated components, and the length of the rest."""
        axes = np.eye(vectors.shape[1]) if self.axes is None else self.axes
        first = vectors @ axes[:, :math.ceil(FIRST_AXES * vectors.shape[1])]
        return first, np.sqrt(np.maximum(size ** 2 - (first ** 2).sum(axis=1), 0))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
        size = lengths(queries)
        first, rest = self.split(queries, size)
        slack = 1e-9 * (1 + size * self.size.max(initial=0))  # rounding must not cost a result
        for start in range(0, len(self.ids), BLOCK):
            part = slice(start, start + BLOCK)
            who = np.flatnonzero(size * self.size[start] + slack >= best.floor)
            if not len(who):
                return
            bound = first[who] @ self.first[part].T + np.outer(rest[who], self.rest[part])
            passed = bound + slack[who, None] >= best.floor[who, None]
            who, rows = who[passed.any(axis=1)], start + np.flatnonzero(passed.any(axis=0))
            if len(who):
                best.offer(who, query_ids[who], self.ids[rows], products(queries[who], self.vectors[rows]))


def _main_axes(vectors: np.ndarray) -> np.ndarray:
    """The right singular vectors, those with the largest share first."""
    return np.linalg.eigh(vectors.T.astype("f8") @ vectors.astype("f8"))[1][:, ::-1]


def _collected(df: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a few rows, by number of components."""
    held = df.select("id", "vector").toArrow().combine_chunks()
    if not held.num_rows:
        return {}
    ids, vectors = held.column("id").to_numpy(), held.column("vector").chunk(0)
    return {found.shape[1]: (ids[rows], found) for rows, found in by_length(vectors)}


def largest_products(candidates: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 100_000,
                     id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Per query its k candidates with the largest inner products: query_id, rank from 1, vec_id, score.

    `shard_rows` is about what a task holds. There are at least as many shards
    as the cluster runs tasks at once.
    """
    def read(df: DataFrame) -> DataFrame:
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        return (df.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<bigint>").alias("vector"))
                .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
                .withColumn("size", F.sqrt(square)))

    spark = candidates.sparkSession
    path = new_work_dir(spark, "vectors-by-length")
    shards = max(spark.sparkContext.defaultParallelism, -(-candidates.count() // shard_rows))
    (read(candidates).repartitionByRange(shards, F.desc("size"), F.col("id"))
     .withColumn("shard", F.spark_partition_id()).write.parquet(path))
    held = spark.read.parquet(path)
    # One number per shard, and two bounded sets of rows.
    longest = held.groupBy("shard").agg(F.max("size")).orderBy("shard").collect()
    numbers, sizes = np.array([-1] + [r[0] for r in longest]), np.array([r[1] for r in longest])
    final = int(numbers.max())
    axes = {n: _main_axes(vectors) for n, (_, vectors) in
            _collected(held.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)).items()}
    head = _collected(held.orderBy(F.desc("size"), "id").limit(HEAD_ROWS))

    def meet_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each query a floor for its k-th best score, and the last shard that can reach it."""
        first = {n: Shard(ids, vectors, axes.get(n)) for n, (ids, vectors) in head.items()}
        for batch in batches:
            floors = np.full(batch.num_rows, NO_SCORE)
            for rows, vectors in by_length(batch.column(1)):
                for start in range(0, len(rows) if vectors.shape[1] in first else 0, GROUP):
                    some = rows[start:start + GROUP]
                    best = Best(floors[some], k)
                    first[vectors.shape[1]].search(batch.column(0).to_numpy()[some], vectors[start:start + GROUP], best)
                    floors[some] = best.scores.min(axis=1)
            reach = batch.column(2).to_numpy() * (1 + 1e-9)
            least = np.where(floors > 0, floors / np.maximum(reach, 1.0), 0.0)  # products of zero vectors have no positive floor
            last = numbers[len(sizes) - np.searchsorted(sizes[::-1], least)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(floors),
                                              pa.array(last.astype("i4"))], ["id", "vector", "floor", "last_shard"])

    asked = (read(queries).groupBy("id").agg(F.min("vector").alias("vector"), F.min_by("size", "vector").alias("size"))
             .mapInArrow(meet_longest, "id long, vector array<long>, floor long, last_shard int").where("last_shard >= 0")
             .select(F.explode(F.sequence(F.lit(0), "last_shard")).alias("shard"), F.lit(True).alias("query"),
                     "id", "vector", "floor"))
    kept = held.select("shard", F.lit(False).alias("query"), "id", "vector", F.lit(NO_SCORE).alias("floor"))

    dealt = (kept.unionByName(asked).repartitionById(max(1, final + 1), "shard")
             .sortWithinPartitions("shard", "query"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.mapInArrow(lambda batches: _search_shards(batches, axes, k), FOUND_SCHEMA)
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shards(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """Hold a shard's vectors, which come first, and stream the queries past them."""
    number, parts, held_shards = None, [], None
    for batch in batches:
        shard, query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(query.astype("i1")) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == end:
                continue
            rows = batch.slice(start, end - start)
            if shard[start] != number:
                number, parts, held_shards = shard[start], [], None
            if not query[start]:
                parts.append(rows)
                continue
            if held_shards is None:
                held_shards, parts = _shards(parts, axes), []
            yield from _answers(held_shards, rows, k)


def _shards(parts: list[pa.RecordBatch], axes: dict[int, np.ndarray]) -> dict[int, Shard]:
    if not parts:
        return {}
    held = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    ids = held.column(2).to_numpy()
    return {vectors.shape[1]: Shard(ids[rows], vectors, axes.get(vectors.shape[1]))
            for rows, vectors in by_length(held.column(3))}


def _answers(shards: dict[int, Shard], asked: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    ids, floors = asked.column(2).to_numpy(), asked.column(4).to_numpy()
    for rows, vectors in by_length(asked.column(3)):
        for start in range(0, len(rows) if vectors.shape[1] in shards else 0, GROUP):
            some = rows[start:start + GROUP]
            best = Best(floors[some], k)
            shards[vectors.shape[1]].search(ids[some], vectors[start:start + GROUP], best)
            found = best.ids != LAST_ID
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[some], found.sum(axis=1))), pa.array(best.ids[found]),
                 pa.array(best.scores[found])], ["query_id", "vec_id", "score"])


def embedding_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth row of `embeddings` with all others."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", quantised("embedding").alias("vector"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
