"""Nearest neighbours with one vantage-point tree per shard.

Vectors are dealt to shards by a hash of their id. A task builds the tree of
its shard: a vantage point and the median distance to it split the rest into
an inner and an outer half, down to small leaves. All queries visit every
shard in groups: first each goes down to the leaf on its own side, then the
group passes the tree once. A half is skipped when the triangle inequality
shows that it holds nothing nearer than the k-th best so far. That radius is
divided by `relax`: factor 1 gives the exact answer, larger ones
skip more. The shards' results then meet per query, k rows from each.

Distances are Euclidean in double precision on the original vectors; ties go
to the smaller id. A vector that is null, empty, zero, or has a null or
non-finite component takes no part. Vectors of different lengths are never
compared. Of repeated rows each counts as a candidate, except that a query
never finds its own id. Of rows that repeat a query's id, the one with the
smallest vector asks. Fewer than k candidates give fewer rows; empty tables
give none. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.sources.tables import table

LEAF = 256

# Queries that walk a tree together; bounds the distance matrix of a leaf.
GROUP = 256

FOUND_SCHEMA = "query_id long, vec_id long, score double"

# One row in this many of `embeddings` is a query.
QUERY_STEP = 100


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two blocks, from the differences."""
    out = np.zeros((len(left), len(right)))
    for a, b in zip(left.T, right.T):
        out += np.subtract.outer(a, b) ** 2
    return np.sqrt(out)


@dataclass
class Node:
    """A vantage point with its median radius and halves, or a leaf of row numbers."""

    rows: np.ndarray
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None

    @property
    def is_leaf(self) -> bool:
        return self.inner is None and self.outer is None


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node | None:
    rows = np.arange(len(vectors)) if rows is None else rows
    if not len(rows):
        return None
    point, rest = rows[:1], rows[1:]
    if len(rows) > LEAF:
        away = distances(vectors[point], vectors[rest])[0]
        radius = float(np.median(away))
        inside = away <= radius
        if not inside.all():
            return Node(point, radius, build_tree(vectors, rest[inside]), build_tree(vectors, rest[~inside]))
    return Node(rows)  # small, or at one distance from the vantage point


class Search:
    """The k best rows of one tree for a group of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, relax: float):
        self.ids, self.vectors, self.k, self.relax = ids, vectors, k, relax
        self.tree = build_tree(vectors)

    def run(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.query_ids, self.queries = query_ids, queries
        self.best = np.full((len(queries), self.k), np.inf)
        self.best_ids = np.full((len(queries), self.k), np.iinfo("i8").max)
        self.home = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        self.settle(self.tree, everyone)
        self.sweep(self.tree, everyone)
        return self.best_ids, self.best

    def offer(self, who: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compare queries with rows, keep the k best of each, and return the distances."""
        away = distances(self.queries[who], self.vectors[rows])
        score = np.where(self.query_ids[who, None] == self.ids[rows], np.inf, away)
        scores = np.hstack([self.best[who], score])
        ids = np.hstack([self.best_ids[who], np.broadcast_to(self.ids[rows], score.shape)])
        ids = np.where(np.isinf(scores), np.iinfo("i8").max, ids)
        order = np.lexsort((ids, scores), axis=1)[:, :self.k]
        self.best[who] = np.take_along_axis(scores, order, 1)
        self.best_ids[who] = np.take_along_axis(ids, order, 1)
        return away

    def settle(self, node: Node | None, who: np.ndarray) -> None:
        """Lead each query down to the leaf on its own side, for a first radius."""
        if node is None or not len(who):
            return
        if node.is_leaf:
            self.home[who] = node.rows[0]
            self.offer(who, node.rows)
            return
        inside = distances(self.queries[who], self.vectors[node.rows])[:, 0] <= node.radius
        self.settle(node.inner, who[inside])
        self.settle(node.outer, who[~inside])

    def sweep(self, node: Node | None, who: np.ndarray) -> None:
        """Pass the tree once, leaving out halves that hold nothing nearer."""
        if node is None or not len(who):
            return
        if node.is_leaf:
            who = who[self.home[who] != node.rows[0]]
            if len(who):
                self.offer(who, node.rows)
            return
        gap = self.offer(who, node.rows)[:, 0] - node.radius
        # Rounding must not skip a half that ends exactly at the radius.
        reach = self.best[who, -1] / self.relax + 1e-9 * (1 + node.radius)
        self.sweep(node.inner, who[gap <= reach])
        self.sweep(node.outer, who[-gap <= reach])


def _usable(vector: Column) -> Column:
    return (F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0,
            shard_rows: int = 200_000, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """Per query its k nearest candidates: query_id, rank from 1, vec_id and score (the distance).

    `shard_rows` bounds what a task holds. There are at least as many shards
    as the cluster runs tasks at once.
    """
    def read(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & _usable(F.col("vector")))

    spark = candidates.sparkSession
    shards = max(spark.sparkContext.defaultParallelism, -(-candidates.count() // shard_rows))
    # Of equal vectors only the smallest ids can be in an answer, one more for a query's own.
    equal = Window.partitionBy("vector").orderBy("id")
    needed = read(candidates).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    held = needed.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                                   F.lit(False).alias("query"), "id", "vector")
    once = read(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = once.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                 F.lit(True).alias("query"), "id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Build a shard's trees from its first rows, then stream the queries past them."""
        shard, parts, trees = None, [], None
        for batch in batches:
            for (number, query), rows in batch.groupby(["shard", "query"], sort=True):
                if number != shard:
                    shard, parts, trees = number, [], None
                if not query:
                    parts.append(rows[["id", "vector"]])
                    continue
                if trees is None:
                    trees = _trees(parts, k, relax)
                    parts = []
                yield from _answers(trees, rows)

    dealt = (held.unionByName(asked).repartition(shards, "shard")
             .sortWithinPartitions("shard", "query", "id"))
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (dealt.mapInPandas(search, FOUND_SCHEMA)
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _trees(parts: list[pd.DataFrame], k: int, relax: float) -> dict[int, Search]:
    if not parts:
        return {}
    rows = pd.concat(parts, ignore_index=True)
    return {size: Search(same["id"].to_numpy(), np.stack(same["vector"]), k, relax)
            for size, same in rows.groupby(rows["vector"].map(len))}


def _answers(trees: dict[int, Search], rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for size, same in rows.groupby(rows["vector"].map(len)):
        for start in range(0, len(same) if size in trees else 0, GROUP):
            some = same.iloc[start:start + GROUP]
            ids, scores = trees[size].run(some["id"].to_numpy(), np.stack(some["vector"]))
            found = np.isfinite(scores)
            yield pd.DataFrame({"query_id": np.repeat(some["id"].to_numpy(), found.sum(axis=1)),
                                "vec_id": ids[found], "score": scores[found]})


def embedding_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth row of `embeddings`."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
