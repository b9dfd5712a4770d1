"""The largest inner products against all products. All vectors are made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewise.llm import top_products
from ridewise.sources.tables import table


def plain(rows: list[tuple], queries: list[tuple], k: int) -> dict:
    found = {}
    for own, query in queries:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(query, v)), i) for i, v in rows
                        if i != own and len(v) == len(query))
        if scores:
            found[own] = [(i, -s) for s, i in scores[:k]]
    return found


def collected(df) -> dict:
    found = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.fixture(scope="module")
def rows():
    """Short, long and zero vectors of two sizes, a third of them equal, and unusable ones."""
    rng = np.random.default_rng(3)
    out = [(i, [int(x) for x in rng.integers(-9, 10, rng.choice([3, 5])) * rng.choice([0, 1, 40])]) for i in range(1500)]
    out += [(3000 + i, [7, 7, 7]) for i in range(900)]
    return out + [(5000, [2 ** 31, 5, 2 ** 30]), (5001, [2 ** 31, 6, 2 ** 30]), (5002, [1] * 9)]


@pytest.mark.parametrize("k,shard_rows", [(7, 300), (20, 100_000), (4000, 500)])
def test_products_equal_all_products(spark, rows, k, shard_rows):
    unusable = [(6000, []), (6050, None), (None, [1, 2, 3]), (6100, [1, None, 3])]
    df = spark.createDataFrame(rows + unusable, "vec_id long, vector array<long>").withColumn("shard", F.lit("clash"))
    queries = df.where("vec_id % 50 = 0 OR vec_id > 5000")
    got = collected(top_products.largest_products(df, queries.unionByName(queries), k, shard_rows))
    assert got == plain(rows, [r for r in rows if r[0] % 50 == 0 or r[0] > 5000], k)
    none = df.limit(0)
    assert top_products.largest_products(none, queries).isEmpty() and top_products.largest_products(df, none).isEmpty()


def test_quantised_vectors(spark):
    rows = [(1, [0.5, -0.01, 1.0]), (2, [1.0, None]), (3, [math.nan]), (4, [math.inf]), (5, None), (6, [])]
    df = spark.createDataFrame(rows, "id int, v array<float>").select("id", top_products.quantised("v").alias("q"))
    assert {r.id: r.q for r in df.collect()} == {1: [32, -1, 64], 2: None, 3: None, 4: None, 5: None, 6: []}


def test_products_of_the_odd_embeddings(spark, odd):
    rows = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in table(spark, odd, "embeddings").collect()
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    assert collected(top_products.embedding_products_job(spark, odd)) == plain(
        rows, [r for r in rows if r[0] % top_products.QUERY_STEP == 0], 20)


def test_short_vectors_are_not_visited_by_queries(spark, monkeypatch):
    """With lengths that fall off steeply, blocks behind the first are never multiplied."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 10, (20_000, 8)) * np.repeat([100, 1], [1000, 19_000])[:, None]
    multiplied = []
    monkeypatch.setattr(top_products, "products", lambda a, b: multiplied.append(len(b)) or (a @ b.T))
    best = top_products.Best(np.full(5, top_products.NO_SCORE), 10)
    shard = top_products.Shard(np.arange(20_000), vectors, top_products._main_axes(vectors[::7]))
    shard.search(np.arange(5), vectors[:5], best)
    assert multiplied == [top_products.BLOCK]
