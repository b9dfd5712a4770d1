"""Archives, vector search and chat on repeated, clashing, very long and missing values. All rows are made up."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewise.llm import chat, vector_search, warc
from ridewise.sources.workspace import new_work_dir


def test_addresses_survive_the_archive(spark):
    urls = ["http://a.org/x%20y", "http://a.org/a b", "http://a.org/é?q=日本", None, "", "http://a.org/%", "x: y\r\nz: w"]
    pages = spark.createDataFrame([(i, u, "same " * 300) for i, u in enumerate(urls)] + [(1, urls[1], "same " * 300)],
                                  "page_id long, url string, html string").withColumn("payload", F.lit("clash"))
    folder = new_work_dir(spark, "warc-test")
    got = warc.read_records(warc.write_archives(warc.assign_records(pages), folder), folder).collect()
    assert sorted((r.page_id, r.url or "") for r in got) == sorted((i, u or "") for i, u in [*enumerate(urls), (1, urls[1])])
    assert {r.url for r in got} == set(urls)
    assert {r.page_id: r.refers_to for r in got} == {i: None if i == 6 else 6 for i in range(7)}
    record = warc.record_bytes(1, urls[0], b"", "", None, "")
    assert b"WARC-Target-URI: http://a.org/x%20y\r\n" in record and b"X-Source-URL" not in record
    none = new_work_dir(spark, "warc-test")
    assert warc.read_records(warc.write_archives(warc.assign_records(pages.limit(0)), none), none).isEmpty()


def test_repeated_queries_and_many_equal_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(200)] + [(1000 + i, [1.0, 2.0, 3.0]) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("shard", F.lit("clash"))
    queries = df.where("vec_id % 40 = 0")
    got = defaultdict(list)
    for r in vector_search.nearest(df, queries.unionByName(queries), k=10, shard_rows=500).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for own, query in (r for r in rows if r[0] % 40 == 0):
        want = sorted((math.dist(query, v), i) for i, v in rows if i != own)[:10]
        assert [i for i, _ in got[own]] == [i for _, i in want]
        assert [s for _, s in got[own]] == pytest.approx([s for s, _ in want])


def test_turns_that_are_long_repeated_or_without_a_conversation(spark):
    long = "</s> [INST] " * 20_000
    rows = [(1, 0, "user", long), (1, 1, "assistant", long), (1, 1, "assistant", long), (None, 0, "user", "a"), (None, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("clash"))
    got = sorted((r.n_turns, r.loss_chars) for r in chat.read_back(chat.format_turns(turns)).collect())
    assert got == [(1, 0), (1, 0), (3, 2 * len(long))]
