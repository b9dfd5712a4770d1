"""The corpus pipeline on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ridewise.llm import pieces

ENGLISH = "the driver waits near old station while three people walk home through heavy rain and talk about work".split()
GERMAN = "der Fahrer wartet am alten Bahnhof während drei Leute durch starken Regen nach Hause gehen und reden".split()

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(words: list[str], seed: int, size: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words, k=size))


def documents(spark):
    """Forty different texts, and after them rows of which each stage has to drop some."""
    rows = [(i, prose(GERMAN if i % 2 else ENGLISH, i), "de" if i % 2 else "en", "web" if i % 4 else "books")
            for i in range(40)]
    first = rows[0][1]
    rows += [
        rows[1],                                                # the same row again
        (50, first.replace(" ", "\n ", 3), "en", "web"),        # the same text but for white space
        (51, first + " indeed", None, None),                    # nearly the same text
        (52, None, "en", "web"), (53, "", "en", None), (54, "12 ?! 34", "de", "web"),  # in no language
        (55, prose(ENGLISH, 55, 30_000), None, None),           # very long, without labels
        (None, prose(ENGLISH, 56), "en", "web"),                # without an id
    ]
    return spark.createDataFrame([(*r, None) for r in rows], SCHEMA)


def test_stages_keep_what_they_should(spark, scratch):
    # Columns that the stages use inside must not disturb them.
    docs = documents(spark).withColumns({c: F.lit("x") for c in ("kept", "class_id", "tokens", "digest", "pass")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, scratch)
        assert sorted(done.columns) == sorted(docs.columns), name
        done.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(40)) | {55}
    assert kept == [clean | {50, 51, None}, clean | {51}, clean, clean]

    encoder = pieces.PieceEncoder(pieces.read_model())
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in tokens} == clean
    for row in tokens:
        assert row.checked
        assert np.array_equal(row.ids, encoder.library.encode(texts[row.doc_id], add_bos=True, add_eos=True))


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
