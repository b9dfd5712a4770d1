"""Language identification: accuracy on the held-out fold, and languages that training never saw."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridewise.llm import language_id
from ridewise.sources.tables import table

# Documents of one repeated word or of junk are no fair sample of a language.
CLEAN = "quality = 1 AND toxic = 0"


@pytest.fixture(scope="module")
def docs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return (table(spark, folder, "documents").join(table(spark, folder, "labels"), "doc_id", "left")
            .where("lang IS NOT NULL").cache())


def rejected_share(found) -> float:
    return found.agg(F.avg(F.col("rejected").cast("int"))).first()[0]


@pytest.fixture(scope="module")
def model(docs):
    return language_id.fit_centroids(docs)


def test_clean_documents_stay(docs, model):
    clean = docs.where(CLEAN).where(language_id.is_held_out("doc_id"))
    found = language_id.identify(clean, model).join(clean.select("doc_id", "lang"), "doc_id").cache()
    assert found.where("lang = lang_pred").count() > 0.99 * found.count()
    assert rejected_share(found) < 0.01


@pytest.mark.parametrize("size,most", [(20, 0.05), (60, 0.03), (200, 0.03)])
def test_short_clean_texts_stay(docs, model, size, most):
    pieces = (docs.where(CLEAN).where(language_id.is_held_out("doc_id")).where(F.length("text") > 300)
              .select("doc_id", F.substring("text", 100, size).alias("text")))
    assert rejected_share(language_id.identify(pieces, model)) < most


@pytest.mark.parametrize("left_out,least", [("de", 0.97), ("fr", 0.97), ("es", 0.97), ("en", 0.7)])
def test_a_language_left_out_is_rejected(docs, left_out, least):
    """English is the hardest: many documents in other languages hold English lines."""
    model = language_id.fit_centroids(docs.where(F.col("lang") != left_out))
    share = rejected_share(language_id.identify(docs.where(F.col("lang") == left_out), model))
    print(left_out, share)
    assert share >= least


def test_repeated_and_very_long_texts(spark, docs, model):
    text = docs.where("lang = 'de' AND quality = 1").first().text
    rows = [(1, text), (1, text), (2, text * 200), (3, None), (4, "12 #"), (None, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = [(r.doc_id, r.lang_pred, r.rejected) for r in language_id.identify(df, model).collect()]
    assert got == [(1, "de", False), (1, "de", False), (2, "de", False), (3, "und", True), (4, "und", True),
                   (None, "de", False)]
