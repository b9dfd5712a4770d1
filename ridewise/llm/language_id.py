"""Language identification by the nearest of several centroids per language.

A text becomes a vector of the pairs and triples of its letters, hashed to
`SLOTS` slots, with logarithmic counts times inverse document frequency,
scaled to length one. Training clusters the vectors of each language into a
few centroids. A text gets the language of the centroid with the largest
cosine. It is rejected when it is much further away than training texts of that
language and about that variety are. So texts that are short, or repeat one word, need less
similarity than long ones.

Training reads at most `rows_per_language` labelled rows per language (those
with the smallest hash of their id); this bounds the fit only. Prediction
reads every whole text. A text that is null or has no letter is `und` with
score 0 and rejected. Ties go to the first language in alphabetical order.
Repeated rows are predicted alike, and rows without an id like any others. Without any labelled text everything is
`und`. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.llm.sampling import hashed_place
from ridewise.sources.tables import table
from ridewise.sources.workspace import checkpoint_root

UNDETERMINED = "und"
SLOTS = 1 << 13

# Which characters of the basic plane are letters; all beyond it count as such.
IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)] + [True])

# One document in this many is held out from training.
FOLDS = 5

# Lengths of the pieces of training texts that show the usual similarity within a language, and
# the numbers of different letter groups for which it is kept.
PIECES = 1 << np.arange(2, 14)
VARIETIES = 1 << np.arange(2, SLOTS.bit_length())

# A text is rejected below this share of the usual similarity, if it also lies this many
# times further below it than the upper quarter of training texts begins above it.
LEAST_SHARE, LEAST_SPREADS = 0.8, 4


@dataclass
class Centroids:
    """A fitted model: one row of `points` per centroid, its language, and the least similarity by `VARIETIES`."""

    languages: list[str]
    points: np.ndarray
    least: np.ndarray
    idf: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """Counts per slot of the pairs and triples of the text's letters, in lower case.

    Whatever lies between letters counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    letter = IS_LETTER[np.minimum(codes, 1 << 16)]
    spaced = letter.copy()
    spaced[0], spaced[1:] = True, letter[1:] | letter[:-1]
    codes = np.where(letter, codes, np.uint32(32))[spaced]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    slots = np.concatenate([pairs, triples]) >> np.uint32(32 - SLOTS.bit_length() + 1)
    return np.bincount(slots, minlength=SLOTS)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by k-means under cosine, started from far-apart rows."""
    chosen = [0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centres = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit_rows(np.stack([vectors[nearest == k].mean(axis=0) if (nearest == k).any()
                                      else centres[k] for k in range(len(centres))]))
    return centres


def least_similarities(texts: list[str], points: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each of `VARIETIES`, how similar a text with so many different letter groups must be to belong.

    Taken from the training texts and pieces out of their middle. A variety that
    none of them has gets the value of the one before it.
    """
    near, variety = [], []
    for size in [*PIECES, max(map(len, texts))]:
        pieces = [t[max(0, len(t) - size) // 2:][:size] for t in texts if 2 * len(t) > size]
        counts = [gram_counts(p) for p in pieces if any(map(str.isalpha, p))]
        if counts:
            near.append((unit_rows(np.log1p(np.stack(counts)) * idf) @ points.T).max(axis=1))
            variety.append([np.count_nonzero(c) for c in counts])
    least = np.zeros(len(VARIETIES))
    if near:
        near, place = np.concatenate(near), np.round(np.log2(np.concatenate(variety) / VARIETIES[0])).astype(int)
        for n in range(len(VARIETIES)):
            if (place == n).any():
                middle, upper = np.percentile(near[place == n], [50, 75])
                least[n] = min(LEAST_SHARE * middle, middle - LEAST_SPREADS * (upper - middle))
            elif n:
                least[n] = least[n - 1]
    return least


def is_held_out(id_column: str) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_centroids(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "lang", rows_per_language: int = 400,
                  clusters: int = 4) -> Centroids:
    """Learn from labelled rows outside the held-out fold."""
    checkpoint_root(docs.sparkSession)
    labelled = (docs.where(~is_held_out(id_column) & F.col(label_column).isNotNull())
                .select(F.col(id_column).alias("id"), F.col(label_column).alias("lang"),
                        F.col(text_column).alias("text"), hashed_place(id_column).alias("place")))
    # One number per language. Twice the share that is needed leaves room for unusable texts.
    shares = [F.when(F.col("lang") == r["lang"], min(1.0, 2 * rows_per_language / r["count"]))
              for r in labelled.groupBy("lang").count().collect()]
    by_place = Window.partitionBy("lang").orderBy("place", "id", "text")
    sample = (labelled.where((F.col("place") < F.coalesce(*shares, F.lit(0.0))) & F.col("text").rlike(r"\p{L}"))
              .withColumn("number", F.row_number().over(by_place))
              .where(F.col("number") <= rows_per_language).select("lang", "text").checkpoint())

    def frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(SLOTS, "i8"), 0
        for batch in batches:
            for text in batch["text"]:
                seen += gram_counts(text) > 0
                rows += 1
        yield pd.DataFrame({"rows": [rows], "seen": [seen.tolist()]})

    def centres(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(group["text"])
        vectors = np.log1p(np.stack([gram_counts(t) for t in texts])) * idf
        points = cluster(unit_rows(vectors.astype("f4")), clusters)
        least = least_similarities(texts, points, idf).tolist()
        return pd.DataFrame({"lang": [key[0]] * len(points), "point": [p.tolist() for p in points],
                             "least": [least] * len(points)})

    parts = sample.mapInPandas(frequency, "rows long, seen array<long>")
    total, seen = 0, np.zeros(SLOTS)
    for part in parts.toLocalIterator():
        total, seen = total + part["rows"], seen + np.array(part["seen"])
    idf = np.log((1 + total) / (1 + seen)) + 1
    rows = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, point array<float>, least array<double>")
                  .collect(), key=lambda r: (r["lang"], r["point"]))
    points = np.array([r["point"] for r in rows], "f4").reshape(len(rows), SLOTS)
    least = np.array([r["least"] for r in rows]).reshape(len(rows), len(VARIETIES))
    return Centroids([r["lang"] for r in rows], points, least, idf.astype("f4"))


def identify(docs: DataFrame, model: Centroids, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Per document: the nearest language, the cosine with it, and whether it is too far away."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain values load without this package

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Centroids(**shared.value)
        for batch in batches:
            languages, scores, rejected = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                language, score, least = UNDETERMINED, 0.0, 1.0
                if fitted.languages and text and any(map(str.isalpha, text)):
                    counts = gram_counts(text)
                    vector = np.log1p(counts, dtype="f4") * fitted.idf
                    cosines = fitted.points @ vector / np.linalg.norm(vector)
                    best = int(cosines.argmax())
                    language, score = fitted.languages[best], min(1.0, float(cosines[best]))
                    least = np.interp(np.log2(np.count_nonzero(counts)), np.log2(VARIETIES), fitted.least[best])
                languages.append(language)
                scores.append(score)
                rejected.append(bool(score < least))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "lang") -> DataFrame:
    """The documents that are in a known language; those too far from all of them go."""
    model = fit_centroids(docs, id_column, text_column, label_column)
    rejected = (identify(docs, model, id_column, text_column).where("rejected")
                .select(F.col("doc_id").alias(id_column)))
    return docs.join(rejected, id_column, "left_anti")


def identified_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every row of `documents`, marking the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    found = identify(docs, fit_centroids(docs))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")
