"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All stages but
the last return the columns of `docs`. Ids identify documents: rows that repeat
one are the same document delivered again and stay once after the first
deduplication, which also drops rows without an id. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.llm import exact_dedup, language_id, mixing, near_dedup, pieces
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return language_id.keep_identified(docs)


def drop_same_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_same_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat the documents of small sources until the sources have their target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("identify language", identify_language),
    ("drop same texts", drop_same_texts),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    folder = new_work_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
