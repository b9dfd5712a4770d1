"""Groups of documents with the same text, however large a group is.

Texts are the same when they are identical after every run of white space is
replaced by one space. The digest only narrows the search: each stage also
groups on the full content.

1. Every task combines its own copies (Spark's partial aggregation).
2. The winners meet by digest, content and a salt taken from the task, so
   the copies of one text spread over up to `salts` tasks.
3. The salt winners of a text, at most `salts` rows, are combined.

A null text counts as empty. Ties do not arise: the smallest id stays. Rows
that repeat both id and text count towards the group, and all carry the same
result. Rows without an id count towards their group too, but stay only if no
copy has one. An empty table gives an empty result. Columns besides id and text are
not read, so their names cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.sources.tables import table

# Runs of white space other than a single space, which is already normal.
LONG_OR_ODD_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_text(text: str | Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LONG_OR_ODD_SPACE, " ")


def same_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     salts: int = 64) -> DataFrame:
    """One row per document: its group's surviving id and size, and the text's SHA-256.

    If two different texts ever shared a digest, the job fails instead of
    merging them.
    """
    content = normalised_text(F.col(text_column))
    texts = docs.select(F.col(id_column).alias("doc_id"), content.alias("content"),
                        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    salted = (texts.groupBy(F.sha2("content", 256).alias("digest"), "salt", "content")
              .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    groups = (salted.groupBy("digest", "content")
              .agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size")))
    clash = F.raise_error(F.concat(F.lit("different texts share digest "), F.col("digest")))
    by_digest = (groups.groupBy("digest")
                 .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                      F.count(F.lit(1)).alias("texts"))
                 # Keyed anew, so that Spark may split a text that very many documents share.
                 .select(F.unhex("digest").alias("key"), F.when(F.col("texts") > 1, clash.cast("long"))
                         .otherwise(F.col("group_size")).alias("group_size"), "keep_id"))
    members = docs.select(F.col(id_column).alias("doc_id"),
                          F.sha2(content, 256).alias("digest"))
    return (members.withColumn("key", F.unhex("digest")).join(by_digest, "key")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_same_texts(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The documents without repeats of a text; a row delivered twice stays once.

    Rows without an id go, since no result could name them.
    """
    kept = (same_text_groups(docs.where(F.col(id_column).isNotNull()), id_column, text_column).where("kept")
            .select(F.col("doc_id").alias(id_column)))
    return docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])


def same_text_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every row of `documents`, dropped rows included."""
    return same_text_groups(table(spark, tables_dir, "documents"))
