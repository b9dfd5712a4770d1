"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (equal
weights) and 1 (as they come), and the results are scaled to sum to one. The
exponent is found by bisection: the largest flattening whose most repeated
source is read at most `max_passes` times, or the exponent whose weights have
a target entropy. The token budget is such that every source is read at least
once in full, so no document is lost.

The weights are realised as passes over the sources. In each pass a source's
blocks of documents come in a new random order; they are taken until the
source's tokens for that pass are used up, and the block in which that happens
is cut in a random order of its documents.

A document's tokens are its white-space separated words; null texts have
none, and count as one token so that they too are scheduled. A null source is
a source of its own. Rows that repeat an id are one document. Ties in random
order go to the smaller id. One source keeps weight 1. Empty tables give no
rows. Columns other than id, source and text are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.sources.tables import table
from ridewise.sources.workspace import checkpoint_root

# Halvings of the exponent's range, and how many one pass over the sources decides.
HALVINGS, HALVINGS_PER_PASS = 30, 5

MAX_PASSES = 2.0


def count_tokens(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                 text_column: str = "text") -> DataFrame:
    """Per document: id, source and number of words, written once for the steps that follow."""
    checkpoint_root(docs.sparkSession)
    words = F.greatest(F.lit(1), F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(r"\S+")))
    return (docs.select(F.col(id_column).alias("doc_id"),
                        F.col(source_column).cast("string").alias("source"), words.cast("long").alias("tokens"))
            .groupBy("doc_id").agg(F.min("source").alias("source"), F.max("tokens").alias("tokens"))
            .checkpoint())


def _entropy(exponent: Column) -> Column:
    """Entropy of the weights at an exponent, from the shares of all sources."""
    power = F.pow("share", exponent)
    return F.log(F.sum(power)) - exponent * F.sum(power * F.log("share")) / F.sum(power)


def _passes(exponent: Column) -> Column:
    """Passes over the most repeated source when the least repeated one is read once."""
    passes = F.pow("share", exponent - 1)
    return F.max(passes) / F.min(passes)


def find_exponent(shares: DataFrame, max_passes: float = MAX_PASSES,
                  target_entropy: float | None = None) -> float:
    """Bisect the exponent. Both measures fall as it grows from 0 to 1."""
    measure, limit = (_passes, max_passes) if target_entropy is None else (_entropy, target_entropy)
    low, high = 0.0, 1.0
    steps = 2 ** HALVINGS_PER_PASS
    for _ in range(HALVINGS // HALVINGS_PER_PASS):
        grid = [low + (high - low) * i / steps for i in range(steps + 1)]
        found = shares.agg(*[measure(F.lit(e)).alias(f"e{i}") for i, e in enumerate(grid)]).first()
        if found[0] is None or found[0] <= limit:
            return low
        i = 0
        for half in [steps >> k for k in range(1, HALVINGS_PER_PASS + 1)]:
            i += half if found[i + half] > limit else 0
        low, high = grid[i], grid[i + 1]
    return high


def source_weights(tokens: DataFrame, max_passes: float = MAX_PASSES,
                   target_entropy: float | None = None) -> DataFrame:
    """Per source: documents, tokens, weight, and the passes over it that the weight asks for."""
    sources = (tokens.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("tokens").alias("tokens"))
               .checkpoint())
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    shares = sources.withColumn("share", F.col("tokens") / F.lit(total))
    exponent = find_exponent(shares, max_passes, target_entropy)
    norm, least = shares.agg(F.sum(F.pow("share", F.lit(exponent))),
                             F.min(F.pow("share", F.lit(exponent - 1)))).first()
    return shares.select("source", "docs", "tokens",
                         (F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)).alias("weight"),
                         (F.pow("share", F.lit(exponent - 1)) / F.lit(least or 1.0)).alias("passes"))


def schedule(tokens: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """One row per reading of a document: id, source, tokens, pass, and the block's place in the pass."""
    # About as many blocks as documents in each: both stay small for the largest source.
    plan = weights.select(F.col("source").alias("of"), "passes", F.col("tokens").alias("source_tokens"),
                          F.ceil(F.sqrt("docs")).alias("blocks"))
    dealt = (tokens.join(plan, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks")))
    blocks = (dealt.groupBy("source", "block")
              .agg(F.sum("tokens").alias("block_tokens"), F.first("passes").alias("passes"),
                   F.first("source_tokens").alias("source_tokens")))
    in_pass = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    ordered = (blocks
               # A pass that rounding alone would add is left out.
               .withColumn("pass", F.explode(F.sequence(F.lit(1), F.greatest(
                   F.lit(1), F.ceil(F.col("passes") - 1e-6).cast("int")))))
               .withColumn("quota", F.least(F.lit(1.0), F.col("passes") - F.col("pass") + 1 + 1e-6)
                           * F.col("source_tokens"))
               .withColumn("place", F.row_number().over(in_pass))
               .withColumn("before", F.sum("block_tokens").over(in_pass) - F.col("block_tokens"))
               .where(F.col("before") < F.col("quota"))
               .select(F.col("source").alias("of"), F.col("block").alias("of_block"), "pass", "place",
                       (F.col("quota") - F.col("before")).alias("room"), "block_tokens"))
    picked = dealt.select("doc_id", "source", "tokens", "block").join(
        ordered, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    whole = F.col("block_tokens") <= F.col("room")
    in_block = Window.partitionBy("source", "pass", "block").orderBy(
        F.xxhash64("doc_id", "pass", F.lit(seed)), "doc_id")
    cut = (picked.where(~whole).withColumn("before", F.sum("tokens").over(in_block) - F.col("tokens"))
           .where(F.col("before") < F.col("room")).drop("before"))
    return picked.where(whole).unionByName(cut).select("doc_id", "source", "tokens", "pass", "place")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", max_passes: float = MAX_PASSES) -> DataFrame:
    """The documents repeated as often as their source's weight asks for."""
    tokens = count_tokens(docs, id_column, source_column, text_column)
    readings = schedule(tokens, source_weights(tokens, max_passes)).select(F.col("doc_id").alias(id_column))
    return docs.dropDuplicates([id_column]).join(readings, id_column)


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading schedule of `documents`, balanced over their sources."""
    tokens = count_tokens(table(spark, tables_dir, "documents"))
    return schedule(tokens, source_weights(tokens))
