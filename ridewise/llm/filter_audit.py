"""How document filters interact: what each removes alone, after others, and in every order.

One pass over the bytes of a text measures all that the filters ask for. A
finite-state transducer reads them through two tables: `CLASS` gives the class
of a byte, `NEXT` the state after it (within a word or not), `EMIT` what to
count on the way. Both are looked up for a whole column at once, which works
because the state after a byte depends on its class alone. The word spans that
come out go into a hash table that compares their bytes, so distinct words are
counted exactly.

The filters (a document fails)
    A  fewer than 200 words
    B  fewer distinct words than half of its words
    C  more than 2 capitals A-Z in 100 code points
    D  one of the characters #$%&*|
    E  the same text as a document with a smaller id, removed or not

Only counts per part and set of failed filters are kept of the documents. All
orders are worked out from them, so their number doesn't touch the data.

A null text is empty, a null part is the empty string. Rows that repeat an id
are judged and counted one by one, and none of them is a copy of the others.
Rows without an id come after all others: they fail E if any has their text.
Labels are optional; of a repeated label the larger value counts. An empty
table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.spans import by_size, first_equals, text_bytes
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

FILTERS = "ABCDE"

# Classes of bytes: white space, ASCII, capitals, symbols, first and later bytes of longer characters.
SPACE, PLAIN, CAPITAL, SYMBOL, LEAD, LATER = range(6)
SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#$%&*|"

CLASS = np.array([SPACE if c in SPACES else SYMBOL if c in SYMBOLS else CAPITAL if 65 <= c <= 90 else
                  PLAIN if c < 0x80 else LATER if c < 0xC0 else LEAD for c in range(256)], "u1")

# States: 0 between words, 1 within a word.
NEXT = np.array([0, 1, 1, 1, 1, 1], "u1")

# What a byte adds, by state before it and class.
STARTS, COUNTS_CAPITAL, COUNTS_SYMBOL, COUNTS_POINT = 1, 2, 4, 8
EMIT = np.array([[(STARTS if not state and kind != SPACE else 0) | (COUNTS_CAPITAL if kind == CAPITAL else 0)
                  | (COUNTS_SYMBOL if kind == SYMBOL else 0) | (COUNTS_POINT if kind != LATER else 0)
                  for kind in range(6)] for state in range(2)], "u1")

# Bytes of text that are measured at once.
BLOCK_BYTES = 4 << 20

MEASURES = ["words", "distinct_words", "capitals", "code_points", "symbols"]


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five measures of each text; `data` and `offsets` are those of `text_bytes`."""
    kinds = CLASS[data[:offsets[-1]]]
    within = NEXT[kinds]
    before, after = np.zeros_like(within), np.zeros_like(within)
    before[1:], after[:-1] = within[:-1], within[1:]
    edges = offsets[(offsets > 0) & (offsets < len(kinds))]
    before[edges] = after[edges - 1] = 0  # every text begins between words
    out = EMIT[before, kinds]

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets))

    starts = np.flatnonzero(out & STARTS)
    ends = np.flatnonzero(within & ~after & 1) + 1
    owner = np.searchsorted(offsets, starts, "right") - 1
    first = first_equals(data, starts, ends, owner)
    distinct = np.bincount(owner[first == np.arange(len(first))], minlength=len(offsets) - 1)
    later = per_text(np.flatnonzero(~out & COUNTS_POINT))
    return [per_text(starts), distinct, per_text(np.flatnonzero(out & COUNTS_CAPITAL)),
            np.diff(offsets) - later, per_text(np.flatnonzero(out & COUNTS_SYMBOL))]


def document_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      part_column: str = "source") -> DataFrame:
    """Per document: doc_id, part, the five measures and the SHA-256 of its text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_size(batches, 2, BLOCK_BYTES):
            data, offsets = text_bytes(block.column(2))
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(1), *[pa.array(m, pa.int64()) for m in measure_texts(data, offsets)],
                 pa.array(digests, pa.binary())], ["doc_id", "part", *MEASURES, "digest"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                         F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                         F.col(text_column).alias("text"))
    return source.mapInArrow(measure, f"doc_id long, part string, {', '.join(m + ' long' for m in MEASURES)}, "
                                      "digest binary")


def failed_filters(measures: DataFrame) -> DataFrame:
    """Per document: doc_id, part and `failed`, a number with one bit per filter that it fails."""
    copies = (measures.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
              .where("rows > 1")
              # Keyed anew, so that Spark may split a text that very many documents share.
              .select(F.hex("digest").alias("text_key"), "first_id"))
    fails = {"A": F.col("words") < 200,
             "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
             "C": 100 * F.col("capitals") > 2 * F.col("code_points"),
             "D": F.col("symbols") > 0,
             "E": F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id")))}
    failed = sum((F.when(fails[name], 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))
    return (measures.withColumn("text_key", F.hex("digest")).join(copies, "text_key", "left")
            .select("doc_id", "part", failed.alias("failed")))


def filter_orders(spark: SparkSession, filters: str = FILTERS) -> DataFrame:
    """Each step of each order of the filters, with the filters before it and its own as bits."""
    bit = {name: 1 << n for n, name in enumerate(filters)}
    return spark.createDataFrame(
        [("".join(order), step + 1, sum(bit[name] for name in order[:step]), bit[order[step]])
         for order in permutations(filters) for step in range(len(order))],
        "filter_order string, step int, before int, own int")


def audit_orders(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every filter order does to each part.

    `judged` has part, failed, good and toxic (booleans) per document. Filters
    that come first see all documents, later ones what is left. `shapley` adds up
    what a filter removes over all orders: of a document that fails m filters,
    each removes it in one m-th of them.
    """
    orders = filter_orders(judged.sparkSession, filters)
    counts = judged.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    steps = [(before, 1 << n) for n in range(len(filters)) for before in range(1 << len(filters))
             if not before >> n & 1]
    step = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(o).alias("own")) for b, o in steps]))
    seen = counts.select("*", step.alias("at")).select("*", "at.*")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition, what: str = "docs"):
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    n_orders = int(np.prod(range(1, len(filters) + 1)))
    share = F.expr(f"docs * {n_orders} div greatest(bit_count(failed), 1)")
    effects = seen.groupBy("part", "before", "own").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))
    return effects.join(orders, ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def with_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Mark the documents that are labelled good (quality 1) or toxic."""
    by_id = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return judged.join(by_id, "doc_id", "left").select(
        "part", "failed", *[F.coalesce(F.col(c) == 1, F.lit(False)).alias(name)
                            for c, name in [("quality", "good"), ("toxic", "toxic")]])


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters in all their orders, per source of `documents`."""
    # The texts are read once; what follows reads the written measures several times.
    path = new_work_dir(spark, "text-measures")
    document_measures(table(spark, tables_dir, "documents")).write.parquet(path)
    judged = failed_filters(spark.read.parquet(path))
    return audit_orders(with_labels(judged, table(spark, tables_dir, "labels")))
