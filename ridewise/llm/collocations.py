"""Phrases whose words occur together more often than apart, per language.

Frequent phrases are found by partitioning (SON). The documents form a few
shards. A phrase with `support` occurrences has its share of them, `support`
divided by the number of shards, in at least one shard. So:

1. Every shard is mined completely for phrases with that share. Blocks of
   documents count the 64-bit hashes of their phrases, and the counts of a hash
   meet in one task. Hashes that share a value only add candidates.
2. The shards' candidates are put together and go back to the blocks in which they occur.
3. The blocks count these candidates exactly, by their text, and the counts
   are added up over all documents.

Neither the text of rare phrases nor a table of all candidates ever travels.

A text in lower case (A-Z only) is cut into pieces at the characters .,;:!? and at line
ends, and pieces into words at blanks and tabs. Phrases lie within a piece, and overlapping ones all
count. The score of a phrase is the squared count over the product of the counts of
both parts, in millionths, at the cut where that is lowest. A phrase is left
out when a longer one holds it in at least half of its occurrences.

A null text is empty, a null language `und`. Repeated rows count each time, rows without an
id like any others. Ties in rank go to the larger count, then to the phrase in byte order. An empty
table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.llm.spans import FACTOR, STEP, first_equals, span_hashes, span_texts
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

UNDETERMINED = "und"

# Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20

# Kinds of bytes: part of a word, blank, end of a piece.
WORD, BLANK, BREAK = range(3)
KIND = np.array([BLANK if c in b" \t" else BREAK if c in b".,;:!?\n\x0b\x0c\r" else WORD for c in range(256)], "u1")
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], "u1")


@dataclass
class Words:
    """The words of a block: `data` holds them in order, each followed by one blank."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    languages: list[str]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: the first words of all phrases, and the phrases' hashes."""
        seeds = np.array([zlib.crc32(name.encode()) for name in self.languages], "u8")
        own = span_hashes(self.data, self.starts, self.ends)
        hashes, first = (own ^ seeds[self.language]) * FACTOR, np.arange(len(own))
        for size in range(1, longest + 1):
            yield size, first, hashes
            held = first + size < len(own)
            held[held] = self.piece[first[held] + size] == self.piece[first[held]]
            first = first[held]
            mixed = (hashes[held] ^ (hashes[held] >> np.uint64(31))) * FACTOR + own[first + size]
            hashes = mixed ^ (mixed >> np.uint64(29))


def read_words(texts: pa.ChunkedArray, languages: pa.ChunkedArray) -> Words:
    pa.default_memory_pool().release_unused()  # what the block before has left
    # A line end after each text ends its last piece.
    parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    raw = np.frombuffer(b"\n".join([*parts, b""]), "u1")
    kinds = KIND[raw]
    word = kinds == WORD
    after = np.zeros_like(word)
    after[1:] = word[:-1]
    starts, ends = np.flatnonzero(word & ~after), np.flatnonzero(after & ~word)
    held = np.cumsum(ends - starts + 1)
    data = np.zeros(int(held[-1]) + STEP if len(held) else STEP, "u1")
    data[:len(data) - STEP] = LOWER[raw[word | after]]
    data[held - 1] = ord(" ")
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    codes = languages.combine_chunks().dictionary_encode()
    return Words(data, held - (ends - starts + 1), held - 1, np.searchsorted(np.flatnonzero(kinds == BREAK), starts),
                 codes.indices.to_numpy()[np.searchsorted(text_ends, starts, "right")], codes.dictionary.to_pylist())


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes, all first bytes together, then all second ones, so that what they share compresses."""
    return np.ascontiguousarray(hashes.astype(">u8").view("u1").reshape(-1, 8).T).tobytes()


def _unpacked(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, "u8"), *[
        np.ascontiguousarray(np.frombuffer(part, "u1").reshape(8, -1).T).view(">u8").ravel() for part in parts]])


def _frequent_in_a_shard(docs: DataFrame, blocks: int, longest: int, shards: int, share: int) -> DataFrame:
    """Per block, the hashes of phrases that some shard holds at least `share` times: block, hashes."""
    def count(texts: pa.Table) -> pa.Table:
        """A block's hashes with their counts, in ranges of hashes."""
        words = read_words(texts["text"], texts["lang"])
        hashes, counts = np.unique(np.concatenate([h for _, _, h in words.phrases(longest)]), return_counts=True)
        ranges = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype("i8")
        cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
        parts = list(zip(cuts, [*cuts[1:], len(hashes)]))
        return pa.table([pa.array(ranges[cuts]), pa.array([texts["block"][0].as_py()] * len(parts), pa.int64()),
                         pa.array([_packed(hashes[i:j]) for i, j in parts], pa.binary()),
                         pa.array([counts[i:j].astype("i4").tobytes() for i, j in parts], pa.binary())],
                        ["range", "block", "hashes", "counts"])

    def mine(counted: pa.Table) -> pa.Table:
        """The hashes of one range that are frequent in a shard, for every block that has them."""
        hashes = _unpacked(counted["hashes"].to_pylist())
        counts = np.frombuffer(b"".join(counted["counts"].to_pylist()), "i4")
        source = np.repeat(np.arange(counted.num_rows), [len(c) // 4 for c in counted["counts"].to_pylist()])
        shard = (counted["block"].to_numpy() % shards)[source]
        order = np.argsort(hashes)
        firsts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        frequent = np.zeros(len(firsts), bool)
        for number in range(shards):
            frequent |= np.add.reduceat(np.where(shard == number, counts, 0)[order], firsts, dtype="i8") >= share
        held = np.zeros(len(hashes), bool)
        held[order] = np.repeat(frequent, np.diff(np.append(firsts, len(hashes))))
        ends = np.searchsorted(source, np.arange(counted.num_rows + 1))
        return pa.table([counted["block"], pa.array([_packed(hashes[i:j][held[i:j]]) for i, j in zip(ends, ends[1:])],
                                                    pa.binary())], ["block", "hashes"])

    return (docs.groupBy("block").applyInArrow(count, "range long, block long, hashes binary, counts binary")
            .groupBy("range").applyInArrow(mine, "block long, hashes binary"))


def frequent_phrases(docs: DataFrame, support: int = 10, longest: int = 3, shards: int = 2,
                     id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Phrases of up to `longest` words that occur `support` times in a language: lang, words, phrase, count.

    A row with 0 words and an empty phrase has the number of all words of the language.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(shards, docs.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK_BYTES))
    held = docs.select(F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).alias("block"),
                       F.coalesce(F.col(language_column).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                       F.col(text_column).alias("text"))
    wanted = _frequent_in_a_shard(held, blocks, longest, shards, -(-support // shards))

    def count(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        """Count the wanted phrases of a block by their text."""
        words = read_words(texts["text"], texts["lang"]) if texts.num_rows else None
        totals = np.bincount(words.language, minlength=len(words.languages)) if words else np.zeros(0, "i8")
        names = pa.array(words.languages if words else [], pa.string())
        out = [pa.table([names, pa.array(np.zeros(len(names), "i4")), pa.array([""] * len(names), pa.string()),
                         pa.array(totals)], ["lang", "words", "phrase", "count"])]
        known = np.sort(_unpacked(wanted["hashes"].to_pylist()))
        for size, first, hashes in words.phrases(longest) if words and len(known) else []:
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            first = first[known[place] == hashes]
            starts, ends = words.starts[first], words.ends[first + size - 1]
            equal = first_equals(words.data, starts, ends, words.language[first])
            counts = np.bincount(equal, minlength=len(first))
            one = np.flatnonzero(counts)
            out.append(pa.table([names.take(pa.array(words.language[first[one]])), pa.array(np.full(len(one), size, "i4")),
                                 span_texts(words.data, starts[one], ends[one]), pa.array(counts[one])],
                                ["lang", "words", "phrase", "count"]))
        return pa.concat_tables(out)

    counted = held.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        count, "lang string, words int, phrase string, count long")
    return (counted.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("words") == 0) | (F.col("count") >= support)))


def score_phrases(phrases: DataFrame, held_percent: int = 50) -> DataFrame:
    """Candidates that no longer one covers, with their lowest-scoring cut: lang, phrase, a, l, r, n, score."""
    parts = F.split("phrase", " ")

    def joined(start, size):
        return F.array_join(F.slice(parts, start, size), " ")

    known = phrases.where("words > 0").select("lang", "phrase", "count")
    several = phrases.where("words > 1").select("lang", "words", "phrase", F.col("count").alias("a"))
    cuts = (several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"first": joined(F.lit(1), F.col("cut")),
                          "rest": joined(F.col("cut") + 1, F.col("words") - F.col("cut"))})
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"]))
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ["a", "l", "r"])
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)
    lowest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")))
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: joined(start, size)))))
    covered = (several.where("words > 2").select("lang", inner.alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    totals = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    return (lowest.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < held_percent * F.col("a")))
            .join(totals, "lang").select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score"))


def top_collocations(docs: DataFrame, k: int = 2000, **options) -> DataFrame:
    """The k best phrases of each language: lang, rank from 1, phrase, a, l, r, n, score.

    a, l and r count the phrase and its two parts, n all words of the language.
    """
    path = new_work_dir(docs.sparkSession, "phrases")
    frequent_phrases(docs, **options).write.parquet(path)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(docs.sparkSession.read.parquet(path)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand best phrases of each language of `documents`."""
    return top_collocations(table(spark, tables_dir, "documents"))
