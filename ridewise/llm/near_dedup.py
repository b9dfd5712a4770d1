"""Classes of documents that share most of their five-word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least `SIMILARITY`; a class is everything that links connect. Steps:

1. Sketch. Each distinct shingle is a Poisson process whose arrivals fall on
   random registers; a register keeps the first arrival's shingle. All have
   rate 1, however often the text repeats them, so registers of two texts
   agree with the probability that links are defined by. Arrivals later than
   every register's current one are never drawn.
2. Documents with equal shingle sets are one class from the start. Only the
   smallest id of each goes on, so copies cost nothing further.
3. Banding. The sketch is cut into bands. Rows are sorted by band value, then
   by further bands, and each row is paired with the first of its band value
   and with its neighbour: two pairs a row, however many rows share the value.
4. Verification. Pairs are compared on their full shingle sets.
5. Crowds. Two pairs a row are all pairs of up to three rows. Documents that
   share a band value with more are searched exactly: similar sets have one of
   their rarest shingles in common, so all pairs that do, are in different
   classes and can still be similar enough are verified.

Words are what white space separates. A text of fewer than five words is one
shingle; null texts and those without words have none and form one class. The
smallest id names a class, so ties do not arise. Repeated rows get the same
class. A row without an id joins the class of its equals, and has a null class
if it has none. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators.graph import connected_components
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

WORDS = 5
SIMILARITY = 0.8

# At similarity 0.8 two documents share at least one band with probability 0.9999.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS

# Two pairs a row cover all pairs of this many rows.
COVERED = 3

# Slots in which shingles are counted to tell rare ones, and rows of one shingle that a task joins at once.
SLOTS, JOINED = 1 << 18, 2000

# Documents sketched together, and word hashes that a task remembers.
BLOCK, REMEMBERED = 512, 500_000

SKETCH_SCHEMA = "doc_id long, shingles int, fingerprint binary, bands array<long>"


class _WordHashes(dict):
    """Hashes of words as eight bytes, computed on first use."""

    def __missing__(self, word: str) -> bytes:
        value = xxhash.xxh64_digest(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (splitmix64)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, known: _WordHashes) -> np.ndarray:
    """One hash per five-word window of the text, repeats included."""
    words = np.frombuffer(b"".join(map(known.__getitem__, (text or "").split())), "<u8")
    if not len(words):
        return words
    width = min(WORDS, len(words))
    windows = np.zeros(len(words) - width + 1, "u8")
    for i in range(width):
        windows = windows * np.uint64(0x100000001B3) + words[i:len(words) - width + 1 + i]
    return scramble(windows)


def sketches(docs: np.ndarray, shingles: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Per document its registers; `docs` gives the row, below `count`, of each weighted shingle."""
    first = np.full(count * REGISTERS, np.inf)
    owner = np.zeros(count * REGISTERS, "u8")
    clock, drawn, batch = np.zeros(len(docs)), 0, 1
    while len(docs):
        # The next `batch` arrivals of every process that is still running.
        seeds = scramble(shingles[:, None] + np.arange(drawn, drawn + batch, dtype="u8")
                         * np.uint64(0xD6E8FEB86659FD93))
        waits = -np.log(((seeds >> np.uint64(11)) + 0.5) * 2.0 ** -53) / weights[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        slots = docs[:, None] * REGISTERS + (scramble(seeds) % np.uint64(REGISTERS)).astype("i8")
        clock = times[:, -1]
        sooner = times < first[slots]
        at, when = slots[sooner], times[sooner]
        order = np.argsort(-when, kind="stable")  # of several, the earliest is written last
        first[at[order]] = when[order]
        owner[at[order]] = np.broadcast_to(shingles[:, None], times.shape)[sooner][order]
        last = first.reshape(count, REGISTERS).max(axis=1)
        running = clock < last[docs]
        docs, shingles, weights, clock = docs[running], shingles[running], weights[running], clock[running]
        drawn, batch = drawn + batch, min(2 * batch, 64)
    return owner.reshape(count, REGISTERS)


def sketch_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its number of distinct shingles, a digest of their set, and its band values."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                sets = [np.unique(shingle_hashes(t, known)) for t in block.column(1).to_pylist()]
                sizes = np.array([len(s) for s in sets])
                found = sketches(np.repeat(np.arange(len(sets)), sizes),
                                 np.concatenate(sets).astype("u8"), np.ones(sizes.sum()), len(sets))
                bands = np.zeros((len(sets), BANDS), "u8")
                for row in range(ROWS):
                    bands = scramble(bands ^ found.reshape(len(sets), BANDS, ROWS)[:, :, row])
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array(sizes, pa.int32()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype="i4") * BANDS),
                                              pa.array(bands.view("i8").ravel()))],
                    ["doc_id", "shingles", "fingerprint", "bands"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(sketch, SKETCH_SCHEMA)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) its distinct shingles as 32-bit hashes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                sets = [np.unique(shingle_hashes(t, known).astype("u4")).view("i4")
                        for t in block.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(s) for s in sets]).astype("i4")
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["doc_id", "shingles"])

    return docs.mapInArrow(collect, "doc_id long, shingles array<int>")


def band_pairs(sketched: DataFrame) -> DataFrame:
    """Pairs (a < b) of rows that share a band value, at most two for each row and band.

    Pairs are left out when their numbers of shingles rule out the similarity.
    A row whose band value has pairs beyond these comes with a null b as well.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(a: np.ndarray, b: np.ndarray, crowd: np.ndarray) -> pa.RecordBatch:
            ids = np.unique(np.sort(np.stack([a, b]), axis=0), axis=1)
            crowd = np.unique(crowd)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[0], crowd])),
                 pa.concat_arrays([pa.array(ids[1]), pa.nulls(len(crowd), pa.int64())])], ["a", "b"])

        none = np.zeros(0, "i8")
        carried = np.zeros((4, 0), "i8")  # of the last band value, the first row and the last few
        opening = None  # the first band value, of which another task may have rows
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy() for c in range(batch.num_columns)]).astype("i8")
            rows = np.hstack([carried, rows])
            opening = rows[:2, :1] if opening is None else opening
            starts = np.ones(rows.shape[1], bool)
            starts[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            heads = np.flatnonzero(starts)
            counts = np.diff(np.append(heads, len(starts)))
            head = np.repeat(heads, counts)
            at = np.flatnonzero(~starts)
            left, right = np.concatenate([head[at], at - 1]), np.concatenate([at, at])
            small = np.minimum(rows[3, left], rows[3, right])
            fits = ((small >= SIMILARITY * np.maximum(rows[3, left], rows[3, right]))
                    & (rows[2, left] != rows[2, right]))
            crowded = np.repeat(counts > COVERED, counts) | (rows[:2] == opening).all(axis=0)
            yield found(rows[2, left[fits]], rows[2, right[fits]], rows[2, crowded])
            last = np.arange(max(heads[-1] + 1, len(starts) - COVERED), len(starts))
            carried = rows[:, np.append(heads[-1], last)]
        yield found(none, none, carried[2])  # another task may have rows of the last band value, too

    later = [F.hash(F.col("bands")[(F.col("at") + step) % BANDS]) for step in (1, 2)]
    dealt = (sketched.where(F.col("shingles") > 0)
             .select(F.col("doc_id").alias("id"), F.col("shingles").alias("size"), "bands",
                     F.posexplode("bands").alias("band", "value"))
             .withColumn("at", F.col("band"))
             .select("band", "value", later[0].alias("next"), later[1].alias("after"), "id", "size"))
    order = ["band", "value", "next", "after", "id"]
    return (dealt.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("band", "value", "id", "size").mapInArrow(pair, "a long, b long").distinct())


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of the sets fall on each of `SLOTS` slots."""
    found = (sets.select(F.explode("shingles").alias("shingle"))
             .groupBy(F.pmod("shingle", F.lit(SLOTS)).alias("slot")).count().toArrow())
    counts = np.zeros(SLOTS, "i8")
    counts[found["slot"].to_numpy()] = found["count"].to_numpy()
    return counts


def rarest_shingles(sets: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """Per document (doc_id, class_id, shingles) those of its rarest shingles that a similar set must share.

    Shingles are ordered by the count of their slot, then by value. `rest` is
    the number of shingles from this one on. A set that has only later ones in
    common with another is not similar to it. Slots with a single shingle are
    left out, for no other document has it.
    """
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                chosen, rests, sizes = [], [], []
                for shingles in block.column(2):
                    values = shingles.values.to_numpy()
                    often = shared.value[values.view("u4") % SLOTS]
                    order = np.lexsort((values, often))
                    order = order[:int((1 - similarity) * len(order) + 1e-6) + 1]
                    rest = len(values) - np.arange(len(order))
                    several = often[order] > 1
                    chosen.append(values[order][several])
                    rests.append(rest[several])
                    sizes.append(len(values))
                times = np.array([len(c) for c in chosen])
                of = pa.array(np.repeat(np.arange(len(times)), times))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen).astype("i4")), block.column(0).take(of),
                     block.column(1).take(of), pa.array(np.repeat(sizes, times).astype("i4")),
                     pa.array(np.concatenate(rests).astype("i4"))],
                    ["shingle", "id", "class_id", "size", "rest"])

    return (sets.select("doc_id", "class_id", "shingles")
            .mapInArrow(choose, "shingle int, id long, class_id long, size int, rest int"))


def pairs_between_classes(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a < b) of different classes that share a rare shingle and can be similar enough.

    The smaller set of such a pair must hold enough from the shingle on for a
    partner of its own size. Such rows are joined with all others of the
    shingle, except that its largest class is not joined with itself. Blocks of
    about `JOINED` rows keep a common shingle from landing in one task.
    """
    ample = F.col("rest") * (1 + similarity) + 1e-6 >= 2 * similarity * F.col("size")
    rare = rare.withColumn("ample", ample.cast("long"))
    found = (rare.groupBy("shingle", "class_id").agg(F.count("*").alias("rows"), F.sum("ample").alias("ample"))
             .groupBy("shingle").agg(F.sum("rows").alias("rows"), F.sum("ample").alias("all_ample"),
                                     F.max(F.struct("rows", "class_id", "ample")).alias("largest"))
             .where((F.col("rows") > F.col("largest.rows")) & (F.col("all_ample") > 0)))
    blocks = lambda count: F.greatest(F.lit(1), F.ceil(count / JOINED))
    # Sides of the join by whether the right row is in the largest class.
    others = F.struct(F.lit(False).alias("in_largest"), blocks(F.col("all_ample")).alias("tall"),
                      blocks(F.col("rows") - F.col("largest.rows")).alias("wide"))
    largest = F.struct(F.lit(True).alias("in_largest"),
                       blocks(F.col("all_ample") - F.col("largest.ample")).alias("tall"),
                       blocks(F.col("largest.rows")).alias("wide"))
    found = found.select("shingle", F.col("largest.class_id").alias("largest"), others.alias("with_others"),
                         largest.alias("with_largest"))
    rows = rare.join(found, "shingle").withColumn("is_largest", F.col("class_id") == F.col("largest"))
    place = F.xxhash64("id")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    names = ["id", "class_id", "size", "rest"]
    sides = F.when(F.col("is_largest"), F.array("with_others")).otherwise(F.array("with_others", "with_largest"))
    left = (rows.where("ample = 1").withColumn("side", F.explode(sides))
            .select("shingle", "side.in_largest", F.pmod(place, "side.tall").alias("row"),
                    every(F.col("side.wide")).alias("column"), *(F.col(n).alias(f"{n}_a") for n in names)))
    right = (rows.withColumn("side", F.when(F.col("is_largest"), F.col("with_largest")).otherwise(F.col("with_others")))
             .select("shingle", "side.in_largest", every(F.col("side.tall")).alias("row"),
                     F.pmod(place, "side.wide").alias("column"), *(F.col(n).alias(f"{n}_b") for n in names)))
    # From the first common shingle on, each set must still hold all that the two need in common.
    enough = (F.least("rest_a", "rest_b") * (1 + similarity) + 1e-6
              >= similarity * (F.col("size_a") + F.col("size_b")))
    return (left.join(right, ["shingle", "in_largest", "row", "column"])
            .where((F.col("class_id_a") != F.col("class_id_b")) & (F.col("size_a") <= F.col("size_b")) & enough)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def linked(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("in_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(common >= similarity * (F.size("in_a") + F.size("in_b") - common)).select("a", "b"))


def _classes(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """Per document: the smallest id of its class, and whether it is that one."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    every = stored(sketch_documents(texts), "sketches")
    sets_of = stored(every.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "sets")
    distinct = stored(every.join(sets_of.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]), "distinct")
    banded = stored(band_pairs(distinct), "pairs")
    pairs = banded.where(F.col("b").isNotNull())
    crowded = banded.where(F.col("b").isNull()).select(F.col("a").alias("doc_id"))
    paired = stored(banded.select(F.explode(F.array("a", "b")).alias("doc_id")).where(F.col("doc_id").isNotNull())
                    .distinct(), "paired")
    # Merged by sorting at every size: the ids to look up grow with the documents.
    sets = stored(shingle_sets(texts.join(paired.hint("merge"), "doc_id", "left_semi")), "shingles")
    links = stored(linked(pairs, sets, similarity), "links")
    crowd = (sets.join(crowded, "doc_id", "left_semi")
             .join(_classes(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("class_id", F.coalesce("label", "doc_id")))
    rare = stored(rarest_shingles(crowd, shingle_counts(crowd), similarity), "rare")
    apart = stored(pairs_between_classes(rare, similarity).join(pairs, ["a", "b"], "left_anti"), "pairs-apart")
    classes = _classes(links.unionByName(linked(apart, sets, similarity)))
    named = (sets_of.join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("fingerprint", F.coalesce("label", "first_id").alias("class_id")))
    return (every.select("doc_id", "fingerprint").join(named, "fingerprint")
            .select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class; a row delivered twice stays once, and rows without an id go."""
    kept = (near_duplicate_classes(docs, id_column, text_column).where("kept")
            .select(F.col("doc_id").alias(id_column)))
    return docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])


def near_duplicate_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every row of `documents`."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))
