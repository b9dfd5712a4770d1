"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text is cut into segments, each a run of space marks with what follows it.
No piece of such a vocabulary holds a space mark behind another character, so
segments encode independently. In a segment, an agenda holds the adjacent
symbol pairs that form a piece, best score first and leftmost on ties; the
best pair is merged until none is left. What is no piece becomes bytes.
Results of recent segments are reused. Every segment that is new to a batch
is also encoded by the sentencepiece library, and `checked` tells whether the
library agrees for all of a document's segments. The library decodes.

A null or empty text gives only the begin and end ids. Texts are processed
whole. Repeated rows are encoded like any others, an empty table gives an
empty result, and columns other than those named are not read.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.sources.tables import table

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Segments whose ids a task remembers, and the longest that it remembers.
REMEMBERED, REMEMBERED_CHARS = 500_000, 64

# Characters up to which a segment's agenda is a list, and the place of pairs that are no piece.
SHORT, NEVER = 64, float("inf")

# Documents encoded and decoded at a time.
BLOCK = 256

MODEL_FILE = "piece_bpe_32k.model"


class PieceEncoder:
    """Encodes texts with the pieces of one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces
                or any(SPACE in p.piece.lstrip(SPACE) or p.type in (kind.USER_DEFINED, kind.UNUSED)
                       for p in proto.pieces)):
            raise ValueError("only merge-type vocabularies with byte fallback, plain pieces and "
                             "no text normalisation are supported")
        self.library = SentencePieceProcessor(model_proto=model)
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        self.piece_ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        self.order = {p.piece: -p.score for p in proto.pieces if p.type == kind.NORMAL}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin = np.array([self.library.bos_id()], "<u4").tobytes()
        self.end = np.array([self.library.eos_id()], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.disputed: set[str] = set()

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment by the agenda of adjacent pairs."""
        symbols = (self._merge_short if len(segment) <= SHORT else self._merge_long)(list(segment))
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.piece_ids:
                ids.append(self.piece_ids[symbol])
            else:
                ids.extend([self.byte_ids[b] for b in symbol.encode()])
        return ids

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """The agenda as a list with an entry for each adjacent pair, which is quick while it is short."""
        order = self.order.get
        agenda = [order(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i:
                agenda[i - 1] = order(symbols[i - 1] + symbols[i], NEVER)
            if i < len(agenda):
                agenda[i] = order(symbols[i] + symbols[i + 1], NEVER)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The agenda as a heap, which stays quick for segments of any length."""
        order, end = self.order, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < end and (piece := symbols[left] + symbols[right]) in order:
                heapq.heappush(agenda, (order[piece], left, right, piece))

        for i in range(end - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = after[right]
            if after[right] < end:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [s for s in symbols if s]

    def learn(self, segments: set[str]) -> dict[str, bytes]:
        """Encode new segments and compare them with the library's ids."""
        new = sorted(segments)
        skip = len(self.prefix)
        theirs = self.library.encode([s[skip:].replace(SPACE, " ") for s in new], num_threads=1)
        found = {}
        for segment, ids in zip(new, theirs):
            own = self.merge(segment)
            # A lone prefix has no counterpart: the library adds none to an empty text.
            if own != ids and segment != self.prefix:
                self.disputed.add(segment)
            found[segment] = pack(f"<{len(own)}I", *own)
        return found

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bool]]:
        """Per text, its ids as little-endian 32-bit integers and whether the library agrees."""
        cut = [SEGMENT.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update(self.learn({s for parts in cut for s in parts if s not in self.known}))
        found = [(self.begin + b"".join([self.known[s] for s in parts]) + self.end,
                  not self.disputed or self.disputed.isdisjoint(parts)) for parts in cut]
        for segment in {s for parts in cut for s in parts if len(s) > REMEMBERED_CHARS}:
            del self.known[segment]
        return found

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(i, "<u4").tolist() for i in ids], num_threads=1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, which travel to the executors; by default from $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document: its id, token ids with begin and end, and whether the library agrees."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for block in _blocks(batches):
            found = encoder.encode(block.column(1).to_pylist())
            ends = np.cumsum([0] + [len(ids) // 4 for ids, _ in found]).astype("i4")
            values = np.frombuffer(b"".join(ids for ids, _ in found), "<i4")
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                 pa.array([ok for _, ok in found], pa.bool_())], ["doc_id", "ids", "checked"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(encode, "doc_id long, ids array<int>, checked boolean")


def encoding_digests(docs: DataFrame, model: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the text decoded from them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for block in _blocks(batches):
            found = encoder.encode(block.column(1).to_pylist())
            decoded = encoder.decode([ids for ids, _ in found])
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array([len(ids) // 4 for ids, _ in found], pa.int64()),
                 pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in found], pa.string()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string()),
                 pa.array([ok for _, ok in found], pa.bool_())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "checked"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, "
                                     "decoded_sha256 string, checked boolean")


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every whole text of `documents`."""
    return encoding_digests(table(spark, tables_dir, "documents"), read_model())
