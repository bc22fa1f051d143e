"""Multi-length packing of tokenised documents into full training windows."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.tables import read_table
from adtrail.llm.tokens import ENCODED_BYTES, TextEncoder, lean, read_vocabulary, text_slices

TIERS = (512, 1024, 2048, 4096)
END_TOKEN = 2
#: Tokens of a training step; every step but a task's last has just as many.
STEP_TOKENS = 65_536
#: Tokens whose documents wait for a place at a time.
POOL_TOKENS = 3_000_000

Piece = tuple[int, int, int]  # document, start, length


class TierPacker:
    """Packs pieces of at most the longest tier into windows of the tiers' lengths.

    A piece belongs to the shortest tier that holds it. Tiers are packed from the longest down: a window starts with
    its tier's longest piece, its gap takes the longest pieces of the waiting ones that fit, and the next longer one is
    cut to close it. So a window is full unless nothing is left.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS) -> None:
        self.tiers = tiers
        self.waiting: list[tuple[int, int, int]] = []  # length, document, start; in order

    def add(self, document: int, start: int, length: int) -> None:
        insort(self.waiting, (length, document, start))

    def _take(self, room: int) -> Piece:
        """The longest waiting piece that fits, or else the shortest of all, cut."""
        at = bisect_right(self.waiting, (room, float("inf"), 0))
        length, document, start = self.waiting.pop(max(at - 1, 0))
        if length > room:
            self.add(document, start + room, length - room)
            length = room
        return document, start, length

    def windows(self) -> Iterator[tuple[int, list[Piece]]]:
        """Every waiting piece in windows (length, pieces); what is left at the end is cut into powers of two."""
        left = sum(length for length, _, _ in self.waiting)
        while left:
            longest = self.waiting[-1][0]
            size = next(t for t in self.tiers if t >= longest)
            while size > left:  # the rest fills no window of its own length
                size = 1 << (left.bit_length() - 1)
            pieces, room = [], size
            while room:
                pieces.append(self._take(room))
                room -= pieces[-1][2]
            left -= size
            yield size, pieces


class StepBalancer:
    """Groups windows into steps of equal token counts, each of one window length as long as there are enough."""

    def __init__(self, tokens: int) -> None:
        self.tokens, self.open = tokens, {}

    def add(self, size: int, window: list) -> list[tuple[int, list]] | None:
        """The step that this window completes, if any."""
        group = self.open.setdefault(size, [])
        group.append((size, window))
        return self.open.pop(size) if size * len(group) >= self.tokens else None

    def rest(self) -> Iterator[list[tuple[int, list]]]:
        """Steps of mixed lengths from what is left, longest first, so that each but the last is full."""
        step, total = [], 0
        for size in sorted(self.open, reverse=True):
            for window in self.open[size]:
                step.append(window)
                total += size
                if total >= self.tokens:
                    yield step
                    step, total = [], 0
        if step:
            yield step


COLUMNS = ("id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "step")


def _pack(vocabulary: str, tiers: tuple[int, ...], step_tokens: int, end_token: int):
    @lean
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, balancer = TextEncoder(vocabulary).encode, StepBalancer(step_tokens)
        first = TaskContext.get().partitionId() << 40
        steps = sequences = 0
        end = end_token.to_bytes(4, "little")
        types = {"id": pa.null(), "tokens": pa.binary()}

        def rows(step: list) -> pa.RecordBatch:
            nonlocal steps, sequences
            columns: list[list] = [[] for _ in COLUMNS]
            for _, window in step:
                offset = 0
                for piece in window:
                    for column, value in zip(columns, (*piece, first + sequences, offset, first + steps), strict=True):
                        column.append(value)
                    offset += piece[2]
                sequences += 1
            steps += 1
            arrays = [pa.array(c, types.get(name, pa.int64())) for c, name in zip(columns, COLUMNS, strict=True)]
            return pa.record_batch(arrays, COLUMNS)

        def flush(packer: TierPacker, documents: list) -> Iterator[pa.RecordBatch]:
            for size, pieces in packer.windows():
                window = []
                for document, start, length in pieces:
                    name, ids = documents[document]
                    window.append((name, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                if step := balancer.add(size, window):
                    yield rows(step)

        packer, documents, waiting = TierPacker(tiers), [], 0
        for ids, texts in text_slices(batches, ENCODED_BYTES):
            types["id"] = ids.type
            for name, tokens in zip(ids.to_pylist(), encode(texts), strict=True):
                tokens += end
                total = len(tokens) // 4
                documents.append((name, tokens))
                whole = total - total % tiers[-1]
                for start in range(0, whole, tiers[-1]):
                    packer.add(len(documents) - 1, start, tiers[-1])
                if total > whole:
                    packer.add(len(documents) - 1, whole, total - whole)
                waiting += total
            if waiting >= POOL_TOKENS:
                yield from flush(packer, documents)
                packer, documents, waiting = TierPacker(tiers), [], 0
        yield from flush(packer, documents)
        for step in balancer.rest():
            yield rows(step)

    return pack


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    end_token: int = END_TOKEN,
    vocabulary: str | None = None,
) -> DataFrame:
    """The pieces of all documents, placed in windows: ``id, start, length, tokens, doc_tokens, sequence_id, offset, step``.

    A document is the ids of its text and ``end_token``; a null or empty text has that id alone, and rows with equal
    ids are separate documents. ``tokens`` holds a piece's ids as little-endian unsigned 32-bit integers, ``start`` is
    its place in its document and ``offset`` that in its window (``sequence_id``). Tiers are powers of two. Each task
    packs its own documents, so nothing is shuffled and memory stays within a pool of tokens.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kinds = {"id": rows.schema["id"].dataType, "tokens": T.BinaryType()}
    schema = T.StructType([T.StructField(name, kinds.get(name, T.LongType())) for name in COLUMNS])
    return rows.mapInArrow(_pack(read_vocabulary(vocabulary), tiers, step_tokens, end_token), schema)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` packed for training, with a checksum of each piece's ids in place of the ids."""
    return piece_checksums(pack_documents(read_table(spark, folder, "documents")))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step"
    )
