"""Substring de-duplication: passages that stand in the corpus more than once are cut out wherever they stand."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.automaton import SuffixAutomaton
from adtrail.llm.tables import read_table, written
from adtrail.llm.tokens import text_slices
from adtrail.llm.words import span_hashes, windows, word_hashes

WINDOW_WORDS = 35
#: Words of an anchor; the anchor of a window is its run of so many words with the smallest hash.
ANCHOR_WORDS = 16
#: Largest filter that tasks get, as a power of two of its bits: 64 MB.
FILTER_BITS = 29
BLOCK_BITS = 20
_IN_BLOCK = np.uint64((1 << BLOCK_BITS) - 1)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class HashFilter:
    """A Bloom filter of 64-bit hashes: says "maybe" for every hash in it and for about one in a thousand others.

    Blocks of 2**BLOCK_BITS bits, chosen by a hash's top bits, hold three bits per hash each.
    """

    def __init__(self, hashes: DataFrame) -> None:
        """From the column ``hash``: tasks set the bits of a block each, and the session receives the bounded result."""
        self.bits = int(np.clip(int(hashes.count() * 32).bit_length(), BLOCK_BITS, FILTER_BITS))
        size, places = 1 << (BLOCK_BITS - 3), self._places

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[int, np.ndarray] = {}
            for batch in batches:
                for places_of in places(batch.column("hash").to_numpy().view(np.uint64)):
                    owners = places_of >> np.uint64(BLOCK_BITS)
                    for at in np.unique(owners).tolist():
                        block = found.setdefault(at, np.zeros(1 << BLOCK_BITS, bool))
                        block[places_of[owners == at] & _IN_BLOCK] = True
            for at, block in found.items():
                yield pa.record_batch([pa.array([at]), pa.array([np.packbits(block, bitorder="little").tobytes()])], ["at", "bits"])

        owner = F.shiftrightunsigned("hash", 64 - self.bits + BLOCK_BITS) if self.bits > BLOCK_BITS else F.lit(0)
        filled = hashes.repartition(owner).mapInArrow(blocks, "at long, bits binary")
        self.table = np.zeros(1 << (self.bits - 3), np.uint8)
        for row in filled.toLocalIterator():
            self.table[row["at"] * size : (row["at"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)

    def _places(self, hashes: np.ndarray) -> list[np.ndarray]:
        blocks = self.bits - BLOCK_BITS
        start = (hashes >> np.uint64(64 - blocks)) << np.uint64(BLOCK_BITS) if blocks else np.uint64(0)
        return [start | (hashes >> np.uint64(shift)) & _IN_BLOCK for shift in (0, 17, 35)]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self._places(hashes):
            found &= (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbours, by doubling."""
    span = 1
    while 2 * span <= size:
        values, span = choose(values[:-span], values[span:]), 2 * span
    return choose(values[: len(values) - size + span], values[size - span :]) if size > span else values


class TextWindows:
    """The windows of a slice of texts: their first words, hashes and anchors, and the anchors' own occurrences."""

    def __init__(self, texts: list[bytes | None], size: int, anchor: int) -> None:
        words, self.first = word_hashes(texts)
        self.hashes, self.starts = windows(words, self.first, size)
        reach = size - anchor + 1
        grams = np.full(len(words) + reach, _NONE)
        own, at = windows(words, self.first, anchor)
        grams[at] = own
        self.anchors = _sliding(np.minimum, grams, reach)[self.starts]
        seen = np.zeros(len(words) + reach, np.uint64)
        seen[self.starts + reach - 1] = self.anchors
        highest = _sliding(np.maximum, seen, reach)[: len(words)]
        chosen = (highest == grams[: len(words)]) & (highest > 0)
        self.chosen = grams[: len(words)][chosen]


def _counted(docs: DataFrame, pick) -> DataFrame:
    """``hash`` of what ``pick`` takes from the windows and the corpus has twice or more; tasks add up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            hashes, n = np.unique(pick(texts), return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    found = docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return written(found.where("n > 1").select("hash"), "repeated-hashes")


def unrepeated(segments: list[tuple[list[bytes], int]], size: int) -> list[list[int]]:
    """For each distinct segment (words, times found), its windows that occur nowhere else.

    All segments are streamed through the automaton that holds them; each window's matching statistics lead to the one
    state that stands for its words, where its occurrences are added up.
    """
    automaton, counts = SuffixAutomaton(words for words, _ in segments), Counter()
    found = [list(automaton.runs(words, size)) for words, _ in segments]
    for runs, (_, times) in zip(found, segments, strict=True):
        for _, state in runs:
            counts[state] += times
    return [[at for at, state in runs if counts[state] == 1] for runs in found]


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``id, n_words, n_removed, kept_text`` for every row: its words without those in repeated windows, joined by spaces.

    A window is ``window`` consecutive words of one text, words being split at ASCII white space. It is repeated when
    the same words start anywhere else in the corpus, the same text included; all its occurrences go, and each is
    judged on the texts as they came. Null and short texts have no window and lose nothing.

    The corpus is its own reference, so it is never matched whole against whole. Anchors, then windows, that occur once
    are sifted out by counting hashes. What is left are the reference passages: they are dealt by anchor to shards, where
    a suffix automaton over an anchor's distinct passages gives the matching statistics that confirm every window.
    Copies of a passage are merged before they meet in a task.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    anchors = HashFilter(_counted(rows, lambda texts: TextWindows(texts, window, anchor).chosen))

    def candidates(texts: list[bytes | None]) -> np.ndarray:
        found = TextWindows(texts, window, anchor)
        return found.hashes[anchors.has(found.anchors)]

    repeated = HashFilter(_counted(rows, candidates))

    def runs(texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """Neighbouring repeated windows with one anchor: their text, anchor, first word in it, number, and content hash."""
        found = TextWindows(texts, window, anchor)
        hit = anchors.has(found.anchors) & repeated.has(found.hashes)
        starts, owners = found.starts[hit], found.anchors[hit]
        text = np.searchsorted(found.first, starts, side="right") - 1
        new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(owners, prepend=_NONE) != 0) | (np.diff(text, prepend=-1) != 0))
        sizes = np.diff(new, append=len(starts))
        content = span_hashes(found.hashes[hit], new, new + sizes).view(np.int64)
        return text[new], owners[new].view(np.int64), (starts[new] - found.first[text[new]]).astype(np.int32), sizes.astype(np.int32), content

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches):
            text, *columns = runs(texts)
            yield pa.record_batch([*keys.take(pa.array(text)).flatten(), *map(pa.array, columns)], ["id", "h", "anchor", "start", "n", "content"])

    kind = rows.schema["id"]
    keyed = rows.select(F.struct("id", F.xxhash64("text").alias("h")).alias("id"), "text")
    schema = T.StructType([kind]).add("h", "long").add("anchor", "long").add("start", "integer").add("n", "integer").add("content", "long")
    found = written(keyed.mapInArrow(places, schema), "repeated-passages")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            held, words, out = -1, [], Counter()
            for t, owner, start, n, content in zip(*(c.tolist() for c in runs(texts)), strict=True):
                if t != held:
                    held, words = t, texts[t].split()
                out[owner, content, b" ".join(words[start : start + n + window - 1])] += 1
            if out:
                columns = [*zip(*out, strict=True), list(out.values())]
                types = [pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "content", "segment", "times"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def checked(owner: int, group: list[tuple[int, bytes, int]]) -> Iterator[pa.RecordBatch]:
            single = unrepeated([(s.split(), n) for _, s, n in group], window)
            wrong = [(owner, c, w) for (c, *_), w in zip(group, single, strict=True) if w]
            if wrong:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*wrong, strict=True), kinds, strict=True)], ["anchor", "content", "single"])

        kinds, owner, group = [pa.int64(), pa.int64(), pa.list_(pa.int32())], None, []
        for batch in batches:
            for anchor_hash, *segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor_hash != owner:
                    if group:
                        yield from checked(owner, group)
                    owner, group = anchor_hash, []
                group.append(tuple(segment))
        if group:
            yield from checked(owner, group)

    shards = rows.mapInArrow(segments, "anchor long, content long, segment binary, times long")
    shards = shards.groupBy("anchor", "content", "segment").agg(F.sum("times").alias("times"))
    shards = shards.repartition("anchor").sortWithinPartitions("anchor")
    single = written(shards.mapInArrow(confirm, "anchor long, content long, single array<int>"), "single-windows")
    spans = (
        found.join(single, ["anchor", "content"], "left")
        .groupBy(F.col("id").alias("in_id"), F.col("h").alias("in_h"))
        .agg(F.collect_list(F.struct("start", "n", "single")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches):
            ids, spans = keys.flatten()
            kept, counts, removed = [], [], []
            for text, own in zip(texts, spans.to_pylist(), strict=True):
                words = (text or b"").split()
                edges = [0] * (len(words) + 1) if own else []
                for span in own or ():
                    # windows that occur once split the span of the repeated ones
                    start = span["start"]
                    for single in [*(span["single"] or ()), span["n"]]:
                        if start < span["start"] + single:
                            edges[start] += 1
                            edges[span["start"] + single + window - 1] -= 1
                        start = span["start"] + single + 1
                gone = list(accumulate(edges))
                stay = [w for w, n in zip(words, gone, strict=False) if not n] if own else words
                counts.append(len(words))
                removed.append(len(words) - len(stay))
                kept.append(b" ".join(stay))
            arrays = [ids, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.record_batch(arrays, ["id", "n_words", "n_removed", "kept_text"])

    joined = keyed.join(spans, F.col("id.id").eqNullSafe(F.col("in_id")) & (F.col("id.h") == F.col("in_h")), "left")
    joined = joined.select(F.struct("id.id", "spans").alias("id"), "text")
    return joined.mapInArrow(cut, T.StructType([kind]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: its words, how many are in repeated passages, and a hash of the others."""
    found = cut_repeated_passages(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
