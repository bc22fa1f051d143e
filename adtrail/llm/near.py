"""Near-duplicate documents: bottom-k sketches propose, their union estimates, full shingle sets decide."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.components import components
from adtrail.llm.tables import Scratch, read_table, written
from adtrail.llm.tokens import lean, text_slices
from adtrail.llm.words import mixed, windows, word_hashes
from adtrail.session import sized_broadcast

SHINGLE_WORDS = 5
PERCENT = 85
#: Similarity from which training data keeps only one of two documents.
TRAINING_PERCENT = 80
#: Smallest shingle hashes that a sketch retains, and how many of them, at least, have an inverted list.
SKETCH, LISTED = 64, 16
#: Share of the pairs at the threshold that the lists, and again the estimates, may miss.
MISSED = 2e-6
#: Documents of an inverted list that one task compares with as many others; longer lists take several tasks.
BLOCK = 512


def least_common(values: int, percent: int) -> int:
    """How many of the ``values`` smallest hashes of their union two documents at the threshold share, but for ``MISSED`` pairs."""
    share, fewer = percent / 100, 0.0
    for n in range(values):
        fewer += comb(values, n) * share**n * (1 - share) ** (values - n)
        if fewer > MISSED:
            return n
    return values


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased; a text of fewer words is one shingle, an empty one has none."""
    words, first = word_hashes([(t or b"").lower() for t in texts])
    hashes, starts = windows(words, first, size)
    cuts = np.searchsorted(starts, first)
    for i in range(len(texts)):
        if 0 < first[i + 1] - first[i] < size:
            short = words[first[i] : first[i + 1]]
            yield windows(short, np.array([0, len(short)]), len(short))[0]
        else:
            yield np.unique(hashes[cuts[i] : cuts[i + 1]])


def _sketches(size: int, listed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @lean
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            rows = {"n": [], "a": [], "b": [], "listed": [], "sketch": []}
            for s in shingle_sets(texts, size):
                rows["n"].append(len(s))
                # order-free sums of two hashes name the set
                rows["a"].append(int(mixed(s).sum(dtype=np.uint64).astype(np.int64)))
                rows["b"].append(int(mixed(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).astype(np.int64)))
                rows["listed"].append(s[:listed].view(np.int64).tolist())
                rows["sketch"].append(s[:SKETCH].tobytes())
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.record_batch([ids, *(pa.array(v, t) for v, t in zip(rows.values(), types, strict=True))], ["id", *rows])

    return sketch


def _keyed_groups(batches: Iterator[pa.RecordBatch], keys: int, kinds: dict[str, pa.DataType]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of a sorted partition by their first ``keys`` columns; ``kinds`` gets the columns' types."""
    key, group = None, []
    for batch in batches:
        kinds.update((f.name, f.type) for f in batch.schema)
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[:keys] != key:
                if group:
                    yield key, group
                key, group = row[:keys], []
            group.append(row[keys:])
    if group:
        yield key, group


def _bitsets(sets: list[np.ndarray]) -> list[int]:
    """Each set as an integer with a bit per value that at least two of them have."""
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place, row, out, at = np.cumsum(shared) - 1, np.zeros(int(shared.sum()) + 1, np.uint8), [], 0
    for s in sets:
        own = inverse[at : at + len(s)]
        own, at = place[own[shared[own]]], at + len(s)
        row[own] = 1
        out.append(int.from_bytes(np.packbits(row, bitorder="little").tobytes(), "little"))
        row[own] = 0
    return out


def _pairs(members: list[tuple], one_block: bool, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of members (id, chunk, n, ...), sorted by n, whose sizes allow the threshold; across chunks unless there is one."""
    for i, (own, chunk, n, *_) in enumerate(members):
        for j in range(i + 1, len(members)):
            if 100 * n < percent * members[j][2]:
                break
            if own != members[j][0] and (one_block or chunk != members[j][1]):
                yield i, j


def _estimated(percent: int):
    least = 100 * least_common(SKETCH, percent) // SKETCH

    @lean
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members with a partner that the union of both sketches makes likely."""
        kinds: dict[str, pa.DataType] = {}
        names = ["value", "x", "y", "id", "chunk"]
        for (value, x, y), members in _keyed_groups(batches, 3, kinds):
            members.sort(key=lambda m: (m[2], m[0]))
            sketches = [np.frombuffer(m[3], np.uint64) for m in members]
            bits, values, likely = _bitsets(sketches), [s.tolist() for s in sketches], set()
            place = {v: 1 << i for i, v in enumerate(sorted(set().union(*(m[4] for m in members))))}
            keys = [sum(place[v] for v in m[4]) for m in members]
            for i, j in _pairs(members, x == y, percent):
                # a pair with several lists in common belongs to that of the smallest value
                common = keys[i] & keys[j]
                if common & -common != place[value] or i in likely and j in likely:
                    continue
                common, end = (bits[i] & bits[j]).bit_count(), min(values[i][-1] if len(values[i]) == SKETCH else 1 << 64, values[j][-1] if len(values[j]) == SKETCH else 1 << 64)
                union = bisect_right(values[i], end) + bisect_right(values[j], end) - common
                if 100 * common >= least * union:
                    likely |= {i, j}
            rows = [(value, x, y, members[i][0], members[i][1]) for i in likely]
            if rows:
                yield pa.record_batch([pa.array(c, kinds[n]) for c, n in zip(zip(*rows, strict=True), names, strict=True)], names)

    return estimate


def _verified(percent: int):
    @lean
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that full sets confirm, without those between documents that others of the group already connect."""
        kinds: dict[str, pa.DataType] = {}
        for (_, x, y), members in _keyed_groups(batches, 3, kinds):
            members.sort(key=lambda m: (m[2], m[0]))
            bits, root, links = _bitsets([np.frombuffer(m[3], np.uint64) for m in members]), list(range(len(members))), []
            for i, j in _pairs(members, x == y, percent):
                while root[i] != root[root[i]]:
                    root[i] = root[root[i]]
                while root[j] != root[root[j]]:
                    root[j] = root[root[j]]
                if root[i] == root[j]:
                    continue
                common = (bits[i] & bits[j]).bit_count()
                if 100 * common >= percent * (members[i][2] + members[j][2] - common):
                    links.append((members[i][0], members[j][0]))
                    root[root[j]] = root[i]
            if links:
                yield pa.record_batch([pa.array(c, kinds["id"]) for c in zip(*links, strict=True)], ["a", "b"])

    return verify


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row: its group of near-duplicates, whose smallest id stays.

    Two documents are linked when the Jaccard similarity of their sets of word shingles is at least ``percent``; a
    group is what links connect. Documents without words are linked with nothing. Rows that share an id are one node.
    A null id is a group's name only where no row of equal text has an id.

    Equal sets are one class with one sketch, so thousands of copies cost no more than one. A class gets inverted lists
    for its rarest retained values only, as many as it takes to share one with any class that has as many of them in
    common as the threshold lets expect; frequent passages thus form no long lists. Lists of near-copies may still be
    long: these are compared block by block in separate tasks, and tasks return no more links than they have documents.
    """
    scratch = Scratch(docs.sparkSession)
    if not 0 < percent <= 100:
        raise ValueError(f"percent is {percent}, not from 1 to 100")
    values = next(n for n in count(LISTED) if least_common(n, percent))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"]
    longs = [T.StructField(c, T.LongType()) for c in ("n", "a", "b")]
    schema = T.StructType([kind, *longs, T.StructField("listed", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])
    sets = written(rows.mapInArrow(_sketches(shingle_words, values), schema), "sketches")
    same = written(sets.where("n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("class")), "classes")
    classes = sets.join(same.where("class is not null").withColumnRenamed("class", "id"), ["id", "n", "a", "b"], "left_semi")

    listed = classes.select("id", "n", F.explode("listed").alias("value"))
    repeated = scratch.written(listed.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1"), "repeated-values")
    held = F.least("n", F.lit(values))
    needed = F.least(F.lit(least_common(values, percent)), F.ceil(held * percent / 100)).cast("int")
    lists = (
        listed.join(repeated, "value")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_set(F.struct("length", "value"))).alias("found"))
        .where(F.size("found") >= needed)
        .select("id", F.slice("found", F.lit(1), F.size("found") - needed + 1)["value"].alias("keys"))
        .select("id", "keys", F.explode("keys").alias("value"))
    )
    lists = scratch.written(lists, "inverted-lists")
    lengths = scratch.written(lists.groupBy("value").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("chunks"), F.count(F.lit(1)).alias("m")).where("m > 1"), "list-lengths")
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    placed = lists.join(lengths, "value").withColumn("chunk", chunk)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    placed = placed.select("value", F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y"), "id", "chunk", "keys")

    def by_group(members: DataFrame, *content: str) -> DataFrame:
        return members.repartition("value", "x", "y").sortWithinPartitions("value", "x", "y").select("value", "x", "y", "id", "chunk", "n", *content)

    members = by_group(placed.join(classes.select("id", "n", "sketch"), "id"), "sketch", "keys")
    likely = members.mapInArrow(_estimated(percent), placed.drop("keys").schema)
    likely = scratch.written(likely, "likely-members")

    @lean
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            found = list(shingle_sets(texts, shingle_words))
            yield pa.record_batch([ids, pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["id", "n", "shingles"])

    texts = rows.join(sized_broadcast(scratch.written(likely.select("id").distinct(), "likely-ids")), "id", "left_semi")
    confirmed = texts.mapInArrow(full, T.StructType([kind, longs[0], T.StructField("shingles", T.BinaryType())]))
    links = by_group(likely.join(confirmed, "id"), "shingles").mapInArrow(
        _verified(percent), T.StructType([T.StructField(c, kind.dataType) for c in ("a", "b")])
    )
    groups = components(links).withColumnRenamed("id", "class")
    scratch.remove()
    found = sets.select("id", "n", "a", "b").join(same, ["n", "a", "b"], "left").join(groups, "class", "left")
    return found.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id")).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = TRAINING_PERCENT) -> DataFrame:
    """``docs`` with one document of each group that similarities of at least ``percent`` connect."""
    kept = near_duplicates(docs, id_column, text_column, percent=percent).where("kept").select(F.col("id").alias(id_column)).distinct()
    return docs.join(kept, docs[id_column].eqNullSafe(kept[id_column]), "left_semi")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its group of near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
