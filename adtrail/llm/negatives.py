"""Hard negatives for contrastive training: other-label neighbours that are nearly as close to an anchor as its positives."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm import files
from adtrail.llm.tables import written

POSITIVES = NEGATIVES = 5
#: Least score of a negative, in percent of its positive's.
LEAST_PERCENT = 80
#: A vector's components are rounded down to so many steps per unit, so that scores are exact integers.
STEPS = 256
#: Rows that are scored at a time, and anchors that meet them at a time.
ROWS, ANCHORS = 16_384, 512
#: Anchor, inverted score, 0 for a positive or 1 for a negative, id: keys in byte order are pairs in the order wanted.
_KEY = np.dtype([("anchor", ">u8"), ("below", ">u8"), ("kind", "u1"), ("id", ">u8")])
_SIGN = np.uint64(1 << 63)


def packed(anchor: int, scores: np.ndarray, kind: int, ids: np.ndarray) -> list[bytes]:
    keys = np.zeros(len(ids), _KEY)
    keys["anchor"] = np.uint64(anchor % (1 << 64)) ^ _SIGN
    keys["below"] = ~(scores.astype(np.int64).view(np.uint64) ^ _SIGN)
    keys["kind"], keys["id"] = kind, ids.astype(np.int64).view(np.uint64) ^ _SIGN
    return [k.tobytes() for k in keys]


def unpacked(key: bytes) -> tuple[int, int, int, int]:
    """Anchor, score, kind and id of a pair."""
    anchor, below, kind, other = struct.unpack(">QQBQ", key)
    return anchor - (1 << 63), (1 << 63) - 1 - below, kind, other - (1 << 63)


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str, steps: int) -> DataFrame:
    """``id, label, vector`` of the rows that take part, components as whole numbers of ``steps`` per unit."""
    vector, whole = F.col(vector_column), lambda x: F.floor(steps * x.cast("double")).cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull()).where(finite)
    return usable.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.transform(vector, whole).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A row per vector; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    places = np.arange(sizes.max(initial=0))
    matrix = np.zeros((len(sizes), len(places)))
    matrix[places < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Integer inner products; where doubles can't hold them exactly, in 64-bit integers."""
    size = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :size], anchors[:, :size]
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1] < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to ROWS rows at a time, by id; rows that agree in all three count once."""

    def block(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(parts).sort_by("id").combine_chunks()
        ids, labels = table["id"].to_numpy(), np.array(table["label"].to_pylist())
        vectors = _matrix(table["vector"].chunk(0))
        seen: dict[tuple, int] = {}
        if (ids[1:] == ids[:-1]).any():
            for i, key in enumerate(zip(ids.tolist(), labels.tolist(), map(np.ndarray.tobytes, vectors), strict=True)):
                seen.setdefault(key, i)
            keep = list(seen.values())
            ids, labels, vectors = ids[keep], labels[keep], vectors[keep]
        return ids, labels, vectors

    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            if size + len(part) > ROWS:
                yield block(held)
                held, size = [], 0
            held.append(part)
            size += len(part)
    if size:
        yield block(held)


def _first(scores: np.ndarray, fits: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores that fit, ties in the order of the places."""
    at = np.flatnonzero(fits)
    if len(at) > n:
        least = np.partition(scores[at], len(at) - n)[len(at) - n]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _with_anchors(rows: DataFrame, anchors: DataFrame, pick, schema: str) -> DataFrame:
    """What ``pick(anchor, scores, ids, labels)`` yields for each anchor and block of rows.

    Tasks hold a block of rows and read the anchors' files past it, so neither side has to fit anywhere as a whole and no
    pair is shuffled that a block can rule out on its own.
    """
    paths, names = anchors.inputFiles(), [f.split()[0] for f in schema.split(", ")]
    kinds = {"anchor": pa.int64(), "score": pa.int64(), "id": pa.int64(), "key": pa.binary()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors in _blocks(batches):
            for path in paths:
                system, at = files.at(path)
                with system.open_input_file(at) as file:
                    for part in pq.ParquetFile(file).iter_batches(ANCHORS):
                        scores = _scores(vectors, _matrix(part.column("vector")))
                        others = part.drop_columns(["vector"]).to_pylist()
                        found = [row for anchor, own in zip(others, scores, strict=True) for row in pick(anchor, own, ids, labels)]
                        if found:
                            yield pa.record_batch([pa.array(c, kinds[n]) for c, n in zip(zip(*found, strict=True), names, strict=True)], names)

    return rows.mapInArrow(meet, schema)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "id",
    vector_column: str = "vector",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    steps: int = STEPS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors' whole-number forms. An anchor's positives are its first ``positives``
    other rows of the same label, by descending score, then id. A positive's negatives are the first ``negatives`` rows
    of other labels that score from ``least_percent`` of its own score to just that score; ``rank`` counts them from 1.

    Rows without an id, a label or a vector of finite numbers take no part. A shorter vector counts as if zeros followed. Ids are whole
    numbers: rows equal in id, label and vector count once, and an id with several vectors is an anchor with one of them.

    Every task scores its rows against all anchors and passes on only those that could be among the first. These pairs
    are packed into keys that sort by anchor, descending score and id. Reading an anchor's keys in that order, a positive
    opens a window, the negatives after it fill it, and it closes when they are too low or enough: nothing else is held.
    """
    usable = whole_vectors(rows, id_column, vector_column, label_column, steps)
    chosen = whole_vectors(rows.where(is_anchor), id_column, vector_column, label_column, steps)
    anchors = written(chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*"), "anchors")

    def nearest(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        at = _first(scores, (labels == anchor["label"]) & (ids != anchor["id"]), positives)
        yield from zip([anchor["id"]] * len(at), scores[at].tolist(), ids[at].tolist(), strict=True)

    near = _with_anchors(usable, anchors, nearest, "anchor long, score long, id long").distinct()
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("score", F.col("id").alias("other"))).alias("positives"))
    anchors = written(anchors.join(near, "id"), "anchors-with-positives")

    def between(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        other, found = (labels != anchor["label"]) & (ids != anchor["id"]), set()
        for top in {p["score"] for p in anchor["positives"]}:
            least = -(-least_percent * top // 100)
            found.update(_first(scores, other & (scores <= top) & (scores >= least), negatives).tolist())
        at = np.array(sorted(found), np.int64)
        yield from zip([anchor["id"]] * len(at), packed(anchor["id"], scores[at], 1, ids[at]), strict=True)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for anchor, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pairs = np.array([(p["score"], p["other"]) for p in found], np.int64)
                ids += [anchor] * len(pairs)
                keys += packed(anchor, pairs[:, 0], 0, pairs[:, 1])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["anchor", "key"])

    pairs = _with_anchors(usable, anchors, between, "anchor long, key binary")
    pairs = pairs.unionByName(anchors.select("id", "positives").mapInArrow(own, "anchor long, key binary"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, last, open_ = None, None, []
        for batch in batches:
            out = []
            for key in batch.column("key").to_pylist():
                if key == last:
                    continue
                last = key
                anchor, score, negative, other = unpacked(key)
                if anchor != at:
                    at, open_ = anchor, []
                if not negative:
                    open_.append([other, score, 0])
                    continue
                open_ = [w for w in open_ if w[2] < negatives and 100 * score >= least_percent * w[1]]
                for window in open_:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], other, window[1], score))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True) if out else [[]] * 6, found_kind, strict=True)], schema=found_kind)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found_kind = pa.schema([(n, pa.int32() if n == "rank" else pa.int64()) for n in names])
    schema = T.StructType([T.StructField(n, T.IntegerType() if n == "rank" else T.LongType()) for n in names])
    return pairs.repartition("anchor").sortWithinPartitions("key").select("key").mapInArrow(windows, schema)
