"""Reversible line de-duplication: exact reference counts per line, and cuckoo filters of the shared lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.cuckoo import CuckooFilter
from adtrail.llm.tables import lower_ascii, written
from adtrail.llm.tokens import lean
from adtrail.session import work_path

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
#: Filters there are at least, and keys that each of them gets at first.
SHARDS, SHARD_KEYS = 64, 1 << 18
#: Filters beyond this size stay off the tasks; every line then goes to the exact table.
FILTER_BYTES = 128 * 1024 * 1024
BLANKS = " \t\n\v\f\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def line_keys(text: Column, min_characters: int) -> Column:
    """Per line, two independent 64-bit hashes of its key, or null for a key that is too short.

    The key is the line with ASCII white space stripped at both ends and A-Z lower-cased.
    """
    bare = F.transform(text_lines(lower_ascii(text)), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(
        bare,
        lambda key: F.when(
            F.length(key) >= min_characters,
            F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("line"), key).alias("b")),
        ),
    )


class LineIndex:
    """Which documents hold which line, kept up to date as documents come and go.

    ``insert`` and ``delete`` append to an exact table of references (key, document, +1 or -1) in the cluster's shared
    folder, and put the keys that become shared by ``min_documents`` documents into cuckoo filters, or take those out
    that no longer are. Deleting a document thus leaves the state that never inserting it would have left. A document
    is told by its id: insert each once.
    """

    def __init__(self, spark: SparkSession, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> None:
        self.spark, self.min_characters, self.min_documents = spark, min_characters, min_documents
        self.folder = work_path(spark, "line-references")
        self.filters: DataFrame | None = None
        self.shards = 0
        self._shared: DataFrame | None = None

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> None:
        self._apply(docs, id_column, text_column, 1)

    def delete(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> None:
        self._apply(docs, id_column, text_column, -1)

    def _apply(self, docs: DataFrame, id_column: str, text_column: str, change: int) -> None:
        keys = F.array_distinct(F.array_compact(line_keys(F.col(text_column), self.min_characters)))
        refs = docs.select(F.col(id_column).alias("id"), F.explode(keys).alias("key"))
        refs.select("key.a", "key.b", "id", F.lit(change).alias("change")).write.mode("append").parquet(self.folder)
        before, self._shared = self._shared, written(self._count(), "shared-lines")
        self.filters = self._refreshed(before, self._shared)

    def _count(self) -> DataFrame:
        """Keys that enough documents hold, with the largest id among them; both steps reduce before they shuffle."""
        held = self.spark.read.parquet(self.folder).groupBy("a", "b", "id").agg(F.sum("change").alias("n")).where("n > 0")
        counts = held.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last"))
        return counts.where(F.col("documents") >= self.min_documents)

    def _refreshed(self, before: DataFrame | None, now: DataFrame) -> DataFrame:
        """The filters, one row per shard, after inserting keys that have become shared and deleting those that ceased."""
        keys = now.select("a", "b", F.lit(1).alias("change"))
        if before is not None:
            gone = before.join(now, ["a", "b"], "left_anti").select("a", "b", F.lit(-1).alias("change"))
            keys = now.join(before, ["a", "b"], "left_anti").select("a", "b", F.lit(1).alias("change")).unionByName(gone)
        self.shards = self.shards or max(SHARDS, now.count() // SHARD_KEYS)
        keys = keys.select(F.pmod("b", F.lit(self.shards)).cast("int").alias("shard"), "a", "change")
        old = self.filters
        if old is None:
            old = self.spark.createDataFrame([], "shard int, tables array<binary>")

        def update(key: tuple, changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
            cuckoo = CuckooFilter(list(state["tables"].iloc[0]) if len(state) else None)
            hashes, change = changes["a"].to_numpy(np.int64).view(np.uint64), changes["change"].to_numpy()
            cuckoo.delete(hashes[change < 0])
            cuckoo.insert(hashes[change > 0])
            return pd.DataFrame({"shard": [key[0]], "tables": [cuckoo.dump()]})

        pairs = keys.groupBy("shard").cogroup(old.groupBy("shard"))
        return written(pairs.applyInPandas(update, "shard int, tables array<binary>"), "line-filters")

    def shared_lines(self, docs: DataFrame) -> DataFrame:
        """Lines of ``docs`` (id, h, keys) whose key other documents share: ``id, h, line, last``, line from 0."""
        lines = docs.select("id", "h", F.posexplode("keys").alias("line", "key")).where("key is not null")
        lines = lines.select("id", "h", "line", "key.a", "key.b")
        size = self.filters.select(F.sum(F.aggregate("tables", F.lit(0), lambda n, t: n + F.length(t)))).first()[0] or 0
        if size <= FILTER_BYTES:
            tables, shards = {row["shard"]: row["tables"] for row in self.filters.collect()}, self.shards

            @lean
            def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                cuckoos = {shard: CuckooFilter(t) for shard, t in tables.items()}
                for batch in batches:
                    a, shard = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b"))
                    a, shard = a.view(np.uint64), shard % shards
                    order = np.argsort(shard, kind="stable")
                    ends = np.searchsorted(shard[order], np.arange(shards + 1))
                    hit = np.zeros(len(a), bool)
                    for s, cuckoo in cuckoos.items():
                        rows = order[ends[s] : ends[s + 1]]
                        hit[rows] = cuckoo.contains(a[rows])
                    yield batch.filter(pa.array(hit))

            lines = lines.mapInArrow(probe, lines.schema)
        return lines.join(self._shared, ["a", "b"]).select("id", "h", "line", "last")


def drop_shared_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    index: LineIndex | None = None,
) -> DataFrame:
    """``docs`` as a struct ``row``, with ``kept_text, n_lines, n_dropped``.

    A line whose key has ``min_characters`` and stands in ``min_documents`` documents stays only in the document with
    the largest id that holds it, there as often as it stands. Rows with equal ids are one document, and a null id is
    smaller than any other. A null text is one empty line. ``index`` may hold documents inserted before; without it
    the lines of ``docs`` alone count.
    """
    if index is None:
        index = LineIndex(docs.sparkSession, min_characters, min_documents)
        index.insert(docs, id_column, text_column)
    text = F.col(text_column)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text).alias("h"), text.alias("text"))
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("h"), line_keys(text, index.min_characters).alias("keys"))
    dropped = (
        index.shared_lines(keyed)
        .where(~F.col("id").eqNullSafe(F.col("last")))
        .groupBy(F.col("id").alias("in_id"), F.col("h").alias("in_h"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    lines = text_lines(F.col("text"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    # the array of one struct binds the split lines, which are then looked up, not split anew, for each number
    kept = F.transform(
        F.array(F.struct(lines.alias("lines"), numbers.alias("numbers"))),
        lambda s: F.array_join(F.transform(s["numbers"], lambda i: F.get(s["lines"], i)), "\n"),
    )[0]
    return rows.join(dropped, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("h") == F.col("in_h")), "left").select(
        "row",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: its lines, how many of them other documents keep, and a hash of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_shared_lines(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
