"""Flat token files: documents end to end with an end mark after each, and no index of where they start."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm import files
from adtrail.llm.tables import read_table, written
from adtrail.llm.tokens import ENCODED_BYTES, TextEncoder, lean, narrow, read_vocabulary, text_slices
from adtrail.session import work_path

#: The first id that the 49,408-word vocabulary doesn't use, so that no text can hold it.
SEPARATOR = 49_408
WIDTH = 2
BLOCK_BYTES = 8 * 1024 * 1024


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Write all texts as unsigned 16-bit ids, one file per task, and return which document went where.

    The result (``id, file, document``, counted from 0 in each file) lists the files of successful tasks only, so what
    a lost executor has left behind is never read as data. Null and empty texts are documents without tokens.
    """
    words = read_vocabulary(vocabulary)

    @lean
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, at, encode = f"{uuid.uuid4().hex}.tokens", 0, TextEncoder(words).encode
        with files.create(f"{folder}/{name}") as file:
            for ids, texts in text_slices(batches, ENCODED_BYTES):
                for tokens in encode(texts):
                    file.write(narrow(tokens, SEPARATOR).tobytes() + SEPARATOR.to_bytes(WIDTH, "little"))
                numbers = np.arange(at, at + len(ids))
                at += len(ids)
                yield pa.record_batch([ids, pa.array([name] * len(ids)), pa.array(numbers, pa.int64())], ["id", "file", "document"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("file", T.StringType()), T.StructField("document", T.LongType())])
    return written(rows.mapInArrow(write, schema), "token-file-documents")


def document_lengths(spark: SparkSession, folder: str, separator: int = SEPARATOR, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Token counts, without end marks, of the documents in ``folder``'s files: ``file, document, n_tokens``.

    Files are cut into blocks that tasks search on their own. A document that crosses blocks gets its length from a
    prefix scan over the blocks' summaries: how many documents ended before a block, and where the last one did. Tokens
    after a file's last end mark are a document too. ``width`` is the bytes of an id; ``block_bytes`` a multiple of it.
    """
    system, path = files.at(folder)
    found = [(f.base_name, f.size) for f in system.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.is_file]
    blocks = spark.createDataFrame(found, "file string, size long").where("size > 0")
    blocks = blocks.select("file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))).alias("start"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, end = row["start"], min(row["start"] + block_bytes, row["size"])
                ids = np.frombuffer(files.read_range(f"{folder}/{row['file']}", start, end - start), f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                last_end = int(ends[-1]) + 1 if len(ends) else 0
                lengths = np.diff(ends, prepend=-1) - 1
                if end == row["size"] and last_end < len(ids):
                    lengths = np.append(lengths, len(ids) - last_end)
                yield pa.RecordBatch.from_pylist(
                    [{"file": row["file"], "start": start // width, "ended": start // width + last_end if len(ends) else None, "lengths": lengths.tolist()}],
                    pa.schema([("file", pa.string()), ("start", pa.int64()), ("ended", pa.int64()), ("lengths", pa.list_(pa.int64()))]),
                )

    tasks = max(spark.sparkContext.defaultParallelism, sum(-(-size // block_bytes) for _, size in found) // 4)
    summaries = blocks.repartition(tasks).mapInArrow(search, "file string, start long, ended long, lengths array<long>")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = written(summaries, "token-blocks").select(
        "file",
        "lengths",
        F.coalesce(F.sum(F.size("lengths")).over(before), F.lit(0)).alias("documents"),
        (F.col("start") - F.coalesce(F.max("ended").over(before), F.lit(0))).alias("carried"),
    )
    return placed.select("file", "documents", "carried", F.posexplode("lengths").alias("at", "length")).select(
        "file",
        (F.col("documents") + F.col("at")).alias("document"),
        (F.col("length") + F.when(F.col("at") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its token count, found by scanning the flat files that hold the corpus."""
    target = work_path(spark, "token-files")
    documents = write_token_files(read_table(spark, folder, "documents"), target)
    counts = document_lengths(spark, target)
    return documents.join(counts, ["file", "document"]).select(F.col("id").alias("doc_id"), "n_tokens", "file", "document")
