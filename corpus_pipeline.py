"""From raw documents to packed training windows: quality, repeated lines, near-duplicates, benchmark text, packing.

Each stage reads all that the one before it kept, from files in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.contamination import remove_benchmark_text
from adtrail.llm.lines import drop_shared_lines
from adtrail.llm.near import drop_near_duplicates
from adtrail.llm.packing import pack_documents
from adtrail.llm.quality import drop_low_quality, train_quality
from adtrail.llm.tables import read_table, written


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learnt from ``folder``'s labels, doesn't reject."""
    return drop_low_quality(docs, train_quality(docs, read_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that another one keeps for them."""
    text = F.col("kept_text")
    row = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return drop_shared_lines(docs).select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the text that ``folder``'s benchmark has too."""
    kept = remove_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training windows' pieces with their token ids."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
