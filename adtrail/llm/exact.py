"""Exact de-duplication: a 128-bit content hash finds the groups, their bytes confirm them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.tables import lower_ascii, written
from adtrail.session import sized_broadcast


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's group of equal texts and the row of it that stays.

    Texts are equal when they are the same after lower-casing A-Z; null counts as the empty text. The row with the
    largest id stays; rows that share that id all stay, and ids that are null lose to any other. Returns ``id,
    keep_id, group_size, kept, text_sha256``, one row per input row, whatever other columns there are.

    Only ids and hashes of unrepeated texts are shuffled. Texts whose hash repeats are grouped by hash and bytes,
    which Spark reduces within each task first, so a text with millions of copies moves once per task.
    """
    text = lower_ascii(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    hashed = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    hashed = hashed.withColumn("content_hash", F.unhex(F.substring("text_sha256", 1, 32)))

    keys = written(hashed.drop("text"), "content-hashes")
    repeated = keys.groupBy("content_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content_hash")
    groups = (
        hashed.join(sized_broadcast(written(repeated, "repeated-hashes")), "content_hash", "left_semi")
        .groupBy("content_hash", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return keys.join(written(groups, "copy-groups"), ["content_hash", "text_sha256"], "left").select(
        "id",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(spark, folder: str) -> DataFrame:
    """Every document of ``folder`` with the copy of its text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return copy_groups(docs).withColumnRenamed("id", "doc_id")
