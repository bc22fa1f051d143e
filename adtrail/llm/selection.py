"""Data selection by cross-entropy difference between a target and a background language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.tables import read_table, written
from adtrail.llm.tokens import ENCODED_BYTES, TextEncoder, lean, narrow, read_vocabulary, text_slices
from adtrail.session import sized_broadcast

#: Ids of the shared vocabulary, and the mark that stands before a text's first token and after its last.
VOCABULARY = 49_408
EDGE = VOCABULARY
#: Pseudo-counts with which a word's own frequency enters its probability after another.
SMOOTHING = 20.0
_BITS = 17
_COUNTED_TOKENS = 2_000_000
#: Pairs of neighbouring tokens whose loss difference is sent to every task; of a larger model, the most frequent ones are.
SENT_PAIRS = 2_000_000


def bigrams(tokens: bytes) -> np.ndarray:
    """Each pair of neighbouring tokens as one number; a text without tokens has the pair of both edges."""
    ids = np.frombuffer(tokens, "<u2").astype(np.int64)
    ids = np.concatenate([[EDGE], ids, [EDGE]])
    return (ids[:-1] << _BITS) + ids[1:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch([pa.array(pairs >> 1), pa.array(np.where(pairs & 1, counts, 0)), pa.array(counts)], ["pair", "target", "background"])

    parts, held = [], 0
    for batch in batches:
        for target, tokens in zip(batch.column("target").to_pylist(), batch.column("tokens"), strict=True):
            parts.append(bigrams(tokens.as_py()) * 2 + bool(target))
            held += len(parts[-1])
            if held >= _COUNTED_TOKENS:
                yield summed(parts)
                parts, held = [], 0
    if parts:
        yield summed(parts)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found = [np.unique(bigrams(t.as_py()), return_counts=True) for t in part.column("tokens")]
            rows = np.repeat(np.arange(len(part)), [len(pairs) for pairs, _ in found])
            pairs, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch([part.column("id").take(pa.array(rows)), pa.array(pairs), pa.array(counts)], ["id", "pair", "n"])


def loss_differences(counts: DataFrame) -> DataFrame:
    """``pair, background, difference``: how many more nats a token costs the target model than the background model, given the one before.

    Both models are bigram models with the same vocabulary and smoothing: the counts after a token, filled up with
    SMOOTHING pseudo-counts that follow the tokens' own frequencies, every id of the vocabulary having at least one.
    """
    pairs = counts.select("*", F.shiftright("pair", _BITS).alias("before"), F.col("pair").bitwiseAND((1 << _BITS) - 1).alias("token"))
    sums = lambda key, name: pairs.groupBy(key).agg(*(F.sum(c).alias(f"{c}_{name}") for c in ("target", "background")))
    after, own = sums("before", "after"), sums("token", "own")
    total = counts.agg(F.sum("target").alias("target"), F.sum("background").alias("background")).first()

    def loss(model: str) -> Column:
        frequency = (F.col(f"{model}_own") + 1) / ((total[model] or 0) + VOCABULARY + 1)
        return -F.log((F.col(model) + SMOOTHING * frequency) / (F.col(f"{model}_after") + SMOOTHING))

    joined = pairs.join(after, "before").join(own, "token")
    return joined.select("pair", "background", (loss("target") - loss("background")).alias("difference"))


def differences_of(found: DataFrame, model: DataFrame, sent: int) -> DataFrame:
    """``found`` (id, pair, n) with each pair's ``difference`` from ``model``, which has every pair once with its ``background`` count.

    No more than ``sent`` pairs are broadcast. A model with more is divided: fewer than ``sent`` pairs can each make up more
    than one in ``sent`` of all occurrences. These meet the model where they are; only rare pairs are shuffled.
    """
    size = model.agg(F.count(F.lit(1)).alias("pairs"), F.sum("background").alias("occurrences")).first()
    if size["pairs"] <= sent:
        return found.join(F.broadcast(model.select("pair", "difference")), "pair")
    often = F.col("background") * sent > F.lit(size["occurrences"])
    frequent, rare = (model.where(x).select("pair", "difference") for x in (often, ~often))
    rest = found.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair")
    return found.join(F.broadcast(frequent), "pair").unionByName(rest)


def cross_entropy_differences(
    docs: DataFrame, is_target: Column, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None, sent: int = SENT_PAIRS
) -> DataFrame:
    """``id, n_tokens, score``: mean loss per token under a model of the target rows less that under one of all rows.

    The lower the score, the more a text resembles the target (rows for which ``is_target`` holds). Null and empty
    texts are scored by their end alone; rows that share an id are scored together; without target rows every score
    tells how unusual a text is. Tokens are counted over the whole corpus. At most ``sent`` entries of the model go to
    every task; occurrences of the others are shuffled.
    """
    words = read_vocabulary(vocabulary)

    @lean
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = TextEncoder(words).encode
        for rows, texts in text_slices(batches, ENCODED_BYTES):
            tokens = [narrow(t, VOCABULARY).tobytes() for t in encoded(texts)]
            yield pa.record_batch([*rows.flatten(), pa.array(tokens, pa.binary())], ["id", "target", "tokens"])

    key = F.struct(F.col(id_column).alias("id"), F.coalesce(is_target, F.lit(False)).alias("target"))
    rows = docs.select(key.alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType["id"]
    schema = T.StructType([kind, T.StructField("target", T.BooleanType()), T.StructField("tokens", T.BinaryType())])
    tokens = written(rows.mapInArrow(encode, schema), "corpus-tokens")
    counts = tokens.mapInArrow(_count, "pair long, target long, background long")
    counts = written(counts.groupBy("pair").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "pair-counts")
    model = written(loss_differences(counts), "loss-differences")

    found = tokens.select("id", "tokens").mapInArrow(_occurrences, T.StructType([kind, T.StructField("pair", T.LongType()), T.StructField("n", T.LongType())]))
    return (
        differences_of(found, model, sent)
        .groupBy("id")
        .agg((F.sum("n") - 1).alias("n_tokens"), (F.sum(F.col("n") * F.col("difference")) / F.sum("n")).alias("score"))
    )


def selection_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` scored for its likeness to those labelled good and not toxic."""
    labels = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("labelled")).distinct()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.join(sized_broadcast(labels), F.col("doc_id") == F.col("labelled"), "left")
    return cross_entropy_differences(docs, F.col("labelled").isNotNull()).withColumnRenamed("id", "doc_id")
