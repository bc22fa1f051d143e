"""Text quality: a naive Bayes support vector machine over indicators of word and word-shape n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.tables import read_table, written
from adtrail.llm.tokens import lean, text_slices
from adtrail.session import sized_broadcast

BUCKETS = 1 << 18
#: Labelled documents that the model is fitted on, the first by a hash of their id.
SAMPLE_ROWS = 8_000
#: Least score of a document that is kept.
KEEP_FROM = 0.3
#: Text whose n-grams are found at a time.
FOUND_BYTES = 250_000
#: Bytes of a word; what white space doesn't divide, as in Chinese or Thai, is read in pieces of so many.
WORD_BYTES = 64
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SHAPE = np.array(
    [ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256)], np.uint8
)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SAME = np.uint64(1)
_FNV_START = 0xCBF29CE484222325
_FNV_PRIME = 0x100000001B3


def _hash(data: bytes) -> int:
    """A 64-bit FNV-1a hash, the same in every process."""
    value = _FNV_START
    for byte in data:
        value = (value ^ byte) * _FNV_PRIME & 0xFFFFFFFFFFFFFFFF
    return value


def _hash_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in lower case and of its shape, as :func:`_hash` gives them, one byte of all words at a time."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    letters, shapes = _LOWER[data], _SHAPE[data]
    starts = np.cumsum(sizes) - sizes
    new = np.ones(len(data), bool)
    new[1:] = shapes[1:] != shapes[:-1]
    new[starts] = True
    # the longest words come first, so that those with a byte at a place are the first ones
    order = np.argsort((WORD_BYTES - sizes).astype(np.uint8), kind="stable")
    starts, longer = starts[order], len(words) - np.cumsum(np.bincount(sizes))
    word, shape = np.full((2, len(words)), _FNV_START, np.uint64)
    for place, count in enumerate(longer[:-1]):
        at = starts[:count] + place
        word[:count] = (word[:count] ^ letters[at]) * np.uint64(_FNV_PRIME)
        shape[:count] = np.where(new[at], (shape[:count] ^ shapes[at]) * np.uint64(_FNV_PRIME), shape[:count])
    back = np.argsort(order)
    return word[back], shape[back] | np.uint64(2)


class Featurizer:
    """Buckets of the n-grams that a text has: lower-cased words, and one to three neighbouring word shapes.

    A shape keeps a word's punctuation and the order of its capitals, small letters and digits ("Aa.", "A!!", "0"),
    with runs shortened; a word that repeats the one before it has a shape of its own.
    """

    def __call__(self, text: bytes | None) -> np.ndarray:
        return next(self.each([text]))

    def each(self, texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
        """The buckets of every text, in ascending order; many texts are worked out at a time."""
        held, size = [], 0
        for text in texts:
            held.append(text or b"")
            size += len(held[-1])
            if size >= FOUND_BYTES:
                yield from self._found(held)
                held, size = [], 0
        if held:
            yield from self._found(held)

    def _found(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [text.split() for text in texts]
        if any(len(max(words, key=len, default=b"")) > WORD_BYTES for words in split):
            split = [[w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)] for words in split]
        text = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        if not len(text):
            return [np.zeros(0, np.int64) for _ in texts]
        word, one = _hash_words(list(chain.from_iterable(split)))
        del split  # the words of a long text take much memory
        one[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])] = _SAME
        two = (one[:-1] * _ODD) ^ one[1:]
        three = (two[:-1] * _ODD) ^ one[2:]

        def buckets(grams: np.ndarray, last: np.ndarray) -> np.ndarray:
            """Of n-grams that start at each word and end at each of ``last``, none of which reaches into the next text."""
            first = text[: len(last)]
            return (first * BUCKETS + ((grams >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int64))[first == last]

        found = np.concatenate([buckets(word, text), buckets(one * _ODD, text), buckets(two * _ODD, text[1:]), buckets(three * _ODD, text[2:])])
        found.sort()
        found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        return np.split(found % BUCKETS, np.searchsorted(found, np.arange(1, len(texts)) * BUCKETS))


@dataclass
class QualityModel:
    """Class log-count ratios, the weights of the scaled indicators, and the sigmoid that turns a margin into a score."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        ratios = self.ratios[grams]
        return float(ratios @ self.weights[grams] / (np.sqrt(ratios @ ratios) or 1.0)) + self.bias

    def score(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, BUCKETS), smoothing)
    for grams, label in zip(rows, labels, strict=True):
        counts[int(label), grams] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear machine with hinge loss; ``cost`` bounds each row's multiplier."""
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    norms = np.array([v @ v for v in values]) + 1
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            grams, x, y = rows[i], values[i], signs[i]
            gradient = y * (weights[grams] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[grams] += step * x
                bias += step
                alpha[i] = new
    return weights, bias


def sigmoid_fit(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-back margins, by Newton's method with a small ridge."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (p - labels) + 0.1 * (theta - [1.0, 0.0])
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return float(theta[0]), float(theta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 10, cost: float = 1.0) -> QualityModel:
    """A fifth of the rows is held back for the sigmoid; both classes weigh the same. Without both classes, a constant score."""
    share = float(labels.mean()) if len(labels) else 0.5
    if len(set(labels)) < 2:
        odds = np.clip(share, 0.01, 0.99)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 1.0, float(np.log(odds / (1 - odds))))
    fitted = np.arange(len(rows)) % 5 != 0
    if len(set(labels[fitted])) < 2 or len(rows) < 50:
        fitted[:] = True
    own, known = [r for r, f in zip(rows, fitted, strict=True) if f], labels[fitted]
    ratios = log_count_ratios(own, known)
    values = [ratios[r] / (np.sqrt(ratios[r] @ ratios[r]) or 1.0) for r in own]
    costs = cost * np.where(known == 1, 0.5 / known.mean(), 0.5 / (1 - known.mean()))
    weights, bias = dual_coordinate_descent(own, values, np.where(known == 1, 1.0, -1.0), costs, rounds)
    model = QualityModel(ratios, weights, bias, 1.0, 0.0)
    held = ~fitted if not fitted.all() else fitted
    margins = np.array([model.margin(r) for r, h in zip(rows, held, strict=True) if h])
    model.slope, model.offset = sigmoid_fit(margins, labels[held])
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality", text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, the first by a hash of their id, so that reruns agree.

    Labels are 0 or 1; rows without a label or an id are left out. Tasks turn the sampled texts into n-gram buckets,
    which the session fits in seconds.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    chosen = chosen.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = sized_broadcast(written(chosen.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows), "quality-sample"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).join(chosen, "id")

    @lean
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Featurizer()
        for batch in batches:
            found = [g.astype("<i4").tobytes() for g in grams.each(batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column("label"), pa.array(found, pa.binary())], ["label", "grams"])

    sample = rows.mapInArrow(featurize, "label int, grams binary").collect()
    sample.sort(key=lambda r: (_hash(bytes(r["grams"])[:256]), r["label"]))
    return fit([np.frombuffer(r["grams"], "<i4") for r in sample], np.array([r["label"] for r in sample], float))


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` for every row; null and empty texts get the score of a text without any n-gram."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    @lean
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Featurizer()
        for ids, texts in text_slices(batches):
            yield pa.record_batch([ids, pa.array([model.score(g) for g in grams.each(texts)], pa.float64())], ["id", "score"])

    return rows.mapInArrow(score, T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())]))


def drop_low_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without those that score below ``keep_from``."""

    @lean
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Featurizer()
        for batch in batches:
            texts = batch.column(text_column).cast(pa.binary())
            stay = [model.score(g) >= keep_from for g in grams.each(text.as_py() for text in texts)]
            yield batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_column: str) -> Column:
    """A fixed fifth of all ids, never learnt from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model of ``labels.quality``, learnt outside the held-out fifth."""
    return train(docs, labels.where(~held_out("doc_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its quality score."""
    docs = read_table(spark, folder, "documents")
    scores = quality_scores(docs, train_quality(docs, read_table(spark, folder, "labels")))
    return scores.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
