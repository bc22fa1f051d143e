"""Phrase mining: word sequences that occur together far more often than their parts would by chance."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.passages import HashFilter
from adtrail.llm.tables import read_table, written
from adtrail.llm.tokens import lean, text_slices
from adtrail.llm.words import span_hashes
from adtrail.session import sized_broadcast

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
#: A phrase gives way to a longer one that has at least this share of its occurrences, in percent.
CONTAINED_PERCENT = 100
UNKNOWN = "und"
_KIND = np.zeros(256, np.uint8)  # 0: inside a word, 1: blank, 2: end of a piece
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class TextPhrases:
    """The words of a slice of texts, and a hash of each run of words within one piece of text."""

    def __init__(self, texts: list[bytes | None], groups: list[bytes]) -> None:
        self.data = b"\n".join([t or b"" for t in texts]).lower() + b"\n"
        codes = np.frombuffer(self.data, np.uint8)
        kind = _KIND[codes]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        self.words = span_hashes(_BYTE[codes], self.starts, self.ends)
        text = np.searchsorted(np.cumsum([len(t or b"") + 1 for t in texts]), self.starts, side="right")
        names = {g: n for n, g in enumerate(set(groups))}
        salts = np.array([int.from_bytes(hashlib.blake2b(g, digest_size=8).digest()) for g in names], np.uint64)
        self.names, self.group = list(names), np.array([names[g] for g in groups], np.int64)[text]
        self.salts = salts[self.group]
        self._hashes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``size`` words start, and their hashes, which differ between groups."""
        if size not in self._hashes:
            at = np.arange(len(self.words) - size + 1) if len(self.words) >= size else np.zeros(0, np.int64)
            at = at[self.piece[at] == self.piece[at + size - 1]]
            self._hashes[size] = at, span_hashes(self.words, at, at + size) ^ self.salts[at]
        return self._hashes[size]

    def known(self, at: np.ndarray, size: int, part: int, frequent: HashFilter | None) -> np.ndarray:
        """Which runs of ``size`` words consist of frequent runs of ``part`` words only."""
        if frequent is None:
            return np.ones(len(at), bool)
        starts, hashes = self.hashes(part)
        found = np.zeros(len(self.words) + 1, bool)
        found[starts] = frequent.has(hashes)
        return np.logical_and.reduce([found[at + i] for i in range(size - part + 1)])

    def phrases(self, at: np.ndarray, size: int) -> list[bytes]:
        """The ``size`` words from each place on, one blank between them."""
        found = [self.data[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at + size - 1].tolist(), strict=True)]
        return [b" ".join(p.split()) if b"\t" in p or b"  " in p else p for p in found]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[TextPhrases]:
    for groups, texts in text_slices(batches):
        yield TextPhrases(texts, groups.to_pylist())


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Runs of up to ``longest`` words with ``min_count`` occurrences, ``grp, words, n``, and each group's words, ``grp, total``.

    ``texts`` has ``id`` (the group, as bytes) and ``text``. A run can only be frequent if all shorter runs in it are, so
    hashes of single words, then of pairs and triples, sift the corpus before phrases are counted by their text. Every
    count is one of the whole corpus; tasks add up their own before anything is shuffled.
    """
    frequent: HashFilter | None = None
    sieves = min(3, longest - 1)

    def counter(size: int, shorter: HashFilter | None):
        @lean
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found in _slices(batches):
                at, hashes = found.hashes(size)
                hashes, n = np.unique(hashes[found.known(at, size, size - 1, shorter)], return_counts=True)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

        return count

    for size in range(1, sieves + 1):
        counts = texts.mapInArrow(counter(size, frequent), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        found = written(counts.where(F.col("n") >= min_count).select("hash"), "frequent-hashes")
        # the filter of pairs knows the words too, and that of triples both: runs of every size are looked up in the last one
        hashes = found if frequent is None else hashes.unionByName(found)
        frequent = HashFilter(hashes)

    @lean
    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _slices(batches):
            # a group's words, all together, are counted as the empty phrase
            groups, phrases = [np.arange(len(found.names))], [b""] * len(found.names)
            counts = [np.bincount(found.group, minlength=len(found.names))]
            for size in range(1, longest + 1):
                at, hashes = found.hashes(size)
                keep = found.known(at, size, min(size, sieves), frequent)
                _, first, n = np.unique(hashes[keep], return_index=True, return_counts=True)
                at = at[keep][first]
                groups.append(found.group[at])
                phrases += found.phrases(at, size)
                counts.append(n)
            names = pa.array(found.names, pa.binary()).take(pa.array(np.concatenate(groups)))
            yield pa.record_batch([names, pa.array(phrases, pa.binary()), pa.array(np.concatenate(counts))], ["grp", "phrase", "n"])

    counts = texts.mapInArrow(count_texts, "grp binary, phrase binary, n long").groupBy("grp", "phrase").agg(F.sum("n").alias("n"))
    counts = written(counts.where((F.col("n") >= min_count) | (F.length("phrase") == 0)), "phrase-counts")
    words = F.split(F.col("phrase").cast("string"), " ").alias("words")
    return counts.where(F.length("phrase") > 0).select("grp", words, "n"), counts.where(F.length("phrase") == 0).select("grp", F.col("n").alias("total"))


def _read_in_order(longest: int):
    """Reads counts in order of their keys, a key's own beginnings before it, and tells each row about its neighbours.

    The last row of each shorter length is the beginning of that length, so one pass over the stream gives the counts of
    all beginnings, and to each beginning the largest count of a key that is one word longer.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            sizes = batch.column("size").to_numpy()
            n, places = batch.column("n").to_numpy(), np.arange(len(batch))
            last = np.stack([np.maximum.accumulate(np.where(sizes == k, places, -1)) for k in range(1, longest + 1)], axis=1)
            own = np.arange(1, longest + 1) < sizes[:, None]
            offsets = np.concatenate([[0], np.cumsum(own.sum(axis=1))]).astype(np.int32)
            parts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(n[last[own]]))
            longer = np.zeros(len(batch), np.int64)
            inner = np.flatnonzero(sizes > 1)
            np.maximum.at(longer, last[inner, sizes[inner] - 2], n[inner])
            yield pa.record_batch([batch.column("grp"), batch.column("words"), batch.column("n"), parts, pa.array(longer)], ["grp", "words", "n", "parts", "longer"])
            # what the next rows may begin with: the last row and its beginnings
            held = batch.take(pa.array(last[-1][: sizes[-1]]))

    return read


def _in_order(counts: DataFrame, key: Column, longest: int) -> DataFrame:
    """``grp, words, n, parts, longer``, from one pass over the counts in order of ``key``: the words from one end or the other.

    The order is spread over tasks by ranges, so a frequent first word takes several of them. A range gets the
    beginnings of its first key along. Rows may come more than once, each with a part of what ``longer`` saw.
    """
    keyed = counts.select("grp", "words", "n", key.alias("key"), F.size("words").alias("size"))
    ranges = written(keyed.repartitionByRange("grp", "key").withColumn("part", F.spark_partition_id()), "ordered-counts")
    heads = ranges.groupBy("part").agg(F.min(F.struct("grp", "key")).alias("head")).where(F.size("head.key") > 1)
    heads = heads.select("part", "head.grp", F.explode(F.sequence(F.lit(1), F.size("head.key") - 1)).alias("size"), "head.key")
    heads = heads.select("part", "grp", F.slice("key", F.lit(1), F.col("size")).alias("key"))
    carried = ranges.drop("part").join(heads, ["grp", "key"]).select(ranges.columns)
    both = ranges.unionByName(carried).repartition("part").sortWithinPartitions("part", "grp", "key")
    both = both.select("grp", "words", "n", "size")
    return both.mapInArrow(_read_in_order(longest), "grp binary, words array<string>, n long, parts array<long>, longer long")


def collocations(
    docs: DataFrame,
    group_column: str = "lang",
    text_column: str = "text",
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    contained_percent: int = CONTAINED_PERCENT,
) -> DataFrame:
    """Each group's ``top`` phrases of 2 to ``longest`` words: ``group, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs. A
    phrase has ``a`` occurrences, ``min_count`` at least. A cut gives its parts' occurrences ``l`` and ``r``; the score is
    1000 a n / (l r), rounded down, ``n`` being all the group's words, for the cut where it is lowest, the first of
    several. A phrase inside a longer one with ``contained_percent`` of its occurrences is left out. Ties in score go to
    more occurrences, then by the phrase's bytes. A null group is ``und``; null and empty texts have no words. Repeated
    rows count as often as they come.

    The counts are read twice in order, once from the phrases' first words and once from their last: a phrase's left
    parts stand before it in the one stream, its right parts in the other, and so do the longer phrases after it.
    """
    group = F.coalesce(F.col(group_column).cast("string"), F.lit(UNKNOWN)).cast("binary")
    texts = docs.select(group.alias("id"), F.col(text_column).cast("binary").alias("text"))
    counts, totals = frequent_phrases(texts, longest, min_count)
    sides = [
        _in_order(counts, key, longest).select("grp", "words", "n", "longer", *columns)
        for key, columns in (
            (F.col("words"), (F.col("parts").alias("left"), F.lit(None).cast("array<long>").alias("right"))),
            (F.reverse("words"), (F.lit(None).cast("array<long>").alias("left"), F.col("parts").alias("right"))),
        )
    ]
    both = sides[0].unionByName(sides[1]).where(F.size("words") > 1).groupBy("grp", "words")
    # parts of a row that came along to another range are complete there too
    found = both.agg(F.max("n").alias("a"), F.max("longer").alias("longer"), F.max("left").alias("left"), F.max("right").alias("right"))
    found = found.where(100 * F.col("longer") < contained_percent * F.col("a")).join(sized_broadcast(totals), "grp")
    exact = lambda c: c.cast("decimal(19,0)")

    def cut(left: Column, i: Column) -> Column:
        right = F.element_at("right", -(i + 1))
        return F.struct(left.alias("l"), right.alias("r"), i.alias("cut"))

    cuts = found.select("grp", "words", "a", F.col("total").alias("n"), F.explode(F.transform("left", cut)).alias("c")).select("grp", "words", "a", "n", "c.*")
    cuts = cuts.withColumn("above", exact(F.col("a")) * exact(F.col("n")) * F.lit(1000).cast("decimal(4,0)")).withColumn("below", exact(F.col("l")) * exact(F.col("r")))
    cuts = cuts.withColumn("score", F.expr("above div below"))
    best = cuts.groupBy("grp", "words", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    phrase = F.array_join("words", " ")
    ranked = best.select(F.col("grp").cast("string").alias("group"), phrase.alias("phrase"), "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents of ``folder``."""
    return collocations(read_table(spark, folder, "documents")).withColumnRenamed("group", "lang")
