"""Benchmark decontamination: a suffix automaton of the test items reads every training text once."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.automaton import SuffixAutomaton
from adtrail.llm.tables import read_table, written
from adtrail.llm.tokens import lean

WINDOW_WORDS = 13
#: A document is contaminated when a twentieth of its words is benchmark text.
COVERAGE = 20
#: Item text in one automaton; a larger benchmark takes several passes over the documents.
PART_BYTES = 2_000_000
#: Lower-case ASCII letters, digits and everything outside ASCII, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def normal_words(text: bytes | None) -> list[bytes]:
    return _WORD.findall((text or b"").lower())


class ItemMatcher:
    """Finds the windows of test items in the words of a text."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int) -> None:
        sequences = [(item, words) for item, text in items if (words := normal_words(text))]
        self.automaton = SuffixAutomaton(words for _, words in sequences)
        self.vocabulary = {w for _, words in sequences for w in words}
        self.shortest = min((min(len(words), window) for _, words in sequences), default=0)
        self.runs = re.compile(b"\x01{%d,}" % max(1, self.shortest))
        # by state: the lengths of the windows that end there, and the items they are from
        self.windows: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in sequences:
            n = min(len(words), window)
            for at, (state, length) in enumerate(self.automaton.statistics(words)):
                if at + 1 >= n:
                    while self.automaton.length[self.automaton.link[state]] >= n:
                        state = self.automaton.link[state]
                    self.windows[state][n] |= {item} - {None}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside windows, and the items that have windows there."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest:
            return spans, items
        for run in self.runs.finditer(bytes(map(self.vocabulary.__contains__, words))):
            start = run.start()
            for end, (state, length) in enumerate(self.automaton.statistics(words[start : run.end()]), start + 1):
                if length < self.shortest:
                    continue
                longest = 0
                while state > 0:
                    for n, owners in self.windows[state].items() if state in self.windows else ():
                        if n <= length:
                            longest = max(longest, n)
                            items |= owners
                    state = self.automaton.link[state]
                if longest:
                    spans.append((end - longest, end))
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(items: list[tuple], window: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @lean
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemMatcher(items, window)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            counts, spans, found = [], [], []
            texts = batch.column("text")
            for text, old, known in zip(texts, batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True):
                words = normal_words(text.as_py())
                new, owners = matcher.find(words)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in merged(new + [(s["start"], s["end"]) for s in old])] if new else old)
                found.append(sorted(owners.union(known)))
            kept = pa.nulls(len(texts), pa.binary()) if last else texts
            columns = [batch.column("row"), kept, pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "spans", "items"])

    return scan


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: list[str] | None = None,
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    coverage: int = COVERAGE,
) -> DataFrame:
    """What each text shares with the test items (``item_id, text``): ``row, n_words, n_hit, spans, items, contaminated``.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A window is ``window`` consecutive
    words of an item, or the whole of a shorter one; ``spans`` are the stretches of words (end excluded) inside any
    occurrence of a window, and ``items`` the ids of items that have one. A text is contaminated when such words make
    up at least one in ``coverage``. Null and empty texts have no words, items without words match nothing, items
    without an id match but are not listed. ``row`` holds ``columns`` of ``docs``, all by default.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    rows = docs.select(
        F.struct(*(columns or docs.columns)).alias("row"),
        F.col(text_column).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = rows.schema
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        rows = rows.mapInArrow(_scan([tuple(r) for r in own], window, part == parts - 1), schema)
        if part < parts - 1:
            rows = written(rows, "benchmark-overlap")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select("row", "n_words", hit.alias("n_hit"), "spans", "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * coverage >= F.col("n_words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; the others keep their text as it is."""
    return benchmark_overlap(docs, benchmark, text_column=text_column).where(~F.col("contaminated")).select("row.*")


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without these stretches of words (end excluded), each cut from its first word's start to its last word's end."""
    places, kept, at = [m.span() for m in _WORD.finditer(text.lower())], [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW_WORDS, coverage: int = COVERAGE) -> DataFrame:
    """All ``docs``, their texts without the spans that ``benchmark_overlap`` finds and that are over a limit.

    Spans of ``window`` words or more go from every text. Shorter ones, which are whole short items, go only from
    contaminated texts: elsewhere they are chance phrases. The rest of a text stays as it is, and a text that is all
    benchmark keeps what stood around its words. Texts are judged as they came.
    """
    found = benchmark_overlap(docs, benchmark, text_column=text_column, window=window, coverage=coverage)
    over = F.filter("spans", lambda s: F.col("contaminated") | (s["end"] - s["start"] >= window))
    text = F.col("row")[text_column]
    rows = found.select("row", over.alias("spans")).select("row", F.when(F.size("spans") > 0, text.cast("binary")).alias("text"), "spans")

    @lean
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)
            kept = [None if t is None else without_spans(t, [(s["start"], s["end"]) for s in spans]) for t, spans in pairs]
            yield pa.record_batch([batch.column("row"), pa.array(kept, pa.binary())], ["row", "text"])

    rest = rows.mapInArrow(cut, T.StructType([rows.schema["row"], T.StructField("text", T.BinaryType())]))
    kept = F.coalesce(F.col("text").cast(docs.schema[text_column].dataType), text)
    return rest.select(F.col("row").withField(text_column, kept).alias("row")).select("row.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with the share of its words, and the items, that the benchmark has too."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
