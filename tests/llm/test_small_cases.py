"""Every operator against a plain version, on small made-up rows with nulls, blanks, ties, repeats and clashing columns."""

import random
import re
import struct
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from adtrail.llm import contamination, exact, lines, near, packing, passages, quality, selection, tables, token_files, warc
from adtrail.llm.automaton import SuffixAutomaton
from adtrail.llm.cuckoo import CuckooFilter
from tests.llm import brute

SCHEMA = "doc_id long, text string, id string, row string, h long, n_chars int"


def invented_texts() -> dict[int, str | None]:
    """Made up for the tests: shared passages and lines, copies, near-copies and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(60))
    line = "A line that\tmany documents share, Érable."
    texts = [None, "", " ", "\n\n", "one", "One", "to be or not", "a " * 300, "x|y " * 80, "É" * 30]
    base = [word() for _ in range(200)]
    for i in range(40):
        own = [word() for _ in range(rng.randint(5, 150))]
        parts = [" ".join(own), passage if i % 3 == 0 else "", f"  {line.upper() if i % 2 else line} " if i % 4 else ""]
        texts.append("\n".join(rng.sample(parts, 3)))
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(200)] = word()
        texts.append(" ".join(copy))
    texts += texts[10:20] + [t.upper() for t in texts[20:24]]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(d, t, "x", None, d, None) for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def table(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_exact_copies(docs, texts, empty):
    assert table(exact.copy_groups(docs), "id", "keep_id", "group_size", "kept", "text_sha256") == brute.copies(texts)
    assert exact.copy_groups(empty).count() == 0


def test_shared_lines(docs, texts, empty):
    found = lines.drop_shared_lines(docs)
    assert table(found, "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)) == brute.shared_lines(texts)
    assert lines.drop_shared_lines(empty).count() == 0


def test_deleting_documents_restores_their_lines(spark, docs, texts):
    index = lines.LineIndex(spark)
    index.insert(docs)
    index.delete(docs.where("doc_id >= 30"))
    rest = docs.where("doc_id < 30")
    found = lines.drop_shared_lines(rest, index=index)
    assert table(found, "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)) == brute.shared_lines({d: t for d, t in texts.items() if d < 30})


def test_cuckoo_filter_forgets_what_is_deleted():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    cuckoo = CuckooFilter()
    cuckoo.insert(hashes)
    assert CuckooFilter(cuckoo.dump()).contains(hashes).all()
    cuckoo.delete(hashes[:10_000])
    assert cuckoo.contains(hashes[10_000:]).all()
    assert cuckoo.contains(hashes[:10_000]).mean() < 0.01


def test_deleting_many_hashes_loses_no_other():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 300_000).astype(np.uint64)
    cuckoo = CuckooFilter()
    cuckoo.insert(hashes)
    cuckoo.delete(hashes[:200_000])
    assert cuckoo.contains(hashes[200_000:]).all()
    assert cuckoo.contains(hashes[:200_000]).mean() < 0.01


def test_written_tables_are_removed_when_done(spark):
    scratch = tables.Scratch(spark)
    first, last = (scratch.written(spark.range(n), "numbers") for n in (3, 4))
    folders = [Path(urlparse(t.inputFiles()[0]).path).parent for t in (first, last)]
    scratch.remove(keep=1)
    assert not folders[0].exists() and last.count() == 4
    scratch.remove()
    assert not folders[1].exists()


def test_repeated_passages(docs, texts, empty):
    found = passages.cut_repeated_passages(docs)
    assert table(found, "id", "n_words", "n_removed", F.sha2("kept_text", 256)) == brute.repeated_windows(texts)
    assert passages.cut_repeated_passages(empty).count() == 0


def test_windows_that_occur_once_are_told_by_the_automaton():
    a, b = "a b c d e f".split(), "x b c d e y".split()
    assert passages.unrepeated([(a, 1), (b, 1)], 4) == [[0, 2], [0, 2]]
    assert passages.unrepeated([(a, 2), (b, 1)], 4) == [[], [0, 2]]
    assert passages.unrepeated([("t t t t t".split(), 1)], 4) == [[]]


@pytest.mark.parametrize("block", [512, 5])
def test_near_duplicates(docs, texts, empty, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    assert table(near.near_duplicates(docs), "id", "n_shingles", "component_id", "kept") == brute.near_copies(texts)
    assert near.near_duplicates(empty).count() == 0


def with_changed_words(documents: int, changes: int) -> dict[int, str]:
    """Made-up pairs of documents of 200 words, the second with so many words changed, far from each other."""
    out = {}
    for i in range(0, documents, 2):
        words = [f"w{i}x{n}" for n in range(200)]
        out[i] = " ".join(words)
        out[i + 1] = " ".join("new" + w if n % 20 == 10 and n < 20 * changes else w for n, w in enumerate(words))
    return out


def test_training_data_keeps_one_of_documents_at_four_fifths(spark):
    pairs = with_changed_words(20, 4)  # 176 of 216 shingles in common
    docs = spark.createDataFrame(list(pairs.items()), "doc_id long, text string")
    assert {r["doc_id"] for r in near.drop_near_duplicates(docs).collect()} == set(range(0, 20, 2))
    assert near.drop_near_duplicates(docs, percent=85).count() == 20


@pytest.mark.parametrize(("percent", "changes"), [(60, 9), (40, 10)])
def test_near_duplicates_at_lower_thresholds(spark, percent, changes):
    pairs = with_changed_words(200, changes)
    docs = spark.createDataFrame(list(pairs.items()), "doc_id long, text string")
    found = near.near_duplicates(docs, percent=percent)
    assert table(found, "id", "n_shingles", "component_id", "kept") == brute.near_copies(pairs, percent)


def test_benchmark_overlap(spark, docs, texts, monkeypatch):
    shared = texts[10].split()
    items = {1: " ".join(shared[2:30]), 2: "to be, OR", 3: None, 4: "?!", 5: "é" * 30, 10: " ".join(shared[4:18])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = brute.benchmark_hits(texts, items)
    for part in (contamination.PART_BYTES, 60):  # one pass, and several
        monkeypatch.setattr(contamination, "PART_BYTES", part)
        found = contamination.benchmark_overlap(docs, benchmark)
        items_hash = F.sha2(F.array_join("items", ","), 256)
        assert table(found, "row.doc_id", "n_words", "n_hit", F.size("items"), items_hash, "contaminated") == want
    assert not contamination.benchmark_overlap(docs, benchmark.limit(0)).where("contaminated").count()


def test_benchmark_text_is_cut_out_and_the_rest_stays(spark):
    # made-up texts around a long and a short test item
    item, rest = " ".join(f"q{i}" for i in range(15)), " ".join(f"é{i}" for i in range(400))
    benchmark = spark.createDataFrame([(1, item), (2, "to be or")], "item_id long, text string")
    cases = {
        f"Before, {item.upper()}! After.": "Before, ! After.",
        f"{rest} ({item}) {rest}": f"{rest} () {rest}",
        f"to be or {rest}": f"to be or {rest}",
        "x To be, OR y": "x  y",
        "": "",
        None: None,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = contamination.remove_benchmark_text(docs, benchmark)
    assert found.columns == docs.columns
    assert table(found, "doc_id", "text") == {i: (t,) for i, t in enumerate(cases.values())}


def test_automaton_finds_longest_matches():
    automaton = SuffixAutomaton(["abcbc", "cbd"])
    assert [n for _, n in automaton.statistics("xbcbdbcz")] == [0, 1, 2, 3, 3, 1, 2, 0]


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for d, t in texts.items()}
    pieces = packing.pack_documents(docs, tiers=(16, 64, 256)).toPandas()
    for d, own in pieces.sort_values("start").groupby("id"):
        assert b"".join(own["tokens"]) == want[d]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == [0, *window["length"].cumsum()[:-1]]
        assert (n := window["length"].sum()) <= 256 and n & (n - 1) == 0
    row = packing.piece_checksums(packing.pack_documents(docs)).where("doc_id = 4").first()
    assert row["ids_crc32"] == zlib.crc32(want[4])


def test_token_files_are_scanned_across_blocks(spark, docs, texts, tmp_path):
    written = token_files.write_token_files(docs, str(tmp_path / "tokens"))
    lengths = [token_files.document_lengths(spark, str(tmp_path / "tokens"), block_bytes=b) for b in (64, 1 << 20)]
    first, second = (table(written.join(n, ["file", "document"]), "id", "n_tokens") for n in lengths)
    assert first == second and set(first) == set(texts) and first[0] == (0,) and first[4] == (1,)


def test_archives_round_trip(spark):
    # made-up pages: equal, empty and null ones, odd urls and ids
    pages = [(3, "http://a/ b\r\nX: y", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "http://c", None), (5, "http://d", ""), (7, "http://e", "z\r\n\r\n" * 9)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    import tempfile

    folder = tempfile.mkdtemp()
    found = warc.read_archives(warc.write_archives(df, folder), folder)
    rows = table(found, "page", "record_type", "payload_bytes", "refers_to")
    assert rows == {"1": ("response", 9, None), "3": ("revisit", 9, "1"), "2": ("response", 0, None), "5": ("revisit", 0, "2"), "7": ("response", 45, None)}
    broken = warc.record("1", None, b"abc", warc.payload_digest(b"abd"), None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parsed(broken)


def test_archives_that_are_cut_off_fail(spark, tmp_path):
    # made-up frames, cut off on purpose
    compress = zstandard.ZstdCompressor().compress
    text = " ".join(f"word {i}" for i in range(200)).encode()
    first, last = compress(b"one"), compress(text)
    assert list(warc.frames(pa.BufferReader(first + last))) == [b"one", text]
    dictionary = struct.pack("<II", warc.DICTIONARY_FRAME, 100) + b"x" * 50
    for cut in (first + last[: len(last) // 2], first + last[:1], dictionary):
        with pytest.raises(ValueError, match="ends inside"):
            list(warc.frames(pa.BufferReader(cut)))
    archives = warc.write_archives(spark.createDataFrame([(1, "http://a", "b")], "page_id long, url string, html string"), str(tmp_path))
    assert warc.read_archives(archives, str(tmp_path)).count() == 1
    with pytest.raises(PythonException, match="records, not"):
        warc.read_archives(archives.withColumn("records", F.col("records") + 1), str(tmp_path)).collect()


def test_all_of_a_text_without_spaces_has_features():
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 100))).encode()
    pieces = b" ".join(text[i : i + 64] for i in range(0, len(text), 64))
    assert quality.Featurizer()(text).tolist() == quality.Featurizer()(pieces).tolist()


def plain_features(text):
    """The buckets of one text, word by word."""
    words = [w[i : i + 64] for w in (text or b"").split() for i in range(0, len(w), 64)]

    def shape(word):
        kinds = re.sub(rb"[a-z\x80-\xff]", b"a", re.sub(rb"[0-9]", b"0", re.sub(rb"[A-Z]", b"A", word)))
        return quality._hash(re.sub(rb"(.)\1+", rb"\1", kinds)) | 2

    odd, full = 0x9E3779B97F4A7C15, (1 << 64) - 1
    lower = [quality._hash(w.lower()) for w in words]
    one = [1 if i and lower[i] == lower[i - 1] else shape(w) for i, w in enumerate(words)]
    two = [a * odd & full ^ b for a, b in zip(one, one[1:])]
    three = [a * odd & full ^ b for a, b in zip(two, one[2:])]
    return sorted({(g >> 40) % quality.BUCKETS for g in lower + [s * odd & full for s in one + two + three]})


def test_features_of_many_texts_are_those_of_each(monkeypatch):
    monkeypatch.setattr(quality, "FOUND_BYTES", 300)
    rng = random.Random(8)
    # made-up texts, some of them no valid UTF-8
    texts = [None, b"", b" \n", b"a", b"a", b"a A  aa\ta", b"Z" * 200 + b" end", "Ärger 今日は".encode(), None]
    texts += [bytes(rng.choices(b"abAB09!.\xc3\x00\x1c \n\x0b", k=rng.randrange(80))) for _ in range(200)] + [b""]
    found = [g.tolist() for g in quality.Featurizer().each(texts)]
    assert found == [plain_features(t) for t in texts] == [quality.Featurizer()(t).tolist() for t in texts]
    assert [len(list(quality.Featurizer().each(some))) for some in ([], [b"a" * 300], [None])] == [0, 1, 1]


def test_quality_is_learnt_and_odd_texts_get_scores(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality.document_quality(spark, medium).join(labels, "doc_id")
    right = scores.where("held_out").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right is None or right > 0.9
    model = quality.train(docs, labels.limit(0))
    odd = docs.limit(2).withColumn("text", F.lit(None).cast("string"))
    assert {r["score"] for r in quality.quality_scores(odd, model).collect()} == {0.5}


def test_selection_prefers_texts_like_the_target(spark):
    # made-up texts of two kinds
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * 20) for i in range(40)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {i: s for i, (_, s) in table(selection.cross_entropy_differences(docs, F.col("doc_id") < 40).where("id < 40"), "id", "n_tokens", "score").items()}
    assert len(scores) == 40
    target = F.col("doc_id").isin(1, 3, 5)
    scores = {i: s for i, (_, s) in table(selection.cross_entropy_differences(docs, target), "id", "n_tokens", "score").items()}
    assert len(scores) == 42 and max(scores[i] for i in range(1, 40, 2)) < min(scores[i] for i in range(0, 40, 2))
