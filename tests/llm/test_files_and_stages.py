"""Token ids, archives from elsewhere, language-model scores and the whole pipeline, on made-up rows."""

import math
import os
import struct
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adtrail.llm import near, selection, token_files, warc
from adtrail.llm.tokens import TextEncoder, narrow, read_vocabulary

# made up for the tests: letters that normalisation parts, nulls, blanks, repeats and a very long text
TEXTS = ["İstanbul क़लम שׁ", None, "", " \n ", "The end.", "The end.", "<|endoftext|> it's", "long words, longer ones! " * 30_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_every_letter_alone_and_in_a_word(tokenizer):
    encode = TextEncoder(read_vocabulary()).encode
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"{c} a{c}b " for c in letters[i : i + 5_000]) for i in range(0, len(letters), 5_000)]
    for text, ids in zip(texts, encode([t.encode() for t in texts]), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)


def test_words_are_merged_without_the_tokenizer(tokenizer, monkeypatch):
    encoder, asked = TextEncoder(read_vocabulary()), []
    monkeypatch.setattr(encoder, "_ids", lambda text, ids=encoder._ids: asked.append(text) or ids(text))
    # made up for the test
    texts = ["Plain words, 'quoted' ones!! and (others)...", "Größe é, naïve&&& weather's end-of-line *** <|endoftext|>, x<|endoftext|>."]
    want = [b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert encoder.encode([t.encode() for t in texts]) == want
    assert not any(word in text for text in asked for word in ("plain", "words", "ones", "größe", "naïve"))


def test_a_remembered_word_takes_little_memory():
    encoder, letters = TextEncoder(read_vocabulary()), str.maketrans("0123456789", "etaoinshrd")
    words = " ".join(str(i).translate(letters) for i in range(100_000, 200_000)).encode()
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    encoder.encode([words])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * 100_000


def test_ids_too_large_for_a_token_file_are_an_error():
    assert narrow(struct.pack("<II", 7, 99), 100).tolist() == [7, 99]
    with pytest.raises(ValueError, match="100"):
        narrow(struct.pack("<I", 100), 100)


def test_token_counts_are_those_of_the_tokenizer(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, file string").repartition(3)
    placed = token_files.write_token_files(docs, str(tmp_path / "tokens"))
    found = placed.join(token_files.document_lengths(spark, str(tmp_path / "tokens"), block_bytes=4096), ["file", "document"])
    want = sorted((i // 2, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS))
    assert sorted((r["id"], r["n_tokens"]) for r in found.collect()) == want
    assert token_files.write_token_files(docs.limit(0), str(tmp_path / "none")).count() == 0
    assert token_files.document_lengths(spark, str(tmp_path / "nothing")).count() == 0


def test_archives_on_disk_are_standard_files(spark, tmp_path):
    pages = [(str(i), f"http://a/{i}", f"<html><body>page {i} {'filler text ' * (i % 50)}</body></html>") for i in range(400)] + [(None, None, "x"), ("", "", "y")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id string, url string, html string").repartition(2), str(tmp_path))
    for name in archives.toPandas()["archive"]:
        data = (tmp_path / name).read_bytes()
        magic, size = struct.unpack("<II", data[:8])
        assert magic == 0x184D2A5D
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        assert reader.decompressobj().decompress(data[8 + size :]).startswith(b"WARC/1.1\r\nWARC-Type: response")
    found = {r["page"]: r["payload"].decode() for r in warc.read_archives(archives, str(tmp_path)).collect()}
    assert found == {i: html for i, _, html in pages}


def test_archives_from_elsewhere(spark, tmp_path):
    # written here without the library: a leading warcinfo record, no digests, and a compressed dictionary
    blocks = [("warcinfo", "application/warc-fields", b"software: none\r\n"), ("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello")]
    blocks.append(("metadata", "text/plain", b""))
    samples = [f"sample {i} of the words in a page, number {i * 7}".encode() for i in range(2_000)]
    shared = zstandard.train_dictionary(2_000, samples)
    packed = zstandard.ZstdCompressor().compress(shared.as_bytes())
    data = struct.pack("<II", 0x184D2A5D, len(packed)) + packed
    for n, (kind, content, block) in enumerate(blocks):
        head = f"WARC/1.0\r\nWARC-Type:{kind}\r\nWARC-Record-ID: <urn:uuid:{n}>\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
        data += zstandard.ZstdCompressor(dict_data=shared).compress(head.encode() + block + b"\r\n\r\n")
    (tmp_path / "other.warc.zst").write_bytes(data)
    found = warc.read_archives(spark.createDataFrame([("other.warc.zst",)], "archive string"), str(tmp_path)).collect()
    assert [(r["page"], r["record_type"], bytes(r["payload"])) for r in found] == [
        ("urn:uuid:0", "warcinfo", b"software: none\r\n"),
        ("urn:uuid:1", "response", b"hello"),
        ("urn:uuid:2", "metadata", b""),
    ]


def test_scores_are_loss_differences_of_two_bigram_models(spark, tokenizer):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(i, "the end of the story " * (i % 5) + "red blue"[: i % 9]) for i in range(20, 60)]
    target = {i for i, _ in rows if i % 3 == 0}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, pair string").repartition(3)
    edge, size, smooth = selection.EDGE, selection.VOCABULARY + 1, selection.SMOOTHING
    pairs = {i: [*zip(p := [edge, *tokenizer.encode(t or "", add_special_tokens=False).ids, edge], p[1:])] for i, t in rows}

    def model(ids):
        both = Counter(p for i in ids for p in pairs[i])
        before, own = Counter(), Counter()
        for (a, b), n in both.items():
            before[a] += n
            own[b] += n
        total = sum(both.values())
        return lambda a, b: -math.log((both[a, b] + smooth * (own[b] + 1) / (total + size)) / (before[a] + smooth))

    good, all_ = model(target), model(pairs)
    want = {i: sum(good(*p) - all_(*p) for p in own) / len(own) for i, own in pairs.items()}
    found = selection.cross_entropy_differences(docs, F.col("doc_id") % 3 == 0).collect()
    # a model that is too large to send whole gives the same scores
    divided = {r["id"]: r["score"] for r in selection.cross_entropy_differences(docs, F.col("doc_id") % 3 == 0, sent=20).collect()}
    assert divided == pytest.approx({r["id"]: r["score"] for r in found})
    assert {r["id"]: r["n_tokens"] for r in found} == {i: len(p) - 1 for i, p in pairs.items()}
    assert {r["id"]: r["score"] for r in found} == pytest.approx(want, abs=1e-9)
    assert selection.cross_entropy_differences(docs.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_clean_text_and_takes_out_the_rest(spark, medium, tmp_path):
    docs, labels, items = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    alone = near.near_duplicates(docs, percent=80).groupBy("component_id").count().where("count = 1").select(F.col("component_id").alias("doc_id"))
    clean = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").join(alone, "doc_id").where("n_chars between 2000 and 6000")
    clean = clean.orderBy("doc_id").limit(2).collect()
    docs = docs.where(~F.col("doc_id").isin([r["doc_id"] for r in clean]))
    item = max((r["text"] or "" for r in items.collect()), key=lambda t: len(t.split()))
    # made up from clean texts: one with a near copy, one with a benchmark item in it, and a null text
    own = clean[0]["text"].split()
    planted = [(10**9, " ".join(own)), (10**9 + 1, " ".join([*own[:-1], "changed"])), (10**9 + 2, f"{clean[1]['text']}\n{item}"), (10**9 + 3, None)]
    extra = spark.createDataFrame(planted, "doc_id long, text string")
    docs.unionByName(extra, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    for name, table in (("labels", labels), ("benchmark", items)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    folder, kept = str(tmp_path), {}
    found = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, folder)
        assert sorted(found.columns) == sorted(docs.columns)
        found.write.parquet(str(Path(folder) / name))
        found = spark.read.parquet(str(Path(folder) / name))
        kept[name] = {r["doc_id"]: r["text"] for r in found.select("doc_id", "text").collect()}
    assert {10**9, 10**9 + 1} <= set(kept["lines"]) and {10**9, 10**9 + 1} & set(kept["near-duplicates"]) == {10**9}
    assert item in kept["near-duplicates"][10**9 + 2] and item not in kept["decontamination"][10**9 + 2]
    pieces = corpus_pipeline.STAGES[-1][1](spark, found, folder).select("doc_id", "length", "doc_tokens").collect()
    placed = Counter()
    for p in pieces:
        placed[p["doc_id"]] += p["length"]
    assert placed == {p["doc_id"]: p["doc_tokens"] for p in pieces} and set(placed) == set(kept["decontamination"])
