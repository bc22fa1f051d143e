"""Phrases, hard negatives and token ids against plain versions, on small made-up rows with nulls, ties and repeats."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtrail.llm import bpe, negatives, phrases
from tests.llm import brute


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def decoded(tokenizer, text):
    found = tokenizer.encode(text or "", add_special_tokens=False)
    return found.ids, tokenizer.decode(found.ids, skip_special_tokens=False)


def test_ids_are_those_of_the_tokenizer(spark, tokenizer):
    # made up for the test: letters that normalisation splits, special tokens as text, no white space, very long texts
    rng = random.Random(5)
    texts = [None, "", " \n", "It's I'LL 'tis", "İstanbul क़लम שׁ ǅ Σας", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "a" * 3_000]
    texts += ["".join(rng.choice("abcdeéß你好 .,!0'") for _ in range(n)) for n in (10, 300, 200_000)]
    texts += ["漢字かな交じり文" * 400, "a b　c d\x85e\x1cf", "same", "same"]
    rows = spark.createDataFrame([(i // 2, t, "clash", None) for i, t in enumerate(texts)], "doc_id long, text string, id string, ids binary")
    found = bpe.decode_ids(bpe.encode_texts(rows.repartition(3))).collect()
    own = sorted((r["id"], [int.from_bytes(r["ids"][i : i + 4], "little") for i in range(0, len(r["ids"]), 4)], r["text"]) for r in found)
    assert own == sorted((i // 2, *decoded(tokenizer, t)) for i, t in enumerate(texts))
    assert bpe.decode_ids(bpe.encode_texts(rows.limit(0))).count() == 0


def test_every_letter_has_the_ids_of_the_tokenizer(tokenizer):
    encode = bpe.BytePairEncoder(bpe.read_vocabulary())
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"{c} a{c}b " for c in letters[i : i + 5_000]) for i in range(0, len(letters), 5_000)]
    for text, ids in zip(texts, encode([t.encode() for t in texts]), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("longest, contained", [(5, 100), (3, 60), (2, 100)])
def test_phrases(spark, longest, contained):
    rng = random.Random(8)
    words = ["new", "York", "city", "of", "the", "a\x01b", "é", "The"]
    common = ["New York city", "the city of", "a a a a a a"]
    texts = [" ".join(rng.choice(words + common) + rng.choice(["", "", "", ".", ",\t", "  ", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "  ", "...", "the city " * 4_000] + texts[:5]
    rows = [(t, rng.choice(["en", "en", "de", None, "language-1", "language-2"]), "clash", 1) for t in texts]
    docs = spark.createDataFrame(rows, "text string, lang string, words string, n int").repartition(5)
    found = phrases.collocations(docs, longest=longest, min_count=7, top=40, contained_percent=contained)
    expected = brute.collocations(rows, longest, 7, 40, contained)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 40
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1.0, 3e6])
def test_hard_negatives(spark, scale):
    rng = random.Random(2)
    vector = lambda: [rng.choice([-0.5, 0.0, 0.3, 0.9, 1.0]) * scale for _ in range(3)]
    rows = [(i, vector(), rng.choice([1, 1, 1, 2, 3])) for i in range(-20, 400)]
    rows += [(900, None, 1), (901, vector(), None), (902, [1.0, None, 1.0], 1), (903, [1.0, float("nan"), 0.0], 1), (904, [float("inf")] * 3, 1), (910, [], 1), (None, vector(), 2)]
    rows += rows[25:60]  # written twice
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], "vec_id long, embedding array<double>, label int, id string, score int").repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, "vec_id", "embedding", positives=4, negatives=3)
    expected = brute.hard_negatives(rows, lambda i: i % 10 == 0, 4, 3, 80)
    assert sorted(map(tuple, found.collect())) == expected
    assert Counter(r[2] for r in expected)[3] > 20
    assert negatives.hard_negatives(table.limit(0), F.lit(True), "vec_id", "embedding").count() == 0


def test_pair_keys_sort_like_pairs():
    import numpy as np

    pairs = [(a, s, k, i) for a in (-5, 0, 7) for s in (-(2**62), -1, 0, 3, 2**62) for k in (0, 1) for i in (-9, 0, 2**40)]
    keys = [negatives.packed(a, np.array([s]), k, np.array([i]))[0] for a, s, k, i in pairs]
    assert [negatives.unpacked(k) for k in sorted(keys)] == sorted(pairs, key=lambda p: (p[0], -p[1], p[2], p[3]))
