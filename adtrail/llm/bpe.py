"""Byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from adtrail.llm.merges import WordMerger
from adtrail.llm.tables import read_table
from adtrail.llm.tokens import lean, read_vocabulary, text_slices

#: Pieces of text that a task remembers; it starts afresh beyond that.
REMEMBERED = 150_000


class BytePairEncoder:
    """Encodes texts with a vocabulary of word-end tokens that lower-cases and drops white space.

    A text is cut at ASCII white space, which no token crosses; each piece met before costs one lookup.
    """

    def __init__(self, vocabulary: str) -> None:
        rules, self._tokenizer = json.loads(vocabulary), Tokenizer.from_str(vocabulary)
        self._merge = WordMerger(rules["model"])
        self._specials = {t["content"]: t["id"].to_bytes(4, "little") for t in rules["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._ascii = regex.compile(pattern).findall
        self._pieces: dict[bytes, bytes] = {}

    def _words(self, text: str) -> list[str]:
        """The words of a text without special tokens; outside ASCII, the vocabulary's own normaliser decides."""
        if text.isascii():
            return self._ascii(text.lower())
        text = self._tokenizer.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, pieces: list[bytes]) -> None:
        split = []
        for piece in pieces:
            text = piece.decode("utf-8", "replace")
            if "<" not in text:
                split.append([w.encode() for w in self._words(text)])
            else:
                parts = self._special.split(text)  # special tokens at the odd places
                split.append([x for i, p in enumerate(parts) for x in ([p] if i % 2 else [w.encode() for w in self._words(p)])])
        words = list({w for found in split for w in found if isinstance(w, bytes)})
        ids = self._specials | dict(zip(words, self._merge(words), strict=True))
        self._pieces.update((p, b"".join([ids[w] for w in found])) for p, found in zip(pieces, split, strict=True))

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null and blank texts have none."""
        split = [(t or b"").split() for t in texts]
        new = set().union(*split).difference(self._pieces)
        if len(self._pieces) > REMEMBERED:
            self._pieces.clear()
            new = set().union(*split)
        if new:
            self._learn(list(new))
        return [b"".join(map(self._pieces.__getitem__, words)) for words in split]


def token_texts(vocabulary: str) -> list[bytes]:
    """The text of each token id, word ends and special tokens included."""
    rules = json.loads(vocabulary)
    ids = rules["model"]["vocab"] | {t["content"]: t["id"] for t in rules["added_tokens"]}
    return [text.encode() for text in sorted(ids, key=ids.__getitem__)]


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``id, ids`` for every row: its text's token ids as little-endian unsigned 32-bit integers.

    Whole texts are encoded, special tokens in them too; none is added, and nothing is cut or padded. Null and blank
    texts have no ids. Rows are independent, so repeated ids and texts are kept as they are.
    """
    words = read_vocabulary(vocabulary)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    @lean
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(words)
        for ids, texts in text_slices(batches):
            yield pa.record_batch([ids, pa.array(encoder(texts), pa.binary())], ["id", "ids"])

    return rows.mapInArrow(encode, T.StructType([rows.schema["id"], T.StructField("ids", T.BinaryType())]))


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` (``id, ids``) with ``text``: the tokens' texts, in order, joined by spaces; null ids give an empty text."""
    words = read_vocabulary(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(words)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                found = [np.frombuffer(i or b"", "<u4").tolist() for i in part.column("ids").to_pylist()]
                texts = pa.array([b" ".join(map(tokens.__getitem__, ids)) for ids in found], pa.binary()).cast(pa.string())
                yield pa.record_batch([part.column("id"), part.column("ids"), texts], ["id", "ids", "text"])

    schema = T.StructType([encoded.schema["id"], T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())])
    return encoded.select("id", "ids").mapInArrow(decode, schema)


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: how many tokens it has, and hashes of its ids and of the text they decode to."""
    return decode_ids(encode_texts(read_table(spark, folder, "documents"))).select(
        F.col("id").alias("doc_id"),
        F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
