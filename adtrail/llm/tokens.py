"""Token ids of whole texts, at the speed of a word lookup.

A text is cut at ASCII white space. The vocabularies used here drop white
space and never merge across it, so the ids of a text are the ids of its
pieces in order, and a piece seen before costs one dictionary lookup.
"""

from __future__ import annotations

import ctypes
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adtrail.llm.merges import WordMerger

#: Bytes of memory that a task spends on pieces it has met; it starts afresh beyond that.
REMEMBERED_BYTES = 60_000_000

#: Text that is encoded at a time.
ENCODED_BYTES = 4_000_000
#: Text whose words or characters are held as arrays at a time.
SLICE_BYTES = 1_000_000

SEPARATOR = "<|endoftext|>"
#: Bytes as Arrow holds them here, and none of them.
_BYTES = pa.large_binary()
_NOTHING = pa.scalar(b"", _BYTES)
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: Latin, Greek and Cyrillic letters come before this; which later characters are letters depends on the Unicode version.
_LETTERS_END = "\u0500"
#: ASCII punctuation but for what special tokens are made of.
_PUNCTUATION = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text. The driver reads it once and sends it to the tasks, so executors need no copy.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Ids of UTF-8 texts as little-endian unsigned 32-bit integers.

    Make one per task, so that a worker that is used again holds nothing of it.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._separator = self._tokenizer.token_to_id(SEPARATOR)
        self._merge = WordMerger(json.loads(vocabulary)["model"])
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], _BYTES), pa.array([], _BYTES)

    def _words(self, texts: list[str]) -> dict[int, bytes]:
        """The forms that are one word to the tokenizer, by their place, as it normalises them.

        These are letters of the scripts before ``_LETTERS_END``. Outside ASCII, normalisation may part a letter from its mark.
        """
        letters = [i for i, text in enumerate(texts) if text.isalpha()]
        normal = self._tokenizer.normalizer.normalize_str(" ".join([texts[i] for i in letters])).split(" ") if letters else []
        return {i: t.encode() for i, t in zip(letters, normal, strict=True) if t.isalpha() and max(t) < _LETTERS_END}

    def _other_forms(self, forms: list[bytes]) -> list[bytes]:
        """Ids of forms outside ASCII letters in few calls: words by their merges, the others as one text, told apart by a separator token."""
        texts = [f.decode("utf-8", "replace") for f in forms]
        words = self._words(texts)
        found = dict(zip(words, self._merge(list(words.values())), strict=True)) if words else {}
        others = [i for i, text in enumerate(texts) if i not in found and "<|" not in text]
        if others:
            ids = self._ids(f" {SEPARATOR} ".join([texts[i] for i in others]) + f" {SEPARATOR}")
            data, start = ids.tobytes(), 0
            for i, end in zip(others, (np.flatnonzero(ids == self._separator) * 4).tolist(), strict=True):
                found[i] = data[start:end]
                start = end + 4
        return [found[i] if i in found else self._ids(text).tobytes() for i, text in enumerate(texts)]

    def _forms(self, forms: pa.Array) -> pa.Array:
        """Ids of each form; words of ASCII letters stay in Arrow's memory."""
        plain = pc.ascii_is_alpha(forms.view(pa.large_string()))
        words, others = forms.filter(plain), forms.filter(pc.invert(plain))
        found = [pa.array(self._other_forms(others.to_pylist()), _BYTES)]
        if len(words):
            _, ends, data = words.buffers()
            sizes = np.diff(np.frombuffer(ends, np.int64, len(words) + 1))
            ids, counts = self._merge.merged(np.frombuffer(data, np.uint8, sizes.sum()), sizes)
            stops = np.concatenate([[0], np.cumsum(counts * 4)])
            found.append(pa.Array.from_buffers(_BYTES, len(words), [None, pa.py_buffer(stops), pa.py_buffer(ids)]))
        place = np.empty(len(forms), np.int64)
        order = np.argsort(plain.to_numpy(zero_copy_only=False), kind="stable")
        place[order] = np.arange(len(forms))
        return pa.concat_arrays(found).take(pa.array(place))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new lower-case pieces. Punctuation after a letter doesn't change the ids of what stands before it."""
        stems = pc.ascii_rtrim(pieces.view(pa.large_string()), characters=_PUNCTUATION).view(_BYTES)
        stems = pc.if_else(pc.ascii_is_alpha(pc.binary_slice(stems, -1).view(pa.large_string())), stems, pieces)
        sizes = pc.binary_length(stems)
        cut = pc.less(sizes, pc.binary_length(pieces))
        ends = [p[n:] for p, n in zip(pieces.filter(cut).to_pylist(), sizes.filter(cut).to_pylist(), strict=True)]
        ends = pc.replace_with_mask(pa.array([b""] * len(pieces), _BYTES), cut, pa.array(ends, _BYTES))
        forms = pa.concat_arrays([stems, ends]).dictionary_encode()
        ids = self._forms(forms.dictionary).take(forms.indices)
        found = pc.binary_join_element_wise(ids[: len(pieces)], ids[len(pieces) :], _NOTHING)
        self._pieces, self._piece_ids = pa.concat_arrays([self._pieces, pieces]), pa.concat_arrays([self._piece_ids, found])

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text; a null or blank text has none."""
        release_memory()
        if self._pieces.nbytes + self._piece_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # lower case doesn't change the ids
        lower = pc.ascii_lower(pa.array([t or b"" for t in texts], _BYTES).view(pa.large_string()))
        split = pc.ascii_split_whitespace(lower)
        words = split.values.view(_BYTES).dictionary_encode()
        if len(new := words.dictionary.filter(pc.index_in(words.dictionary, self._pieces).is_null())):
            self._learn(new)
        ids = self._piece_ids.take(pc.index_in(words.dictionary, self._pieces)).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), _NOTHING).to_pylist()


def narrow(ids: bytes, limit: int) -> np.ndarray:
    """Ids as unsigned 16-bit integers; an id from ``limit`` on is an error, as that number means something else."""
    found = np.frombuffer(ids, "<u4")
    if found.max(initial=0) >= limit:
        raise ValueError(f"token {found.max()} doesn't fit a vocabulary of {limit}")
    return found.astype("<u2")


def release_memory() -> None:
    """Give freed memory back to the system; Arrow and the C library would keep it for this process."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def lean(task: Task) -> Task:
    """``task`` over Arrow batches, leaving its worker small: executors keep workers, and their memory, for later stages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            release_memory()

    return run


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    """``id`` and ``text`` (binary) of the batches, about ``slice_bytes`` of text at a time."""
    for batch in batches:
        release_memory()
        texts, start, held = batch.column("text"), 0, 0
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        for end, size in enumerate(sizes, 1):
            held += size
            if held >= slice_bytes or end == len(sizes):
                yield batch.column("id").slice(start, end - start), texts.slice(start, end - start).to_pylist()
                start, held = end, 0
