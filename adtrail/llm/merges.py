"""Byte-pair merges of many words at once, in numpy."""

from __future__ import annotations

import numpy as np

_NONE = np.iinfo(np.int32).max
#: Bytes of words that are merged at a time, so that the arrays stay in the processor's cache.
SLICE_BYTES = 200_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself where it prints, else the next one from U+0100 on."""
    prints = [33 <= b < 127 or 161 <= b < 256 and b != 173 for b in range(256)]
    hidden = iter(range(256, 512))
    return [chr(b if p else next(hidden)) for b, p in enumerate(prints)]


class WordMerger:
    """Merges the bytes of words into tokens, always the pair first that the vocabulary learnt first."""

    def __init__(self, model: dict) -> None:
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self._inner = np.array([ids[c] for c in letters])
        self._last = np.array([ids[c + end] for c in letters])
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        made = np.full(len(ids), -1)
        made[pairs[:, 2]] = np.arange(len(pairs))
        if (made[pairs[:, :2]] >= np.arange(len(pairs))[:, None]).any():
            raise ValueError("the vocabulary uses a token before the merge that makes it")
        keys = (pairs[:, 0] << 32) + pairs[:, 1]
        self._rank = np.argsort(keys).astype(np.int32)
        self._keys, self._merged = keys[self._rank], pairs[:, 2]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each place; none at the end of a word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = (symbols[at] << 32) + symbols[after]
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = (self._keys[place] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(known, self._rank[place], _NONE)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, which has a byte at least, as little-endian unsigned 32-bit integers."""
        ids, counts = self.merged(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64))
        packed, stops = ids.tobytes(), (np.cumsum(counts) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def merged(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, one after the other, and how many each has. ``data`` are their bytes, ``sizes`` at least 1."""
        stops = np.cumsum(sizes)
        cuts = np.flatnonzero(np.diff(stops // SLICE_BYTES, append=-1)) + 1
        parts = [self._merge_slice(data[(stops[a - 1] if a else 0) : stops[b - 1]], sizes[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)]
        ids, counts = zip(*parts, strict=True) if parts else ([np.empty(0, "<u4")], [np.empty(0, np.int64)])
        return np.concatenate(ids), np.concatenate(counts)

    def _merge_slice(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for a slice of the words.

        All words' symbols lie in one flat array. A round finds each word's lowest rank, merges every such pair of it,
        and looks up only the pairs that the merged symbols form with their neighbours.
        """
        symbols, ends = self._inner[data], np.cumsum(sizes) - 1
        symbols[ends] = self._last[data[ends]]
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            open_ = best < _NONE
            done.append((word[~open_], symbols[~open_]))
            symbols, word, rank, best = symbols[open_], word[open_], rank[open_], best[open_]
            hit = np.flatnonzero(rank == best)
            # pairs that overlap, as in "aaa", are taken from the left
            starts = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, hit, 0))
            hit = hit[(hit - starts) % 2 == 0]
            symbols[hit] = self._merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            made = hit - np.arange(len(hit))
            near = np.concatenate([made[made > 0] - 1, made])
            rank[near] = self._ranks(symbols, word, near)
        owner, ids = (np.concatenate(part) for part in zip(*done, strict=True)) if done else (word, symbols)
        order = np.argsort(owner, kind="stable")
        return ids[order].astype("<u4"), np.bincount(owner, minlength=len(sizes))
