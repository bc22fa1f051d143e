"""Hashes of words and of word windows, for many texts at a time."""

from __future__ import annotations

import numpy as np

_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_INSIDE = np.ones(256, bool)
_INSIDE[list(b" \t\n\v\f\r")] = False
#: An odd base and its inverse modulo 2**64: a span's sum is shifted back to where every span starts.
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _shifts(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        size += size // 4
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values of each span, in order, wherever it lies."""
    there, back = _shifts(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * there[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, words being split at ASCII white space, and where each text's words start (one more entry at the end)."""
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
    inside = np.concatenate([[False], _INSIDE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return span_hashes(_BYTE[data], starts, ends), np.searchsorted(starts, offsets)


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` words within one text, and the place of its first word."""
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(words)) + size <= ends)
    return span_hashes(words, starts, starts + size), starts
