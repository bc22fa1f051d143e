"""Plain one-machine versions of what the operators compute, for small inputs: {doc_id: text} in, {doc_id: row} out."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BLANKS = " \t\n\v\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def copies(docs: dict) -> dict:
    groups = defaultdict(list)
    for d, t in docs.items():
        groups[lower(t)].append(d)
    return {d: (max(g), len(g), d == max(g), sha(t)) for t, g in groups.items() for d in g}


def shared_lines(docs: dict, min_characters: int = 20, min_documents: int = 3) -> dict:
    holders = defaultdict(set)
    split = {d: (t or "").split("\n") for d, t in docs.items()}
    key = lambda line: lower(line.strip(_BLANKS))
    for d, lines in split.items():
        for line in lines:
            holders[key(line)].add(d)
    gone = lambda d, k: len(k) >= min_characters and len(holders[k]) >= min_documents and max(holders[k]) != d
    kept = {d: [x for x in lines if not gone(d, key(x))] for d, lines in split.items()}
    return {d: (len(split[d]), len(split[d]) - len(k), sha("\n".join(k))) for d, k in kept.items()}


def repeated_windows(docs: dict, size: int = 35) -> dict:
    split = {d: words(t) for d, t in docs.items()}
    places = Counter(hash(tuple(w[i : i + size])) for w in split.values() for i in range(len(w) - size + 1))
    out = {}
    for d, w in split.items():
        gone, end = set(), 0
        for i in range(len(w) - size + 1):
            if places[hash(tuple(w[i : i + size]))] > 1:
                gone.update(range(max(i, end), i + size))
                end = i + size
        out[d] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def benchmark_hits(docs: dict, items: dict, size: int = 13) -> dict:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for i, t in items.items():
        w = split(t)
        for a in range(max(1, len(w) - size + 1)) if w else ():
            windows[tuple(w[a : a + size])].add(i)
    sizes = sorted({len(w) for w in windows})
    out = {}
    for d, t in docs.items():
        w, hit, found = split(t), set(), set()
        for a in range(len(w)):
            for n in sizes:
                if a + n <= len(w) and (x := windows.get(tuple(w[a : a + n]))):
                    hit.update(range(a, a + n))
                    found |= x
        out[d] = (len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit) and 20 * len(hit) >= len(w))
    return out


def shingles(text: str | None, size: int = 5) -> set:
    w = words(lower(text))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def near_copies(docs: dict, percent: int = 85) -> dict:
    """Pairs are compared only where they share a shingle."""
    sets = {d: shingles(t) for d, t in docs.items()}
    same = defaultdict(list)
    for d in sorted(docs):
        same[frozenset(sets[d])].append(d)
    first = {g[0]: s for s, g in same.items() if s}
    parent = {d: d for d in docs}

    def root(d):
        while parent[d] != d:
            parent[d] = d = parent[parent[d]]
        return d

    for s, g in same.items():
        for d in g if s else ():
            parent[root(d)] = root(g[0])
    holders = defaultdict(list)
    for d, s in first.items():
        for x in s:
            holders[x].append(d)
    for d, s in first.items():
        shared = Counter(o for x in s if len(holders[x]) > 1 for o in holders[x] if o < d)
        for o, n in shared.items():
            if 100 * n >= percent * (len(s) + len(first[o]) - n):
                a, b = sorted((root(d), root(o)))
                parent[b] = a
    smallest = {}
    for d in sorted(docs):
        smallest.setdefault(root(d), d)
    return {d: (len(sets[d]), smallest[root(d)], smallest[root(d)] == d) for d in docs}


def collocations(rows: list[tuple], longest: int, least: int, top: int, contained: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) of rows (text, lang, ...)."""
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = set()
    for (lang, *phrase), n in frequent.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                part = (lang, *phrase[i : i + size])
                if 100 * n >= contained * counts[part]:
                    inside.add(part)
    out = defaultdict(list)
    for (lang, *phrase), a in frequent.items():
        if (lang, *phrase) not in inside:
            cuts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for x, y, k in cuts)
            out[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    )


def hard_negatives(rows: list[tuple], is_anchor, positives: int, negatives: int, percent: int) -> list[tuple]:
    """(anchor, positive, rank, negative, positive score, negative score) of rows (id, vector, label)."""
    whole = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = [math.floor(256 * x) for x in vector], label
    out = []
    for anchor in filter(is_anchor, whole):
        own, label = whole[anchor]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, s) for s, i, other in scored if other != label and percent * -p <= 100 * -s <= 100 * -p]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)
