"""Plain Python versions of the corpus operators, one document or pair at a time."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash

SPACE = re.compile(rb"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle: int = 3) -> int:
    words = SPACE.findall((text or "").translate(LOWER).encode())
    shingles = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(ids: list, linked) -> dict:
    """Smallest id reachable from each, given a function that tells whether two places are linked."""
    component = {i: i for i in ids}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((root(ids[a]), root(ids[b])))
                component[high] = low
    return {i: root(i) for i in ids}


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


BASE = {
    "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def secrets(text: str | None) -> list[str]:
    found = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for match in pattern.finditer(text or ""):
            if {"assign": len(match[match.re.groups]) >= 6, "access": len(match[0]) >= 20, "hex": len(match[0]) >= 24}[kind]:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for _, _, span in sorted(found)]


def passages(text: str | None, items: list[tuple], window: int = 10) -> tuple[int, int, list[str]]:
    """Words, words inside passages, and the items found."""
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        span = min(window, len(item))
        known = {tuple(item[i:i + span]) for i in range(len(item) - span + 1)} if item else set()
        for i in range(len(doc) - span + 1):
            if tuple(doc[i:i + span]) in known:
                hit.update(range(i, i + span))
                found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def licenses(text: str | None) -> tuple[int, int, int | None, int | None, str]:
    doc = words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(doc))
              if doc[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(doc), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def cosines(vectors: list[list[float] | None]) -> np.ndarray:
    """Cosine of all pairs; below every threshold where a vector is unusable."""
    size = max((len(v) for v in vectors if v), default=1)
    usable = [bool(v) and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    rows = np.array([v if ok else [0.0] * size for v, ok in zip(vectors, usable)], float)
    norms = np.linalg.norm(rows, axis=1)
    rows /= np.where(norms, norms, 1)[:, None]
    return np.where(np.outer(usable, usable), rows @ rows.T, -2)
