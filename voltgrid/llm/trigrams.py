"""Trigrams that any match of a regular expression must contain.

A query is a list of alternatives; in each, all trigrams are needed. An empty
alternative means that a match may hold no known trigram, so that the rule has
to scan every text.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser

# More spellings than this are given up; the query then asks for less, which is still right.
MAX_SPELLINGS = 64

Spellings = list[str] | None


def _spellings(item: tuple) -> Spellings:
    """All lower-case strings that a part of a pattern matches, or None if they are too many."""
    kind, value = item
    if kind is kinds.LITERAL:
        return [chr(value).lower()]
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is kinds.SUBPATTERN:
        return _joined(value[-1])
    if kind is kinds.BRANCH:
        each = [_joined(branch) for branch in value[1]]
        return None if None in each else sorted({text for texts in each for text in texts})
    if kind is kinds.MAX_REPEAT and value[1] <= 4:
        inner = _joined(value[2])
        texts, powers = set(), [""]
        for count in range(value[1] + 1 if inner is not None else 0):
            texts.update(powers if count >= value[0] else [])
            powers = [a + b for a in powers for b in inner][:MAX_SPELLINGS + 1]
        return sorted(texts) if inner is not None and len(texts) <= MAX_SPELLINGS else None
    return None


def _joined(items: list[tuple]) -> Spellings:
    texts = [""]
    for item in items:
        more = _spellings(item)
        if more is None or len(texts) * len(more) > MAX_SPELLINGS:
            return None
        texts = [a + b for a in texts for b in more]
    return texts


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams, one of which every match of ``pattern`` has in full.

    Takes the run of fixed parts that asks for the most trigrams.
    """
    best, run = [[]], [""]
    for item in [*_parser.parse(pattern), None]:
        more = _spellings(item) if item else None
        if more and len(run) * len(more) <= MAX_SPELLINGS:
            run = [a + b for a in run for b in more]
            continue
        each = {frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in run}
        # An alternative that asks for all that another does, and more, adds nothing.
        query = sorted(sorted(needed) for needed in each if not any(other < needed for other in each))
        if min(map(len, query)) > min(map(len, best)):
            best = query
        run = more or [""]
    return best
