"""Licence notices in whole texts, by a positional index of their rare words.

The index lists where each word stands in the notices' key phrases. Of a
document's licence words, the rarest in the corpus are looked up first. Each of
their places, less the place in the phrase, is where the phrase would start; only
starts on which two words agree stay. There the key phrases are compared in
full, and the whole notice word by word for the score.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import map_arrow

# Words of a phrase that are looked up before it is compared.
LOOKUPS = 2
# How many words further or nearer than in the notice a later key phrase may stand, as names and years differ.
SLACK = 12


@dataclass(frozen=True)
class Template:
    """A notice's words, and the phrases in it, in order, that a match must have in full."""

    label: str
    notice: str
    keys: tuple[str, ...]
    base: bool = False


def phrase(label: str, words: str) -> Template:
    return Template(label, words, (words,), True)


PHRASES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
)
# Opening words of the public licence texts, or of the notices that they ask for.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met redistributions of source code must retain the "
                    "above copyright notice this list of conditions and the following disclaimer",
             ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
                       "compliance with the license you may obtain a copy of the license at",
             ("apache license version 2 0", "except in compliance with the license")),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation",
             ("you can redistribute it and or modify", "gnu general public license as published")),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                     "lesser general public license as published by the free software foundation",
             ("gnu lesser general public license",)),
    Template("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                     "affero general public license as published by the free software foundation",
             ("gnu affero general public license",)),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the "
                    "mpl was not distributed with this file you can obtain one at",
             ("mozilla public license",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted provided that the above copyright notice and this permission notice appear in "
                    "all copies",
             ("permission to use copy modify and or distribute this software", "with or without fee")),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the "
                     "authors be held liable for any damages arising from the use of this software",
             ("in no event will the authors be held liable",)),
    Template("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of "
                      "the software and accompanying documentation covered by this license",
             ("permission is hereby granted free of charge to any person or organization",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain anyone is free to "
                          "copy modify publish use compile sell or distribute this software",
             ("free and unencumbered software released into the public domain",)),
    Template("epl", "this program and the accompanying materials are made available under the terms of the eclipse "
                    "public license",
             ("eclipse public license",)),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution 4 0 international",)),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
             ("creative commons attribution sharealike",)),
)
TEMPLATES = PHRASES + NOTICES

# Lower-cases A-Z and turns other ASCII characters than 0-9 and a-z into blanks; bytes beyond ASCII stay.
_WORDS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


def _count(batches: Iterator[pa.RecordBatch], vocabulary: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each licence word stands; the empty word counts all."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(vocabulary.intersection(words_of(text.as_py())))
            counts[b""] += 1
    yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()),
                                      pa.array(counts.values(), pa.int64())], names=["word", "documents"])


def word_rarity(docs: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, float]:
    """Inverse document frequency over all documents of each word in the templates."""
    vocabulary = frozenset(word for t in templates for word in words_of(t.notice))
    counted = map_arrow(docs.select("text"), partial(_count, vocabulary=vocabulary), "word string, documents bigint")
    # One row per word of the templates, however many documents there are.
    known = {row.word.encode(): row.n for row in counted.groupBy("word").agg(F.sum("documents").alias("n")).collect()}
    return {word: math.log((1 + known.get(b"", 0)) / (1 + known.get(word, 0))) + 1 for word in vocabulary}


class LicenseIndex:
    """Where each word stands in the key phrases of the templates."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[bytes, float]):
        self._rarity = rarity
        self._templates = []
        self._phrases: list[list[bytes]] = []
        self._postings: dict[bytes, list[tuple[int, int]]] = {}
        for template in templates:
            notice, keys, after = words_of(template.notice), [], 0
            for key in map(words_of, template.keys):
                after = next(i for i in range(after, len(notice)) if notice[i:i + len(key)] == key)
                keys.append((len(self._phrases), after))
                for place, word in enumerate(key):
                    self._postings.setdefault(word, []).append((len(self._phrases), place))
                self._phrases.append(key)
            self._templates.append((template, notice, keys, sum(rarity[word] for word in notice)))
        self._words = [frozenset(key) for key in self._phrases]

    def _starts(self, words: list[bytes]) -> dict[int, list[int]]:
        """Where each key phrase starts that stands in the text, in order."""
        present = self._postings.keys() & words
        possible = {number for number, needed in enumerate(self._words) if needed <= present}
        starts: dict[int, set[int]] = {}
        lookups: Counter[int] = Counter()
        for word in sorted(present, key=lambda w: (-self._rarity[w], w)) if possible else ():
            in_phrases: dict[int, list[int]] = {}
            for number, place in self._postings[word]:
                if number in possible and lookups[number] < LOOKUPS:
                    in_phrases.setdefault(number, []).append(place)
            if in_phrases:
                at = [i for i, other in enumerate(words) if other == word]
                for number, places in in_phrases.items():
                    aligned = {i - place for i in at for place in places}
                    starts[number] = starts[number] & aligned if number in starts else aligned
                    lookups[number] += 1
        return {number: sorted(i for i in found if i >= 0 and words[i:i + len(self._phrases[number])] ==
                               self._phrases[number]) for number, found in starts.items()}

    def find(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words, and each place's start, end, label, whether it is a base phrase, and score."""
        words = words_of(text)
        starts = self._starts(words)
        found = []
        for template, notice, keys, weight in self._templates:
            (first, offset), *others = keys
            for start in starts.get(first, ()):
                shift = start - offset
                if all(_near(starts.get(number, ()), shift + place) for number, place in others):
                    same = sum(self._rarity[word] for i, word in enumerate(notice)
                               if 0 <= i + shift < len(words) and words[i + shift] == word)
                    found.append((start, start + len(self._phrases[first]), template.label, template.base,
                                  min(1.0, same / weight)))
        return len(words), found


def _near(starts: list[int], expected: int) -> bool:
    """Whether one of the ordered ``starts`` is within ``SLACK`` words of the expected one."""
    following = bisect_left(starts, expected - SLACK)
    return following < len(starts) and starts[following] <= expected + SLACK


_PLACE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("base", pa.bool_()),
                    ("score", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch], templates: tuple[Template, ...],
          rarity: dict[bytes, float]) -> Iterator[pa.RecordBatch]:
    index = LicenseIndex(templates, rarity)
    for batch in batches:
        counts, places = [], []
        for text in batch.column(1):
            count, found = index.find(text.as_py())
            counts.append(count)
            places.append([dict(zip(("start", "end", "label", "base", "score"), place)) for place in sorted(found)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(_PLACE))],
                                         names=["doc_id", "n_words", "places"])


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` (start, end, label, base, score) of licence phrases, a row per document.

    Null and empty texts have no words. Null and repeated ids stay as they are,
    other columns are ignored, and an empty table gives no rows.
    """
    run = partial(_scan, templates=templates, rarity=word_rarity(docs, templates))
    return map_arrow(docs.select(F.col("doc_id").cast("bigint"), "text"), run,
                     "doc_id bigint, n_words bigint, places array<struct<start:bigint,end:bigint,label:string,base:boolean,score:double>>")


def license_report(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Per document: how many base phrases, the first and last, and the labels found."""
    base = F.filter("places", lambda place: place["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return scan_licenses(docs, templates).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))
