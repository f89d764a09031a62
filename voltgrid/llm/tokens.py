"""Token ids of whole texts, fast enough for a corpus.

A byte-pair tokenizer splits a text at white space before it merges bytes, so
the ids of a text are the ids of its words in a row. Words repeat, so each
worker encodes a word once and joins the stored bytes. The ids equal those of
encoding the text in one call.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

# Cached words per worker process, about 200 bytes each. Words that stay in use outlive the others.
CACHE_WORDS = 1_000_000

# A place where a word with its leading blank begins and white space does not run on.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# Letters (or numerals other than digits), then ASCII marks. Letters and marks never merge.
_LETTERS_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")
# The same with western letters alone, which normalising leaves as they are or turns into lower case.
_WESTERN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file's content, read once and sent along with the tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stay, others follow from 256."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = [b for b in range(256) if b not in kept]
    return {b: 256 + i for i, b in enumerate(moved)}


class _Words(dict):
    """Ids by word, encoded when first asked for. The older half is dropped when the newer one is full."""

    def __init__(self, encode):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode(word)
        if len(self) >= CACHE_WORDS // 2:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Works for byte-level tokenizers that keep a word's leading blank and for
    those that drop white space. A special token's string gets that token's id.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model, self._normalizer = self._tokenizer.model, self._tokenizer.normalizer
        # What the normaliser does to western letters, if it is one of these.
        self._plain = {"AbÇ": str, "abç": str.lower}.get(self._normalizer.normalize_str("AbÇ")) if self._normalizer else str
        self._letters = _byte_letters()
        self._blank = chr(self._letters[32])
        self._drops_space = not self.encode_whole(" ")
        self._newline = self.encode_whole("\n")
        self._marks = _Words(self.encode_whole)
        self._first = _Words(lambda word: self._word("", word, self._first))
        self._inner = _Words(lambda word: self._word(" ", word, self._inner))

    def encode_whole(self, text: str) -> bytes:
        """The ids of ``text`` from a single call of the tokenizer."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _word(self, blank: str, word: str, known: _Words) -> bytes:
        parts = _WESTERN_MARKS.fullmatch(word) if self._plain else None
        if parts:
            letters, marks = parts.groups()
            return known[letters] + self._marks[marks] if marks else self._merge(blank, self._plain(letters))
        parts = _LETTERS_MARKS.fullmatch(word)
        if not parts:
            return self.encode_whole(blank + word)
        letters = self._normalizer.normalize_str(parts[1]) if self._normalizer else parts[1]
        # Superscripts, fractions and the marks that lower-casing adds are parts of their own.
        if not letters.isalpha():
            return self.encode_whole(blank + word)
        return known[parts[1]] + self._marks[parts[2]] if parts[2] else self._merge(blank, letters)

    def _merge(self, blank: str, letters: str) -> bytes:
        """The ids of a normalised word that is a single part."""
        if not letters.isascii():
            letters = (blank + letters).encode().decode("latin-1").translate(self._letters)
        elif blank:
            letters = self._blank + letters
        ids = [token.id for token in self._model.tokenize(letters)]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as bytes."""
        if any(token in text for token in self._added):
            return self.encode_whole(text)
        first, inner = self._first, self._inner
        if self._drops_space:
            if self._plain is str.lower and _is_western(text):
                # Fewer different words to encode and remember.
                text = text.lower()
            return b"".join([first[word] for word in text.replace("\n", " ").split(" ")])
        if not _single_spaced(text):
            return b"".join([self.encode_whole(part) for part in _WORD_START.split(text)])
        out = []
        for line in text.split("\n"):
            head, *rest = line.split(" ")
            out.append(first[head] + b"".join([inner[word] for word in rest]))
        return self._newline.join(out)


def _is_western(text: str) -> bool:
    """Whether lower-casing the whole text gives what normalising its words does."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """This process's encoder. Spark reuses its Python workers, so later tasks find the words of earlier ones."""
    return WordEncoder(definition)


def _single_spaced(text: str) -> bool:
    """Whether single blanks and line ends are the only white space, with a word on either side."""
    return " ".join(text.split()) == text.replace("\n", " ")
