"""Token ids of whole texts, with each distinct word encoded once.

No token of the supported vocabularies reaches across the start of a word, so a
text's ids are the ids of its words, one after the other. A task keeps the ids
of the words it has met lately; only others go to the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from tokenizers import Tokenizer

from wardflow.llm.words import release_unused

KEPT_WORDS = 400_000   # at this many words, those not used since the last time are forgotten

_MARKS = ".,;:!?$%&*#|"
_NOT_BEFORE_WORD = re.compile(r" (?!\S)")
_BEFORE_WORD = re.compile(r"(?= \S)")
_BLANKS = re.compile(r"[ \t\n\r]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable
    bytes stand for themselves, the others follow from U+0100 on in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a `tokenizers` file given as JSON text.

    `spaced`: tokens hold the space before a word (byte-level vocabularies);
    otherwise white space is dropped before words are encoded. Special tokens
    are recognised in texts but none is added.
    """

    def __init__(self, json: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(json)
        self.model = self.tokenizer.model
        self.spaced = spaced
        self.letters = _byte_letters()
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids(self, word: str) -> bytes:
        """Ids of a word, or after a space those of a text's beginning."""
        ids = self.kept.get(word) or self.older.get(word)
        if ids is None:
            ids = self._whole(word[1:]) if word[:1] == " " else self._word(word)
        self.kept[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a word that starts after white space, or after nothing if not spaced."""
        bare = word.rstrip(_MARKS)
        if not bare.isalpha() or not bare.isascii() and (max(bare) > "ɏ" or "İ" in bare):   # its small form holds a mark
            line, end, rest = word.partition("\n")
            if end and line and rest and not line[-1].isspace() and not rest[0].isspace():
                return self._ids(line) + self._ids(" \n") + self._ids(" " + rest)
            return self._whole(" " + word if self.spaced else word)
        if len(bare) < len(word):   # marks after letters are a token group of their own
            return self._ids(bare) + self._ids(" " + word[len(bare):])
        text = bare if self.spaced else bare.lower()
        if not text.isascii():   # ASCII letters stand for themselves
            text = text.encode().decode("latin-1").translate(self.letters)
        ids = self.model.tokenize(self.letters[32] + text if self.spaced else text)
        return array("I", [t.id for t in ids]).tobytes()

    def encode(self, text: str) -> bytes:
        """A text's ids as native unsigned 32-bit integers."""
        if self.spaced:
            if _NOT_BEFORE_WORD.search(text):
                head, *words = _BEFORE_WORD.split(text)
                words = [w[1:] for w in words]
            else:
                head, *words = text.split(" ")
            first = self._whole(head) if head else b""
        else:
            words = _BLANKS.split(text) if _SEPARATORS.search(text) else text.split()
            first = b""
        if len(self.kept) > KEPT_WORDS:
            self.kept, self.older = {}, self.kept
        found = list(map(self.kept.get, words))
        if None in found:
            found = [self._ids(word) if ids is None else ids for word, ids in zip(words, found)]
        return first + b"".join(found)


_encoders: dict[tuple[str, bool], WordEncoder] = {}


@contextmanager
def encoder(json: str, spaced: bool) -> Iterator[WordEncoder]:
    """This process's encoder for a tokenizer. It forgets its words at the end of
    a task, as the process goes on to serve other jobs."""
    if (json, spaced) not in _encoders:
        _encoders[json, spaced] = WordEncoder(json, spaced)
    found = _encoders[json, spaced]
    try:
        yield found
    finally:
        found.kept, found.older = {}, {}
        release_unused()


def texts_of(column: pa.Array, step: int = 256):
    """The texts of a column as strings, some at a time; null is empty."""
    for i in range(0, len(column), step):
        for text in column.slice(i, step).to_pylist():
            yield text or ""
    release_unused()
