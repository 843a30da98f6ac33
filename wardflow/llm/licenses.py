"""Licence statements found through a positional index of rare words.

The index knows every word of the licences' key phrases by its place. A file's
words are looked up in it: only phrases with all their words in the file are
left, and the word of a phrase that the fewest documents hold gives the places
where it could start. There, the other words have to stand at their distances.

A statement that puts a work under a named licence is such a phrase by itself. A
licence's full text is found by its key phrases: all of them, about as far from
each other as in the text, with enough of the text's wording around them, so
that shortened texts count and quotations of a phrase don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.license_texts import BASE_PHRASES, GRANTS, IDENTIFIERS, NAMES, TEXTS
from wardflow.llm.words import Words, mix, word_blocks

LEAST_WORDING = 0.15   # share of a text's word triples that must stand around its key phrases
SLACK = 0.25           # how far key phrases may be out of place, as a share of the text's length


def _hashes(text: str) -> np.ndarray:
    return next(word_blocks(pa.array([text]))).hashes


def _triples(words: np.ndarray) -> np.ndarray:
    return mix(mix(words[:-2] + np.uint64(1)) + mix(words[1:-1] + np.uint64(2)) + mix(words[2:] + np.uint64(3)))


@dataclass
class Phrase:
    words: np.ndarray
    at: int = 0        # where it starts in its text


@dataclass
class Licence:
    label: str
    phrases: list[Phrase]
    base: bool = False
    text: np.ndarray | None = None   # none for statements, which are all phrase


def licences() -> list[Licence]:
    """All statements and texts that are searched for."""
    made = [Licence(label, [Phrase(_hashes(p))], base=True) for p, label in BASE_PHRASES.items()]
    stated = {(label, f"{grant} {name}") for label, names in NAMES.items() for name in names for grant in GRANTS}
    stated |= {(label, f"SPDX License Identifier {name}") for label, names in IDENTIFIERS.items() for name in names}
    made += [Licence(label, [Phrase(_hashes(p))]) for label, p in sorted(stated)]
    for label, phrases, text in TEXTS:
        words, found = _hashes(text), []
        for phrase in map(_hashes, phrases):
            at = next(i for i in range(len(words)) if np.array_equal(words[i:i + len(phrase)], phrase))
            found.append(Phrase(phrase, at))
        made.append(Licence(label, found, text=words))
    return made


class PhraseIndex:
    """Finds the key phrases of licences in blocks of texts."""

    def __init__(self, known: list[Licence]):
        self.known = known
        self.vocabulary = np.unique(np.concatenate([p.words for licence in known for p in licence.phrases]))
        self.rarity = np.zeros(len(self.vocabulary), np.int64)   # in how many documents each word occurs

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of known words, with their documents and their numbers in the vocabulary."""
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        spots = np.flatnonzero(self.vocabulary[place] == words.hashes)
        return spots, np.searchsorted(words.word_at, spots, "right") - 1, place[spots]

    def starts(self, words: Words) -> Iterator[tuple[Licence, np.ndarray, np.ndarray]]:
        """Licences with the places where they start and the documents of these places.

        A text starts where its first key phrase puts its beginning, so that it
        may lie before the document's own first word.
        """
        spots, owner, word = self.look_up(words)
        held = np.zeros((words.docs, len(self.vocabulary)), bool)
        held[owner, word] = True
        order = np.argsort(word, kind="stable")
        first = np.searchsorted(word[order], np.arange(len(self.vocabulary) + 1))

        def places(phrase: Phrase) -> np.ndarray:
            ids = np.searchsorted(self.vocabulary, phrase.words)
            by_rarity = np.argsort(self.rarity[ids], kind="stable")
            rarest = order[first[ids[by_rarity[0]]]:first[ids[by_rarity[0]] + 1]]
            rarest = rarest[held[owner[rarest]][:, ids].all(1)]
            start, doc = spots[rarest] - by_rarity[0], owner[rarest]
            fits = (start >= words.word_at[doc]) & (start + len(ids) <= words.word_at[doc + 1])
            start = start[fits]
            for k in by_rarity[1:]:
                start = start[words.hashes[start + k] == phrase.words[k]]
            return start

        for licence in self.known:
            start = places(licence.phrases[0])
            doc = np.searchsorted(words.word_at, start, "right") - 1
            origin = start - licence.phrases[0].at
            for phrase in licence.phrases[1:]:
                if not len(start):
                    break
                other = places(phrase)
                slack = int(SLACK * len(licence.text))
                # The first such phrase of the same document that isn't too far ahead of its place.
                low = np.maximum(origin + phrase.at - slack, words.word_at[doc])
                k = np.searchsorted(other, low)
                near = np.append(other, np.iinfo(np.int64).max)[k] <= np.minimum(origin + phrase.at + slack, words.word_at[doc + 1] - 1)
                start, doc, origin = start[near], doc[near], origin[near]
            if len(start):
                yield licence, origin, doc


def wording(licence: Licence, words: Words, origin: int, doc: int) -> float:
    """Share of a licence's word triples that stand where its text would be."""
    if licence.text is None:
        return 1.0
    slack = int(SLACK * len(licence.text))
    low, high = max(origin - slack, words.word_at[doc]), min(origin + len(licence.text) + slack, words.word_at[doc + 1])
    return float(np.isin(_triples(licence.text), _triples(words.hashes[low:high])).mean())


def count_words(documents: DataFrame, index: PhraseIndex) -> None:
    """Sets in how many documents each word of the index occurs."""
    size = len(index.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                _, owner, word = index.look_up(words)
                total += np.bincount(np.unique(owner * size + word) % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["word", "n"])

    # a row for each word of the phrases, whatever the number of documents
    for r in documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        index.rarity[r["word"]] = r["n"]


def scan(documents: DataFrame, least_wording: float = LEAST_WORDING) -> DataFrame:
    """Licence statements and licence texts in documents (doc_id, text).

    One row per document: doc_id, n_words, n_base (places of base phrases),
    first_word and last_word (their smallest and largest start, counted in words;
    null without one), base_labels and labels (distinct, sorted, comma-joined;
    empty without one), score (the largest share of a licence's wording that was
    found, 0 to 1) and places (label, start and wording of everything found; a
    text that lacks its beginning starts at the document's first word). Null texts
    are empty; words are letters and digits, A-Z in lower case. Repeated rows are
    reported each; other columns are ignored.
    """
    index = PhraseIndex(licences())
    count_words(documents, index)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("base", pa.bool_()), ("wording", pa.float64())]))
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                places: list[list[dict]] = [[] for _ in range(words.docs)]
                for licence, origins, docs in index.starts(words):
                    for origin, doc in zip(origins.tolist(), docs.tolist()):
                        share = wording(licence, words, origin, doc)
                        if licence.text is None or share >= least_wording:
                            places[doc].append({"label": licence.label, "start": max(origin - int(words.word_at[doc]), 0),
                                                "base": licence.base, "wording": share})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first, words.docs), pa.array(words.counts.astype(np.int64)),
                     pa.array(places, kind)], names=["doc_id", "n_words", "places"])

    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_words long, places array<struct<label:string,start:long,base:boolean,wording:double>>")
    base = F.filter("places", lambda p: p["base"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["start"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["wording"])), F.lit(0.0)).alias("score"), "places")
