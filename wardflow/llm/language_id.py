"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. A byte costs
its code length in the longest known context; a byte not seen there pays the
context's escape probability and is looked up in the next shorter one. The
language that codes a text in the fewest bits is the prediction. Statistics are
frozen after counting, so every cost is known beforehand and a text's code
length is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.words import text_blocks

UNKNOWN = "und"
ORDER = 3
LEAST_SHARE = 2e-5   # contexts rarer than this among a language's bytes are left to shorter ones

#: A-Z count as a-z, all digits as one, and all white space as one.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
_FOLD[9:14] = 32


def _contexts(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The folded bytes and the bytes 1, 2 and 3 before each; texts start after spaces."""
    out = [_FOLD[data]]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 32, np.uint8)
        before[back:] = out[0][:-back]
        for k in range(back):
            edge = at[:-1] + k
            before[edge[edge < len(data)]] = 32
        out.append(before)
    return out


def count_grams(documents: DataFrame) -> DataFrame:
    """Counts of each language's four-byte sequences: (lang, gram, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                found, times = [], []
                texts = batch.column("text").filter(pc.equal(langs, lang))
                for _, data, at in text_blocks(texts):
                    b0, b1, b2, b3 = (b.astype(np.uint32) for b in _contexts(data, at))
                    grams, n = np.unique((b3 << 24) | (b2 << 16) | (b1 << 8) | b0, return_counts=True)
                    found.append(grams)
                    times.append(n)
                grams, place = np.unique(np.concatenate(found or [np.zeros(0, np.uint32)]), return_inverse=True)
                n = np.bincount(place, weights=np.concatenate(times or [np.zeros(0)]), minlength=len(grams))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "gram", "n"])

    return (documents.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class ContextTrees:
    """Code lengths in bits of every byte in every known context, by language."""

    def __init__(self, lang: np.ndarray, gram: np.ndarray, n: np.ndarray, least_share: float = LEAST_SHARE):
        self.langs = sorted(set(lang.tolist()))
        sequence = np.stack([(gram >> (8 * k)) & 255 for k in range(ORDER, -1, -1)], axis=1)
        seen = np.unique(sequence)
        self.size = size = len(seen) + 1   # the last class stands for bytes never seen
        self.classes = np.full(256, size - 1)
        self.classes[seen] = np.arange(size - 1)
        sequence = self.classes[sequence]
        which = np.searchsorted(self.langs, lang)
        known = [np.zeros(1, np.int64)]
        cost = np.full((len(self.langs), 1, size), 1 / 256)
        rows = []
        for order in range(ORDER + 1):
            context = np.zeros(len(gram), np.int64)
            for k in range(ORDER - order, ORDER):
                context = context * size + sequence[:, k]
            tables = []
            for i in range(len(self.langs)):
                mine = which == i
                pair, place = np.unique(context[mine] * size + sequence[mine, -1], return_inverse=True)
                times = np.bincount(place, weights=n[mine])
                at, place = np.unique(pair // size, return_inverse=True)
                total = np.bincount(place, weights=times)
                tables.append((pair, times, at, total, total >= least_share * n[mine].sum()))
            mine = np.unique(np.concatenate([t[2][t[4]] for t in tables]))
            shorter = np.searchsorted(known[-1], mine % size ** max(order - 1, 0)) if order else np.zeros(len(mine), int)
            longer = cost[:, shorter].copy()
            for i, (pair, times, at, total, kept) in enumerate(tables):
                row = np.searchsorted(mine, at[kept])
                counts = np.zeros((len(mine), size))
                inside = np.isin(pair // size, at[kept])
                counts[np.searchsorted(mine, pair[inside] // size), pair[inside] % size] = times[inside]
                kinds = (counts[row] > 0).sum(1)
                whole = (total[kept] + kinds)[:, None]
                longer[i, row] = np.where(counts[row] > 0, counts[row] / whole, kinds[:, None] / whole * longer[i, row])
            known.append(mine)
            cost = longer
            rows.append(cost)
        # Where a context is not known, its row is that of the longest known end of it.
        self.row = np.zeros(1, np.int32)
        first = 0
        for order in range(ORDER + 1):
            if order:
                self.row = np.tile(self.row, size)
            self.row[known[order + 1]] = first + np.arange(len(known[order + 1]))
            first += len(known[order + 1])
        bits = -np.log2(np.concatenate(rows, axis=1))
        self.bits = np.ascontiguousarray(bits.transpose(1, 2, 0).reshape(-1, len(self.langs)), np.float32)

    def code_lengths(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language: (texts, languages)."""
        b0, b1, b2, b3 = (self.classes[b] for b in _contexts(data, at))
        each = self.bits[self.row[(b3 * self.size + b2) * self.size + b1] * self.size + b0]
        total = np.zeros((len(at) - 1, len(self.langs)))
        filled = np.flatnonzero(np.diff(at))
        if len(filled):
            total[filled] = np.add.reduceat(each, at[:-1][filled], axis=0, dtype=np.float64)
        return total


def fit(documents: DataFrame, least_share: float = LEAST_SHARE) -> ContextTrees | None:
    """Trees from the texts (text, lang) of all rows; None if no row has both.

    Four-byte sequences below a tenth of the context limit are dropped before
    they are collected, so what reaches the driver has at most 10 / least_share
    rows a language, however large the input.
    """
    counts = count_grams(documents)
    totals = counts.groupBy("lang").agg((F.sum("n") * least_share / 10).alias("least"))
    table = counts.join(F.broadcast(totals), "lang").where("n >= least").select("lang", "gram", "n").toArrow()
    if not table.num_rows:
        return None
    return ContextTrees(np.array(table.column("lang").to_pylist()), *(np.asarray(table.column(c)) for c in ("gram", "n")),
                        least_share)


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def identifier(documents: DataFrame, trees: ContextTrees | None) -> Callable[[str], Column]:
    """A column function text -> struct(lang, score).

    `score` is the language's share of the likelihood over all languages. A text
    that is null or has no letter is `und` with score 0, as is all text if there
    are no trees. Equal code lengths go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def identify(texts: pa.Array) -> pa.Array:
        trees, langs, scores = shared.value, [], []
        for _, data, at in text_blocks(texts):
            letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
            lettered = np.diff(letters[at]) > 0
            for i in np.flatnonzero(~lettered & (np.diff(at) > 0)):
                lettered[i] = any(c.isalpha() for c in data[at[i]:at[i + 1]].tobytes().decode("utf-8", "replace"))
            if trees is None:
                lettered[:] = False
                best, share = np.zeros(len(lettered), int), np.zeros(len(lettered))
            else:
                bits = trees.code_lengths(data, at)
                best = np.argmin(bits, axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            langs += [trees.langs[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores.append(np.where(lettered, share, 0.0))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                                          names=["lang", "score"])

    return F.arrow_udf(identify, "lang string, score double")
