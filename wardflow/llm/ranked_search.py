"""Ranked search over an index of quadtrees.

An index holds one tree for each block of documents. It spans a grid with a row
for each term, frequent terms first, and a column for each document; a point is a
term in a document and weighs the term's impact there. Each cell knows the largest
impact inside it, and only cells with points are stored: four bits for each cell
say which of its quarters are there. Cells of 32 x 32 list their points.

A query follows the rows of all its terms down the tree at once. A range of
documents can't score more than its cells' largest impacts allow, so the most
promising ranges are opened first, until no other can reach the best found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardflow.llm.frames import saved
from wardflow.llm.words import word_blocks

BLOCK_WORDS = 2_000_000     # a tree's documents have about so many words
QUERY_WORDS = 1_000_000     # queries searched for at a time have about so many terms
EDGE = 5                    # cells with sides of 2 ** 5 list their points
OPENED = 64                 # ranges opened at a time
NO_ID = -2 ** 63            # stands for a null doc_id
_INDEX = "docs array<long>, terms binary, holders binary, cells binary, largest binary, sizes binary, places binary, impacts binary"
_SET_BITS = np.array([bin(k).count("1") for k in range(16)])


def _spread(x: np.ndarray) -> np.ndarray:
    """Puts a zero before each of the low 32 bits."""
    x = x.astype(np.uint64)
    for shift in (16, 8, 4, 2, 1):
        kept = np.uint64((2 ** 64 - 1) // (2 ** shift + 1))   # runs of as many bits, every other one
        x = (x | (x << np.uint64(shift))) & kept
    return x


def build_tree(docs: np.ndarray, hashes: np.ndarray, doc_of_word: np.ndarray, scale: np.ndarray) -> dict[str, object]:
    """The tree of documents whose words are given; `scale` weighs their lengths."""
    order = np.argsort(docs, kind="stable")   # ties are broken by id
    place = np.empty(len(docs), np.int64)
    place[order] = np.arange(len(docs))
    terms, row = np.unique(hashes, return_inverse=True)
    pairs, count = np.unique(row.astype(np.int64) * len(docs) + place[doc_of_word], return_counts=True)
    row, column = pairs // len(docs), pairs % len(docs)
    holders = np.bincount(row, minlength=len(terms))
    frequent = np.argsort(-holders, kind="stable")
    rank = np.empty(len(terms), np.int64)
    rank[frequent] = np.arange(len(terms))
    row = rank[row]
    impact = 1_000_000_000 * count // (1000 * count + 20 * scale[order][column])
    side = (1 << EDGE) - 1
    code = (_spread(row >> EDGE) << np.uint64(1) | _spread(column >> EDGE)).astype(np.int64)
    code = code << 2 * EDGE | (row & side) << EDGE | column & side
    order_of_points = np.argsort(code)
    code, impact = code[order_of_points], impact[order_of_points].astype(np.int32)
    places, code = (code & (1 << 2 * EDGE) - 1).astype(np.uint16), code >> 2 * EDGE
    first = np.flatnonzero(np.diff(code, prepend=-1))
    sizes = np.diff(first, append=len(code))
    code, largest = code[first], np.maximum.reduceat(impact, first)
    levels, cells = [largest], []
    while code[-1]:   # up to the cell that holds them all
        first = np.flatnonzero(np.diff(code >> 2, prepend=-1))
        cells.append(np.bitwise_or.reduceat(1 << (code & 3), first).astype(np.uint8))
        code, largest = code[first] >> 2, np.maximum.reduceat(largest, first)
        levels.append(largest)
    return {"docs": docs[order], "terms": terms[frequent], "holders": holders[frequent].astype(np.int32),
            "cells": np.concatenate([*cells[::-1], np.zeros(0, np.uint8)]), "largest": np.concatenate(levels[::-1]),
            "sizes": sizes.astype(np.int32), "places": places, "impacts": impact}


@dataclass
class Best:
    """The best documents found for a query, best first."""

    docs: np.ndarray
    scores: np.ndarray


class Tree:
    """A block's tree, read from its row of the index."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.docs, self.terms, self.largest = row["docs"], row["terms"], row["largest"].astype(np.int64)
        self.by_hash = np.argsort(self.terms)
        self.sorted_terms = self.terms[self.by_hash]
        inner = row["cells"]
        self.cells = inner.astype(np.int64)
        self.child = 1 + np.cumsum(_SET_BITS[inner]) - _SET_BITS[inner]   # cells lie level by level
        start = np.cumsum(row["sizes"], dtype=np.int64) - row["sizes"]
        # A point's cell and place in one number, in ascending order.
        self.points = np.repeat(np.arange(len(start)) << 2 * EDGE, row["sizes"]) | row["places"]
        self.impacts = row["impacts"].astype(np.int64)
        self.depth, cells = 0, 1
        at = 0
        while at < len(inner):
            at, cells, self.depth = at + cells, int(_SET_BITS[inner[at:at + cells]].sum()), self.depth + 1

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The rows of terms; -1 for those that no document here has."""
        at = np.minimum(np.searchsorted(self.sorted_terms, hashes), len(self.terms) - 1)
        return np.where(self.sorted_terms[at] == hashes, self.by_hash[at], -1)

    def search(self, rows: np.ndarray, weights: np.ndarray, most: int, best: Best) -> Best:
        """The best of these documents and of those in `best`."""
        weights, rows = weights[rows >= 0], rows[rows >= 0]
        if not len(rows):
            return best
        side = 1 << EDGE
        # Open ranges: depth, number of the range there, each term's cell (-1: none), highest score.
        depth, number = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cell = np.zeros((1, len(rows)), np.int64)
        bound = np.array([int(weights.sum() * self.largest[0])])
        while len(bound):
            if len(best.docs) == most:
                last = best.scores[-1]
                open_ = bound >= last
                tied = np.flatnonzero(bound == last)   # only a smaller id can win a tie
                open_[tied] = self.docs[number[tied] << (self.depth - depth[tied] + EDGE)] < best.docs[-1]
                depth, number, cell, bound = depth[open_], number[open_], cell[open_], bound[open_]
                if not len(bound):
                    break
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, OPENED - 1)[:OPENED] if len(bound) > OPENED else slice(None)] = True
            at_points = now & (depth == self.depth)
            if at_points.any():
                best = self._scored(number[at_points], cell[at_points], rows, weights, most, best)
            down = now & ~at_points
            parts = [(depth[~now], number[~now], cell[~now], bound[~now])]
            if down.any():
                parent = np.maximum(cell[down], 0)
                mask = np.where(cell[down] >= 0, self.cells[parent], 0)
                lower = (rows >> (self.depth - depth[down] - 1 + EDGE)[:, None]) & 1
                for half in (0, 1):
                    quarter = 2 * lower + half
                    child = self.child[parent] + _SET_BITS[mask & (1 << quarter) - 1]
                    child = np.where(mask >> quarter & 1, child, -1)
                    reach = np.where(child >= 0, self.largest[child], 0) @ weights
                    some = reach > 0
                    parts.append((depth[down][some] + 1, 2 * number[down][some] + half, child[some], reach[some]))
            depth, number, cell, bound = (np.concatenate(column) for column in zip(*parts))
        return best

    def _scored(self, number: np.ndarray, cell: np.ndarray, rows: np.ndarray, weights: np.ndarray, most: int, best: Best) -> Best:
        """Scores all documents of ranges whose cells list their points."""
        which, term = np.nonzero(cell >= 0)
        key = cell[which, term] - len(self.cells) << 2 * EDGE | (rows[term] & (1 << EDGE) - 1) << EDGE
        start, end = np.searchsorted(self.points, key), np.searchsorted(self.points, key + (1 << EDGE))
        size = end - start
        point = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        doc = np.repeat(which << EDGE, size) | self.points[point] & (1 << EDGE) - 1
        gains = np.repeat(weights[term], size) * self.impacts[point]
        scores = np.bincount(doc, gains, len(number) << EDGE).astype(np.int64)   # doubles hold these sums exactly
        found = np.flatnonzero(scores > (best.scores[-1] - 1 if len(best.docs) == most else 0))
        docs = np.concatenate([best.docs, self.docs[(number[found >> EDGE] << EDGE) + (found & (1 << EDGE) - 1)]])
        scores = np.concatenate([best.scores, scores[found]])
        order = np.lexsort((docs, -scores))[:most]
        return Best(docs[order], scores[order])


_TYPES = {"terms": np.uint64, "holders": np.int32, "cells": np.uint8, "largest": np.int32, "sizes": np.int32,
          "places": np.uint16, "impacts": np.int32}


def _row_of(tree: dict) -> pa.RecordBatch:
    columns = [pa.array([tree["docs"]], pa.list_(pa.int64()))] + [pa.array([v.tobytes()], pa.binary()) for k, v in tree.items() if k != "docs"]
    return pa.RecordBatch.from_arrays(columns, names=list(tree))


def build_index(documents: DataFrame) -> DataFrame:
    """Indexes every term of documents (doc_id, text) and returns the stored index.

    Terms are runs of ASCII letters and digits and of all other non-ASCII
    characters, with A-Z lower-cased. Null texts and those without a term hold
    nothing to find; repeated rows are documents of their own; other columns are
    ignored. A text is indexed whole, however long.
    """
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [w.counts for w in word_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array([sum(int((s > 0).sum()) for s in sizes)], pa.int64()),
                                              pa.array([sum(int(s.sum()) for s in sizes)], pa.int64())], names=["docs", "words"])

    held = docs.select("text").mapInArrow(count, "docs long, words long").agg(F.sum("docs"), F.sum("words")).first()
    n_docs, n_words = held[0] or 0, held[1] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, hashes, size = [], [], [], 0

        def tree() -> pa.RecordBatch:
            held = np.concatenate(counts)
            doc, held = np.concatenate(ids)[held > 0], held[held > 0]
            scale = np.array([50 + 50 * n * n_docs // n_words for n in held.tolist()])
            return _row_of(build_tree(doc, np.concatenate(hashes), np.repeat(np.arange(len(doc)), held), scale))

        for batch in batches:
            doc = batch.column("doc_id").to_numpy()
            for words in word_blocks(batch.column("text")):
                ids.append(doc[words.first:words.first + words.docs])
                counts.append(words.counts)
                hashes.append(words.hashes)
                size += len(words.hashes)
                if size >= BLOCK_WORDS:
                    yield tree()
                    ids, counts, hashes, size = [], [], [], 0
        if size:
            yield tree()

    return saved(docs.mapInArrow(build, _INDEX), "search-index")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of an index, or of some of its columns, as arrays."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(name)[row].values.to_numpy() if name == "docs" else
                   np.frombuffer(batch.column(name)[row].as_buffer(), _TYPES[name]) for name in batch.schema.names}


def _search(index: DataFrame, wanted: DataFrame, n_docs: int, most: int) -> DataFrame:
    """The best documents in each task's part of the index for items (item_id, term)."""
    table = wanted.orderBy("item_id").toArrow()
    if not len(table):
        return wanted.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    names = table["item_id"].combine_chunks().dictionary_encode("encode")
    terms = table["term"].to_numpy().view(np.uint64)
    start = np.flatnonzero(np.diff(names.indices.to_numpy(), prepend=-1, append=-1))
    vocabulary = np.unique(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for row in _rows(batches):
            at = np.minimum(np.searchsorted(vocabulary, row["terms"]), len(vocabulary) - 1)
            known = vocabulary[at] == row["terms"]
            total[at[known]] += row["holders"][known]
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "holders"])

    held = index.select("terms", "holders").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders")).toPandas()
    holders = np.zeros(len(vocabulary))
    holders[held.iloc[:, 0].to_numpy(np.int64)] = held.iloc[:, 1]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)[np.searchsorted(vocabulary, terms)]
    sent = wanted.sparkSession.sparkContext.broadcast((names.dictionary, names.indices.to_numpy()[start[:-1]], start, terms, weights))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, items, start, terms, weights = sent.value
        none = np.zeros(0, np.int64)
        best = [Best(none, none)] * len(items)
        for row in _rows(batches):
            tree = Tree(row)
            rows = tree.rows(terms)
            for k, (a, b) in enumerate(zip(start, start[1:])):
                best[k] = tree.search(rows[a:b], weights[a:b], most, best[k])
        for k, found in enumerate(best):
            yield pa.RecordBatch.from_arrays([item_ids.take(pa.array([items[k]] * len(found.docs), pa.int32())), pa.array(found.docs), pa.array(found.scores)],
                                             names=["item_id", "doc_id", "score"])

    return index.mapInArrow(look, f"item_id {wanted.schema['item_id'].dataType.simpleString()}, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The `most` documents of an index that match each item (item_id, text) best.

    Columns: item_id, rank (from 1), doc_id, score. With N documents that have a
    term, df of them holding a term, tf its count in a document and L the mean
    length, a document scores the sum over the item's distinct terms of
    floor(1000 * ln((2N + 2) / (2df + 1))) times the whole part of
    1e9 * tf / (1000 * tf + 20 * m), where m = 50 + 50 * length / L, rounded down.
    Documents without a score above 0 are left out, equal scores go by doc_id.
    Rows that share an item_id, null too, are one item with the terms of all.
    Items are searched for in passes of bounded size, each over the whole index.
    """
    spark = index.sparkSession

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                row = words.doc_of_word() + words.first
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row)), pa.array(words.hashes.view(np.int64))],
                                                 names=["item_id", "term"])

    id_type = items.schema["item_id"].dataType.simpleString()
    wanted = saved(items.select("item_id", "text").mapInArrow(terms_of, f"item_id {id_type}, term long").distinct(), "item-terms")
    passes = -(-wanted.count() // QUERY_WORDS)
    n_docs = index.select(F.sum(F.size("docs"))).first()[0] or 0
    found = [_search(index, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), n_docs, most) for k in range(passes)]
    if not found or not n_docs:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID}L)").alias("doc_id"), "score"))
