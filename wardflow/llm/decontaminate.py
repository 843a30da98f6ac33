"""Benchmark items found in documents, with a few edits allowed.

Of k + 1 pieces of an item with up to k edits, at least one is without any. All
pieces are searched for at once with one automaton; around each hit the item's
edit distance is worked out with bit-parallel columns (Myers). Pieces needn't
cover an item: an opening or ending that many items share is left out, or each of
its places in a text would have to be compared with all of them.
Texts are compared by their words in lower case with single spaces between.
Short items are found only as they are, from one word's start to another's end.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tokens import texts_of

CHARS_PER_EDIT = 20        # an item of n characters may have n // 20 edits
LEAST_WORDS = 8            # shorter items with edits can't be told from ordinary language
CROWD = 8                  # an opening is shared if more than this many items have it
LEAST_PIECE = 10           # characters a piece keeps when shared text is left out
BLOCK_CHARS = 4_000_000    # characters of items that are searched for at once

_WORD = re.compile(r"[^\W_]+")


def plain(text: str) -> str:
    return " ".join(_WORD.findall(text.lower()))


def shared_openings(texts: list[str], crowd: int = CROWD) -> dict[str, int]:
    """For each different text, how many of its first characters more than `crowd` of them share."""
    order = sorted(set(texts))
    common = [len(os.path.commonprefix(pair)) for pair in zip(order, order[crowd:])]
    return {text: max(common[max(0, i - crowd):i + 1], default=0) for i, text in enumerate(order)}


def closest(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of `item` to any part of `text`, and where the first such part ends."""
    equal: dict[str, int] = {}
    for i, c in enumerate(item):
        equal[c] = equal.get(c, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        match = equal.get(c, 0)
        same = (((match & up) + up) ^ up) | match | down
        more, less = down | (every & ~(same | up)), up & same
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
        more, less = more << 1 & every, less << 1 & every
        up, down = less | (every & ~(same | more)), more & same
        if distance < best[0]:
            best = (distance, at)
    return best


class ItemIndex:
    """An automaton over the pieces of items."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT):
        self.items, pieces = [], {}
        opening = shared_openings([text for _, text in items])
        ending = shared_openings([text[::-1] for _, text in items])
        for item_id, text in items:
            words = len(text.split())
            edits = len(text) // chars_per_edit if words >= LEAST_WORDS else 0
            # What only this item says, with shared text beside it where that is too short.
            least = min(len(text), LEAST_PIECE * (edits + 1)) if edits else len(text)
            first = min(opening[text], len(text) - least)
            last = max(len(text) - ending[text[::-1]], first + least)
            cuts = [first + (last - first) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item_id, text, edits, words))
        self.pieces = pieces
        self.automaton = None

    def find(self, text: str) -> list[dict]:
        """Items in a plain text: item_id, edits, the character where the best match ends
        and the item's number of words."""
        if self.automaton is None:   # built where it is used; it doesn't travel
            self.automaton = ahocorasick.Automaton()
            for piece, places in self.pieces.items():
                self.automaton.add_word(piece, places)
            self.automaton.make_automaton()
        found: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for last, places in self.automaton.iter(text):
            for k, end in places:
                _, item, edits, words = self.items[k]
                start = last + 1 - end
                if (k in found and found[k][0] == 0) or tried.get(k) == start:
                    continue
                tried[k] = start
                if words < LEAST_WORDS and (text[start - 1:start] or " ") + (text[last + 1:last + 2] or " ") != "  ":
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[k] = (0, start + len(item))
                    continue
                low = max(0, start - edits)
                distance, at = closest(item, text[low:start + len(item) + edits])
                if distance <= edits and distance < found.get(k, (edits + 1,))[0]:
                    found[k] = (distance, low + at)
        return [{"item_id": self.items[k][0], "edits": d, "end": at, "words": self.items[k][3]} for k, (d, at) in sorted(found.items())]


def finder(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Column:
    """A column with the benchmark items (item_id, text) found in the column `text`:
    an array of item_id, edits, end and words, the item's number of words.

    Items are taken in blocks of a bounded size, each with its own automaton, so
    a benchmark may be of any length. Items of fewer than eight words are found
    without edits only; the shortest may be ordinary language, which `words` helps
    to tell. Null and wordless items are left out; a null text holds no item.
    Repeated items are all reported.
    """
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    context = benchmark.sparkSession.sparkContext
    columns = []
    for block in range(blocks):
        rows = (benchmark.where("text is not null and item_id is not null")
                .where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect())
        items = [(r["item_id"], plain(r["text"])) for r in rows]
        columns.append(_searcher(context.broadcast(ItemIndex([i for i in items if i[1]])))("text"))
    return F.concat(*columns)


def _searcher(index):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64()), ("end", pa.int64()),
                               ("words", pa.int64())]))

    @F.arrow_udf("array<struct<item_id:long,edits:long,end:long,words:long>>")
    def search(texts: pa.Array) -> pa.Array:
        items = index.value
        return pa.array([items.find(plain(t)) if items.items else [] for t in texts_of(texts)], kind)

    return search


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items in documents: doc_id, item_id, edits, end and words,
    one row for each document and item found there; clean documents have none."""
    return (documents.select("doc_id", finder(benchmark).alias("found"))
            .select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*"))
