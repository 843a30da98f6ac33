"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text is a sequence of five-word shingles, each labelled with its occurrence.
A sketch samples the few shingles with the smallest hashes and keeps them in
text order, so texts share a sketch only if they share those shingles in that
order. Texts that share a sketch are aligned shingle by shingle; two texts are
near-duplicates if the aligned part makes up at least `similarity` of all their
shingles: aligned / (shingles of a + shingles of b - aligned).

Short texts have too few shingles for sampling. They are aligned if they share
one of their rarest shingles, which all near-duplicates do (prefix filter).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import by_tile, components, in_tiles, join_spread, likely_among, runs, saved
from wardflow.llm.words import Words, mix, word_blocks

SHINGLE = 5
SKETCHES = 24
SAMPLED = 6        # shingles in a sketch: two texts with similarity s share one with probability s**6
SHORT = 64         # most shingles of a short text
TILE_ROWS = 1024
RARITY_SLOTS = 2**20
_STEP = np.uint64(0xD6E8FEB86659FD93)
_AGAIN = np.uint64(0xA0761D6478BD642F)


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingles of a block's texts in order, and where each
    text's begin. A text of fewer words than a shingle is one shingle."""
    counts = words.counts
    last = np.repeat(words.word_at[1:], counts)
    n, total = len(words.hashes), np.zeros(len(words.hashes), np.uint64)
    for j in range(size):
        part = words.hashes[j:].copy()
        part[np.arange(j, n) >= last[:n - j] if j else slice(0, 0)] = 0
        total[:n - j] = total[:n - j] * _STEP + part
        total[n - j:] *= _STEP
    whole = np.arange(n) + size <= last
    whole[words.word_at[:-1][counts > 0]] = True
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(made)])
    grams = mix(total[whole])
    # A shingle's second and later occurrences in a text become values of their own.
    tagged = grams ^ mix(np.repeat(np.arange(words.docs, dtype=np.uint64), made) * _AGAIN)
    order = np.argsort(tagged)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = tagged[order[1:]] == tagged[order[:-1]]
    repeated = order[same[1:] | same[:-1]]
    if len(repeated):
        repeated = repeated[np.lexsort((repeated, tagged[repeated]))]
        value = tagged[repeated]
        new = np.concatenate([[True], value[1:] != value[:-1]])
        rank = np.arange(len(value)) - np.maximum.accumulate(np.where(new, np.arange(len(value)), 0))
        grams[repeated] += rank.astype(np.uint64) * _AGAIN
    return grams, at


def sketch(grams: np.ndarray, at: np.ndarray, sketches: int = SKETCHES, sampled: int = SAMPLED) -> np.ndarray:
    """A matrix (texts, sketches) of sketch values; texts without shingles get zeros."""
    made = np.diff(at)
    doc = np.repeat(np.arange(len(made)), made)
    out = np.zeros((len(made), sketches), np.uint64)
    full = np.uint64(2**32 - 1)
    # About 24 shingles of a text lie under its limit, and the smallest ones are among them.
    limit = np.where(made <= 40, full, (24 / np.maximum(made, 1) * 2**32)).astype(np.uint64)[doc]
    need = np.minimum(made, sampled)
    multipliers = np.random.default_rng(11).integers(1, 2**63, sketches, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for k, multiplier in enumerate(multipliers):
        hashed = (grams * multiplier) >> np.uint64(32)
        low = np.flatnonzero(hashed <= limit)
        if (np.bincount(doc[low], minlength=len(made)) < need).any():
            low = np.arange(len(grams))
        order = low[np.argsort((doc[low].astype(np.uint64) << np.uint64(32)) | hashed[low], kind="stable")]
        owner = doc[order]
        first = np.searchsorted(owner, np.arange(len(made)))
        chosen = order[np.arange(len(order)) - first[owner] < sampled]
        chosen.sort()  # back into text order
        owner = doc[chosen]
        first = np.searchsorted(owner, np.arange(len(made)))
        rank = np.arange(len(chosen)) - first[owner]
        value = np.zeros(len(made), np.uint64)
        for j in range(sampled):
            here = chosen[rank == j]
            value[doc[here]] = mix(value[doc[here]] * _STEP + grams[here])
        out[:, k] = mix(value + multiplier)
    return out


def rarest(short: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles (doc_id, key) of texts (doc_id, shingles).

    Of n shingles, two similar texts share at least similarity * n, so they can't
    differ in all of the n - similarity * n + 1 that come first in an order that
    holds for all texts. Here rare ones come first, so that few other texts share
    them. Shingles are counted in a fixed number of slots: one that shares its slot
    with others only comes later in the order.
    """
    slot = F.pmod("key", F.lit(RARITY_SLOTS)).cast("int").alias("slot")
    table = short.select(F.explode("shingles").alias("key")).groupBy(slot).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(RARITY_SLOTS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    shared = short.sparkSession.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            grams, made = np.asarray(lists.flatten()), np.asarray(pc.list_value_length(lists)).astype(np.int64)
            doc = np.repeat(np.arange(len(made)), made)
            order = np.lexsort((grams, shared.value[grams % RARITY_SLOTS], doc))
            rank = np.arange(len(order)) - (np.cumsum(made) - made)[doc]
            chosen = order[rank <= (made - np.ceil(similarity * made - 1e-9))[doc]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc[chosen])), pa.array(grams[chosen])],
                                             names=["doc_id", "key"])

    return short.mapInArrow(pick, "doc_id long, key long")


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> int:
    """Length of the longest common order of two sequences of distinct shingles.

    Only matches in the band that a pair of this similarity can use are taken:
    more than (1-s)/(1+s) of both lengths can't be unaligned.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - similarity) / (1 + similarity) * (len(a) + len(b)) + 1
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    if len(j) < 2 or (np.diff(j) > 0).all():
        return len(j)
    ends: list[int] = []
    for x in j.tolist():
        k = bisect_left(ends, x)
        ends[k:k + 1] = [x]
    return len(ends)


def _similar_in_tile(grams: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray,
                     similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect every text to the texts similar to it, over a tile.

    Goes from text to text: each is held against the texts not reached yet, by
    the number of common shingles first and by alignment if that can suffice.
    """
    made = np.diff(at)
    _, ids = np.unique(grams, return_inverse=True)
    side = np.zeros((2, len(made)), bool)
    side[0, left] = side[1, right] = True
    open_ = np.ones(len(made), bool)
    marked = np.zeros(ids.max() + 1 if len(ids) else 0, np.int64)
    doc = np.repeat(np.arange(len(made)), made)
    for start in range(len(made)):
        if not open_[start]:
            continue
        queue = [start]
        open_[start] = False
        while queue:
            here = queue.pop()
            rest = np.flatnonzero(open_ & ((side[0, here] & side[1]) | (side[1, here] & side[0])))
            if not len(rest):
                continue
            mine = ids[at[here]:at[here + 1]]
            marked[mine] = 1
            if 4 * made[rest].sum() < len(ids):
                common = np.array([marked[ids[at[r]:at[r + 1]]].sum() for r in rest])
            else:
                common = np.bincount(doc, weights=marked[ids], minlength=len(made))[rest]
            marked[mine] = 0
            both = made[rest] + made[here]
            for other in rest[common >= similarity * (both - common) - 1e-9].tolist():
                n = aligned(grams[at[here]:at[here + 1]], grams[at[other]:at[other + 1]], similarity)
                if n >= similarity * (made[here] + made[other] - n) - 1e-9:
                    yield here, other
                    open_[other] = False
                    queue.append(other)


def near_duplicates(documents: DataFrame, similarity: float = 0.8, sketches: int = SKETCHES,
                    sampled: int = SAMPLED, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Classes of near-duplicate texts among documents (doc_id, text).

    One row per document: doc_id, class_id (smallest doc_id reachable over
    near-duplicate pairs) and kept (doc_id = class_id). Texts with the same
    words are one text here: case of A-Z, punctuation and spacing don't count.
    Null, empty and wordless texts are alone in their classes. doc_id is unique.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                grams, at = shingles(words)
                keys = sketch(grams, at, sketches, sampled)
                place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.word_at[:-1], words.counts).astype(np.uint64)
                prints = []
                for salt in (1, 2):
                    total = np.zeros(len(place) + 1, np.uint64)
                    np.cumsum(mix(words.hashes + mix(place * _STEP + np.uint64(salt))), out=total[1:])
                    prints.append((total[words.word_at[1:]] - total[words.word_at[:-1]]).astype(np.int64))
                wordless = words.counts == 0
                made = np.diff(at)
                long = made > SHORT
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(long * sketches)]), pa.int32()),
                                                 pa.array(keys[long].ravel().astype(np.int64)))
                # Texts that are not short themselves may be similar to short ones.
                short = made * similarity <= SHORT + 1e-9
                few = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(made * short)]), pa.int32()),
                                               pa.array(grams[np.repeat(short, made)].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first, words.docs), pa.array(prints[0], mask=wordless),
                     pa.array(prints[1], mask=wordless), lists, few], names=["doc_id", "print_a", "print_b", "keys", "shingles"])

    signed = saved(rows.mapInArrow(sign, "doc_id long, print_a long, print_b long, keys array<long>, shingles array<long>"),
                   "sketches")
    copies = (signed.where("print_a is not null").groupBy("print_a", "print_b")
              .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    copies = saved(copies, "copies")
    texts = saved(signed.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                  .select("doc_id", "keys", "shingles"), "texts")
    keys = texts.select("doc_id", F.explode("keys").alias("key"))
    # Each key names one of its texts as the hub; texts sharing any key end up in one candidate group.
    hubs = saved(keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1"), "hubs")
    stars = (join_spread(keys, hubs, ["key"]).where("doc_id <> hub")
             .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    groups = components(stars)
    # Each rare shingle makes a group of its own: joined groups would grow along chains of common phrases.
    rare = saved(rarest(texts.where("size(shingles) > 0").select("doc_id", "shingles"), similarity), "rare-shingles")
    common = saved(rare.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common-shingles")
    alike = saved(join_spread(rare, common, ["key"]).select("doc_id", F.col("key").alias("component")), "short-groups")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for tile in runs(batches, ["component", "tile_a", "tile_b"]):
            ids, block = (np.asarray(tile.column(c)) for c in ("doc_id", "block"))
            parts = [shingles(w) for w in word_blocks(tile.column("text"))]
            grams = np.concatenate([p[0] for p in parts])
            at = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
            left, right = (np.flatnonzero(block == tile.column(c)[0].as_py()) for c in ("tile_a", "tile_b"))
            for p, q in _similar_in_tile(grams, at, left, right, similarity):
                a.append(ids[p])
                b.append(ids[q])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    members = (groups.select(F.col("id").alias("doc_id"), "component")
               .unionAll(groups.select("component", "component").distinct()).unionAll(alike))
    tiles = by_tile(in_tiles(members, "component", "doc_id", tile_rows)
                    .join(likely_among(rows, members.select("doc_id"), "doc_id"), "doc_id"), "component")
    linked = components(tiles.mapInArrow(verify, "a long, b long"))
    classes = saved(copies.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left")
                    .select("print_a", "print_b", "n", F.coalesce("component", "first_id").alias("class_id")), "classes")
    worded = join_spread(signed.where("print_a is not null").select("doc_id", "print_a", "print_b"), classes,
                         ["print_a", "print_b"])
    return (worded.select("doc_id", "class_id")
            .unionAll(signed.where("print_a is null").select("doc_id", F.col("doc_id").alias("class_id")))
            .withColumn("kept", F.expr("doc_id = class_id")))
