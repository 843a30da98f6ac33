"""Packing of token pieces into sequences of a fixed length.

Only lengths matter for packing, and there are no more of them than a sequence
has places. So the counts of the lengths are packed, not the pieces: the longest
length left is taken, and the gap behind it is looked up among the sums of one,
two and three lengths that are still available. A combination that fills the gap
exactly is used as often as its lengths last. Where nothing fits exactly, the
longest length that fits is added and the rest is looked up again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardflow.llm.tokens import encoder, texts_of

SEQUENCE = 4096
GROUP_ROWS = 50_000   # pieces that are numbered together


def token_pieces(documents: DataFrame, tokenizer_json: str, end_id: int = 1, longest: int = SEQUENCE) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most `longest` ids.

    Each text is followed by `end_id`; only longer documents are cut. Columns:
    doc_id, piece (from 0), start (the document's ids before it), length and ids
    (binary, unsigned 32-bit). Null texts are empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        with encoder(tokenizer_json, spaced=False) as words:
            for batch in batches:
                rows = []
                texts = texts_of(batch.column("text"))
                for row, (doc, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts), 1):
                    ids = words.encode(text) + end
                    rows += [(doc, k, k * longest, ids[i:i + 4 * longest]) for k, i in enumerate(range(0, len(ids), 4 * longest))]
                    if len(rows) >= 2048 or row == batch.num_rows:
                        docs, piece, start, parts = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                             pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary())],
                            names=["doc_id", "piece", "start", "length", "ids"])
                        rows = []

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


class LengthSums:
    """In how many ways, order counted, two and three of the available lengths add up to each sum."""

    def __init__(self, there: np.ndarray):
        self.there = there.astype(np.int64)
        self.pairs = np.convolve(self.there, self.there)[:len(there)]
        self.triples = np.convolve(self.pairs, self.there)[:len(there)]

    def remove(self, length: int) -> None:
        """Takes out a length that has run out."""
        size = len(self.there)
        self.triples[length:] -= 3 * self.pairs[:size - length]
        if 2 * length < size:
            self.triples[2 * length:] += 3 * self.there[:size - 2 * length]
            self.pairs[2 * length] += 1
        if 3 * length < size:
            self.triples[3 * length] -= 1
        self.pairs[length:] -= 2 * self.there[:size - length]
        self.there[length] = 0


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> np.ndarray:
    """Fills sequences from counts of lengths between 1 and `size`.

    Rows of the result: length, first (its pieces are numbered from 0), times,
    sequence, offset. Piece first + k of the length goes to sequence + k.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sums = LengthSums(left > 0)
    taken = np.zeros(size + 1, np.int64)
    runs, sequence = [], 0

    def fits(lengths: list[int]) -> bool:
        return all(left[x] >= lengths.count(x) for x in set(lengths))

    def complement(gap: int, used: list[int]) -> list[int] | None:
        """One, two or three available lengths with this sum, longest first."""
        if fits(used + [gap]):
            return [gap]
        if sums.pairs[gap]:
            a = np.arange(gap - 1, (gap - 1) // 2, -1)
            for x in a[(left[a] > 0) & (left[gap - a] > 0)].tolist():
                if fits(used + [x, gap - x]):
                    return [x, gap - x]
        if sums.triples[gap]:
            a = np.arange(gap - 2, 0, -1)
            for x in a[(left[a] > 0) & (sums.pairs[gap - a] > 0)].tolist():
                b = np.arange(gap - x - 1, (gap - x - 1) // 2, -1)
                for y in b[(left[b] > 0) & (left[gap - x - b] > 0)].tolist():
                    if fits(used + [x, y, gap - x - y]):
                        return [x, y, gap - x - y]
        return None

    for longest in range(size, 0, -1):
        while left[longest]:
            used, gap = [longest], size - longest
            while gap:
                more = complement(gap, used)
                if more:
                    used += more
                    break
                fitting = np.flatnonzero(left[1:gap + 1]) + 1
                best = next((x for x in fitting[::-1].tolist() if fits(used + [x])), 0)
                if not best:
                    break
                used.append(best)
                gap -= best
            times = min(int(left[x]) // used.count(x) for x in set(used))
            offset = 0
            for x in used:
                runs.append((x, taken[x], times, sequence, offset))
                taken[x] += times
                left[x] -= times
                offset += x
            for x in set(used):
                if not left[x]:
                    sums.remove(x)
            sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Places pieces (doc_id, piece, length and any more) in sequences of `size`.

    Adds sequence_id and offset; every sequence is filled from 0 without gaps.
    (doc_id, piece) is unique and lengths lie between 1 and `size`. Read `pieces`
    from a written table: it is gone through three times.
    """
    sizes = pieces.groupBy("length").count().collect()   # one row for each length: `size` at most
    runs = plan_sequences({r["length"]: r["count"] for r in sizes}, size)
    plan = pieces.sparkSession.sparkContext.broadcast(runs)
    groups = max(1, -(-sum(r["count"] for r in sizes) // group_rows))

    # Pieces of a length are numbered in groups; each group starts after those before it.
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = W.partitionBy("length").orderBy("_group").rowsBetween(W.unboundedPreceding, -1)
    first = (grouped.groupBy("length", "_group").count()
             .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    number = F.row_number().over(W.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        runs = plan.value
        length, rank = np.asarray(length).astype(np.int64), np.asarray(rank).astype(np.int64)
        at = np.searchsorted(runs[:, 0] << 44 | runs[:, 1], length << 44 | rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(runs[at, 3] + rank - runs[at, 1]), pa.array(runs[at, 4])],
                                          names=["sequence_id", "offset"])

    return (grouped.withColumn("_number", number).join(first, ["length", "_group"])
            .withColumn("_place", place(F.col("length"), F.col("_first") + F.col("_number")))
            .select(*[pieces[c] for c in pieces.columns], "_place.sequence_id", "_place.offset"))
