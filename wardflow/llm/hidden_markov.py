"""Scoring texts with a hidden Markov language model.

A text is its words, lower-cased, and one end. A fixed number of the most
frequent words have emission probabilities of their own in each latent state;
all other words are one symbol there, shared out by their counts. Baum-Welch
passes gather expected counts over all training texts, partition by partition;
the scaled forward recursion gives a text's exact likelihood.

Frequent words travel as a table of fixed size. The rest of the vocabulary grows
with the corpus and is joined to the texts by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import saved
from wardflow.llm.words import VISIBLE, word_blocks

STATES = 8
FREQUENT = 30_000      # words with emissions of their own, at most
PIECE = 512            # longest piece of a text in training; all pieces are used
START_PIECES = 2000    # about so many pieces, drawn from all texts, fit the first model
START_PASSES = 20
PASSES, LEAST_GAIN = 6, 0.001   # passes over all texts end early once the log likelihood rises by less than this share
CHUNK_TOKENS = 200_000
PRIOR = 50.0           # expected words that each state borrows from the whole corpus
END, RARE = 0, 1       # symbols; frequent words follow


@dataclass
class Model:
    start: np.ndarray      # (states,)
    move: np.ndarray       # (states, states)
    emit: np.ndarray       # (symbols, states)
    log10: float = 0.0     # of expected counts: the log10 probability of their texts


def _columns(ids: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Sequences in chunks, longest first: which they are, and at each step the
    places in `ids` of those that are still running."""
    length = np.diff(at)
    order = np.argsort(-length, kind="stable")
    order = order[length[order] > 0]
    first = 0
    ends = np.cumsum(length[order])
    while first < len(order):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK_TOKENS, "right")))
        mine = order[first:last]
        running = np.searchsorted(-length[mine], -np.arange(length[mine[0]]), "left")
        yield mine, [at[mine[:n]] + t for t, n in enumerate(running)]
        first = last


def log_likelihood(model: Model, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence ids[at[i]:at[i + 1]]."""
    total = np.zeros(len(at) - 1)
    for mine, steps in _columns(ids, at):
        state = None
        for places in steps:
            state = model.start[None] if state is None else state[:len(places)] @ model.move
            state = state * model.emit[ids[places]]
            scale = state.sum(1, keepdims=True)
            state /= scale
            total[mine[:len(places)]] += np.log10(scale[:, 0])
    return total


def expected_counts(model: Model, ids: np.ndarray, at: np.ndarray) -> Model:
    """Baum-Welch: expected starts, moves and emissions over the sequences."""
    found = Model(np.zeros_like(model.start), np.zeros_like(model.move), np.zeros_like(model.emit))
    for _, steps in _columns(ids, at):
        forward, scales = [], []
        for places in steps:
            state = forward[-1][:len(places)] @ model.move if forward else model.start[None]
            state = state * model.emit[ids[places]]
            scales.append(state.sum(1, keepdims=True))
            found.log10 += float(np.log10(scales[-1]).sum())
            forward.append(state / scales[-1])
        share = [np.zeros(0)] * len(steps)
        after = np.ones((0, len(model.start)))
        for t in range(len(steps) - 1, -1, -1):
            back = np.ones_like(forward[t])
            back[:len(after)] = after
            share[t] = forward[t] * back
            if t:
                weighted = model.emit[ids[steps[t]]] * back / scales[t]
                found.move += forward[t - 1][:len(weighted)].T @ weighted
                after = weighted @ model.move.T
        found.start += share[0].sum(0)
        symbols, weights = ids[np.concatenate(steps)], np.concatenate(share)
        for k in range(len(model.start)):
            found.emit[:, k] += np.bincount(symbols, weights=weights[:, k], minlength=len(model.emit))
    found.move *= model.move
    return found


def updated(counts: Model, common: np.ndarray) -> Model:
    """The model that fits expected counts; `common` are the symbols' overall shares."""
    emit = counts.emit + PRIOR * common[:, None]
    move = counts.move + 0.1
    return Model((counts.start + 0.1) / (counts.start + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def first_model(ids: np.ndarray, at: np.ndarray, common: np.ndarray, states: int, passes: int) -> Model:
    """A model fitted on a few pieces; it starts with a state for each of some of them."""
    random = np.random.default_rng(3)
    emit = np.repeat(common[:, None], states, axis=1)
    filled = np.flatnonzero(np.diff(at) > 20)
    for k, i in enumerate(random.permutation(filled)[:states]):
        seen = np.bincount(ids[at[i]:at[i + 1]], minlength=len(common))
        emit[:, k] = 0.5 * emit[:, k] + 0.5 * seen / seen.sum()
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.02 / states) + 0.98 * np.eye(states), emit)
    for _ in range(passes):
        model = updated(expected_counts(model, ids, at), common)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: (word, n), with words as 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.concatenate([w.hashes for w in word_blocks(batch.column("text"), VISIBLE)] or [np.zeros(0, np.uint64)])
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame, most: int) -> int:
    """A count that at most `most` words reach, from the number of words at each
    sixteenth of a doubling: a few hundred rows for any corpus."""
    level = F.floor(F.log2("n") * 16).alias("level")
    room, least = most, 1 << 62
    for row in counts.groupBy(level).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n")).orderBy(F.desc("level")).collect():
        room -= row["words"]
        if room < 0:
            break
        least = row["n"]
    return least


def _pieces(column: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols in a column of binaries, and where sequences of at most `longest` start."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    parts = [np.frombuffer(b, np.uint16) for b in column.to_pylist()]
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.unique(np.concatenate([ends, *[np.arange(a, a + n, longest) for a, n in zip(ends, sizes) if n > longest]]))
    return np.concatenate(parts or [np.zeros(0, np.uint16)]), cuts


def score_texts(documents: DataFrame, states: int = STATES, frequent: int = FREQUENT, passes: int = PASSES) -> DataFrame:
    """Scores documents (doc_id, text, learn); those with `learn` true are learned from.

    One row per document: doc_id, n_tokens (words and the end), n_known (tokens
    that occur in training), train_tokens (tokens in training), base_score (log10
    probability by smoothed token counts alone) and score (log10 probability by
    the hidden Markov model). Null texts are empty: they have an end only.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    counts = saved(count_words(docs.where("learn")), "words")
    size = counts.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    ends = docs.where("learn").count()
    tokens, kinds = size["tokens"] + ends, size["words"] + (ends > 0)
    top = counts.where(F.col("n") >= _least_count(counts, frequent)).toArrow()
    words = np.asarray(top.column("word")).astype(np.int64)
    n = np.asarray(top.column("n")).astype(np.int64)
    by_hash = np.argsort(words)
    words, n = words[by_hash], n[by_hash]
    rare_tokens, rare_kinds = int(size["tokens"] - n.sum()), int(size["words"] - len(n))
    table = spark.sparkContext.broadcast((words, np.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))))
    end_score = float(np.log10((ends + 0.5) / (tokens + 0.5 * (kinds + 1))))
    common = np.concatenate([[ends + 0.5, rare_tokens + 0.5], n + 0.5])
    common /= common.sum()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, scores = table.value
        for batch in batches:
            for found in word_blocks(batch.column("text"), VISIBLE):
                hashes = found.hashes.view(np.int64)
                place = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                known = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
                ids = np.full(len(hashes) + found.docs, END, np.uint16)
                ids[np.arange(len(hashes)) + found.doc_of_word()] = np.where(known, place + 2, RARE)
                base = np.concatenate([[0], np.cumsum(np.where(known, scores[place] if len(words) else 0, 0))])
                rare = np.concatenate([[0], np.cumsum(~known)])[found.word_at]
                at = (found.word_at + np.arange(found.docs + 1)) * 2
                data = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(found.first, found.docs), batch.column("learn").slice(found.first, found.docs),
                     pa.array(base[found.word_at[1:]] - base[found.word_at[:-1]]),
                     pa.array([data[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~known]))],
                    names=["doc_id", "learn", "base", "ids", "rare"])

    numbered = saved(docs.mapInArrow(number, "doc_id long, learn boolean, base double, ids binary, rare array<long>"), "symbols")
    training = numbered.where("learn").select("ids")

    # Every piece of every text is as likely to be drawn, by the hash of its place.
    last = F.floor((F.length("ids") - 1) / (2 * PIECE))
    pieces = training.agg(F.sum(last + 1)).first()[0] or 0
    drawn = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 << 40)) < int(START_PIECES / max(pieces, 1) * (1 << 40))
    sample = (numbered.where("learn").select("doc_id", "ids", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).where(drawn)
              .select(F.substring("ids", (F.col("piece") * 2 * PIECE + 1).cast("int"), F.lit(2 * PIECE)).alias("ids")).toArrow())
    model = first_model(*_pieces(sample.column("ids"), PIECE), common, states, START_PASSES if sample.num_rows else 0)
    likely = -np.inf
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for i in range(0, batch.num_rows, 2000):
                    counts = expected_counts(shared.value, *_pieces(batch.column("ids").slice(i, 2000), PIECE))
                    flat = np.concatenate([counts.start[None], counts.move, counts.emit, np.full((1, states), counts.log10)])
                    total = flat if total is None else total + flat
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(states), len(total))), pa.array(np.tile(np.arange(len(total)), states)),
                                                  pa.array(total.T.ravel())], names=["state", "row", "n"])

        # states x symbols sums, whatever the size of the corpus
        sums = training.mapInArrow(expect, "state long, row long, n double").groupBy("state", "row").agg(F.sum("n").alias("n")).toArrow()
        if not sums.num_rows:
            break
        flat = np.zeros((2 + states + len(common), states))
        flat[np.asarray(sums.column("row")), np.asarray(sums.column("state"))] = np.asarray(sums.column("n"))
        model = updated(Model(flat[0], flat[1:1 + states], flat[1 + states:-1]), common)
        before, likely = likely, float(flat[-1, 0])
        if likely - before < LEAST_GAIN * abs(likely):
            break
    final = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def likelihood(ids: pa.Array) -> pa.Array:
        parts = [log_likelihood(final.value, *_pieces(ids.slice(i, 2000), 1 << 62)) for i in range(0, len(ids), 2000)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]))

    rare = (numbered.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("doc_id").agg(
                F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"),
                F.count(F.lit(1)).alias("rare")))
    in_base = float(np.log10(tokens + 0.5 * (kinds + 1)))
    in_rare = float(np.log10(rare_tokens + 0.5 * (rare_kinds + 1)))
    logs, many = F.coalesce("logs", F.lit(0.0)), F.coalesce("rare", F.lit(0))
    scored = numbered.select("doc_id", "base", (F.length("ids") / 2).cast("long").alias("n_tokens"), likelihood("ids").alias("path"))
    return (scored.join(rare, "doc_id", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_tokens") - many + F.coalesce("known", F.lit(0)) - (0 if ends else 1)).cast("long").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + end_score + logs - many * in_base).alias("base_score"),
                    (F.col("path") + logs - many * in_rare).alias("score")))
