"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics are cut into at most 64 bins; each tree splits where the summed
gradients gain most. The fitted trees are complete and lie in flat arrays, so a
batch of documents walks all of them level by level in numpy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import drawn
from wardflow.llm.words import word_blocks

FIT_ROWS = 20_000    # labelled rows that the trees are fitted on at most
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2

#: Kinds of bytes whose shares are statistics: a name and the bytes.
BYTE_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "blank": b" \t", "line end": b"\n\r", "full stop": b".", "comma": b",", "strong mark": b"!?", "colon": b":;",
    "quote": b"'\"`-", "bracket": b"()[]{}<>", "symbol": b"#$%&*@^~", "bar": b"|", "operator": b"=+/\\_",
}
_KIND = np.full(256, len(BYTE_KINDS))
for _k, _bytes in enumerate(BYTE_KINDS.values()):
    _KIND[list(_bytes)] = _k
_KIND[128:] = len(BYTE_KINDS) + 1
_KINDS = len(BYTE_KINDS) + 2
_LINE = np.ones(256, bool)
_LINE[[10, 13]] = False


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; null and empty texts get zeros."""
    rows = []
    for words, lines in zip(word_blocks(texts), word_blocks(texts, _LINE)):
        docs, size = words.docs, np.diff(words.text_at)
        owner = np.repeat(np.arange(docs), size)
        kinds = np.bincount(owner * _KINDS + _KIND[words.data], minlength=docs * _KINDS).reshape(docs, _KINDS)
        n, length = words.counts, words.ends - words.starts
        of_word = words.doc_of_word()
        per = lambda values: np.bincount(of_word, weights=values, minlength=docs) / np.maximum(n, 1)
        seen = words.hashes ^ (of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        distinct = np.bincount(of_word[np.unique(seen, return_index=True)[1]], minlength=docs)
        of_line = lines.doc_of_word()
        seen = lines.hashes ^ (of_line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        different = np.bincount(of_line[np.unique(seen, return_index=True)[1]], minlength=docs)
        mean = per(length)
        rows.append(np.column_stack([
            kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(n), mean,
            np.sqrt(np.maximum(per(length ** 2) - mean ** 2, 0)), per(length <= 3), distinct / np.maximum(n, 1),
            different / np.maximum(lines.counts, 1), np.log1p(size / np.maximum(lines.counts, 1))]))
    return np.concatenate(rows or [np.zeros((0, _KINDS + 8))])


@dataclass
class Forest:
    """Complete trees in arrays: node k of a tree has the children 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray    # (trees, inner nodes)
    border: np.ndarray     # a value above it goes to the right
    leaf: np.ndarray       # (trees, leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), int)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.border[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(1)))


def fit_forest(x: np.ndarray, label: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Boosts trees on the logistic loss; rows of one label only give a constant."""
    borders = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(b, x[:, f], "left") for f, b in enumerate(borders)], axis=1)
    cells = binned + np.arange(x.shape[1]) * BINS
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(x), base)
    inner = 2 ** depth - 1
    out = Forest(base, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = label - p, p * (1 - p)
        node = np.zeros(len(x), int)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            at = ((node - first)[:, None] * (x.shape[1] * BINS) + cells).ravel()
            sums = [np.bincount(at, weights=np.repeat(v, x.shape[1]), minlength=nodes * x.shape[1] * BINS)
                    .reshape(nodes, x.shape[1], BINS) for v in (slope, bend)]
            left, whole = [np.cumsum(s, axis=2) for s in sums], [s.sum(2, keepdims=True) for s in sums]
            right = [w - v for w, v in zip(whole, left)]
            gain = (left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1) - whole[0] ** 2 / (whole[1] + 1))
            gain[(left[1] < 1) | (right[1] < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            cut = np.full(nodes, BINS)
            for k in range(nodes):
                f, b = divmod(int(best[k]), BINS)
                out.feature[t, first + k] = f
                if gain[k, f, b] > 1e-6 and b < len(borders[f]):
                    out.border[t, first + k], cut[k] = borders[f][b], b
            mine = node - first
            node = 2 * node + 1 + (binned[np.arange(len(x)), out.feature[t, node]] > cut[mine])
        sums = [np.bincount(node - inner, weights=v, minlength=inner + 1) for v in (slope, bend)]
        out.leaf[t] = RATE * sums[0] / (sums[1] + 1)
        score += out.leaf[t, node - inner]
    return out


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = FIT_ROWS) -> Forest | None:
    """Trees from documents (doc_id, text) and labels (doc_id, label 0 or 1).

    At most `most_rows` labelled documents are used, picked by the hash of their
    id; rows with a null label are left out. None if nothing is labelled.
    """
    chosen = drawn(labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label")), "doc_id", most_rows)

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    # `chosen` has a fixed size at most, so the texts stay where they are.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", F.arrow_udf(measure, "array<double>")("text").alias("x")).toArrow())
    if not rows.num_rows:
        return None
    x = np.asarray(rows.column("x").combine_chunks().flatten()).reshape(rows.num_rows, -1)
    return fit_forest(x, np.asarray(rows.column("label")))


def scorer(documents: DataFrame, forest: Forest | None) -> Callable[[str], Column]:
    """A column function text -> probability of label 1; 0.5 without a forest.

    Null and empty texts are scored like any text, by their zero statistics.
    """
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.full(len(texts), 0.5))
        x = statistics(texts)
        return pa.array(np.concatenate([shared.value.predict(x[i:i + 1024]) for i in range(0, len(x), 1024)] or [np.zeros(0)]))

    return F.arrow_udf(score, "double")
