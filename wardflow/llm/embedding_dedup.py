"""Near-duplicate vectors by product quantisation with an exact rerank.

Unit vectors are dealt to the nearest of a few coarse centroids (inverted
lists); what is left of each vector is coded by subspace. A vector also visits
every other list in which a partner could lie. Table lookups over the codes
rule out most pairs and the exact cosine decides the rest.

Nothing is lost on the way: vectors with cosine >= t lie within r = sqrt(2-2t).
A vector at distance more than r from the plane between two centroids has no
partner beyond it, and a code's distance is wrong by its stored error at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import by_tile, components, drawn, in_tiles, join_spread, runs, saved, smallest_reachable

SAMPLE_ROWS = 8192      # vectors that centroids and codes are fitted on
LIST_ROWS = 16384       # vectors a list should hold
MOST_LISTS = 1024
SUBSPACES, CODES = 8, 32
TILE_ROWS = 1024


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)


def _kmeans(x: np.ndarray, k: int, turns: int = 12) -> np.ndarray:
    """Up to k centres; starts from rows spread evenly over the sample."""
    centres = np.unique(x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)], axis=0)
    for _ in range(turns):
        home = _nearest(x, centres)
        size = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


class Quantiser:
    """Coarse centroids and the codebooks of the residuals' subspaces."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.width = sample.shape[1]
        self.part = -(-self.width // SUBSPACES)
        self.coarse = _kmeans(sample, lists)
        rest = self._split(sample - self.coarse[_nearest(sample, self.coarse)])
        self.books = [_kmeans(rest[:, s], CODES) for s in range(SUBSPACES)]

    def _split(self, x: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(x), SUBSPACES * self.part))
        wide[:, :x.shape[1]] = x
        return wide.reshape(len(x), SUBSPACES, self.part)

    def fit_width(self, x: np.ndarray) -> np.ndarray:
        """Vectors of another length, padded with zeros or folded, for choosing lists."""
        out = np.zeros((len(x), self.width))
        out[:, :min(self.width, x.shape[1])] = x[:, :self.width]
        return out

    def lists(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and a matrix of all lists it has to visit."""
        square = (x ** 2).sum(1)[:, None] + (self.coarse ** 2).sum(1) - 2 * x @ self.coarse.T
        home = np.argmin(square, axis=1)
        apart = np.sqrt(((self.coarse[home][:, None] - self.coarse[None]) ** 2).sum(2))
        to_plane = (square - square[np.arange(len(x)), home][:, None]) / np.maximum(2 * apart, 1e-12)
        return home, to_plane <= reach

    def encode(self, x: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals against one centroid and the error of each."""
        rest = self._split(x - self.coarse[at])
        codes = np.stack([_nearest(rest[:, s], self.books[s]) for s in range(SUBSPACES)], axis=1)
        near = np.stack([self.books[s][codes[:, s]] for s in range(SUBSPACES)], axis=1)
        return codes, np.sqrt(((rest - near) ** 2).sum((1, 2)))

    def distances(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances of vectors to coded vectors, added up from tables."""
        rest = self._split(x - self.coarse[at])
        total = np.zeros((len(x), len(codes)), np.float32)
        for s, book in enumerate(self.books):
            table = ((rest[:, s][:, None] - book[None]) ** 2).sum(2).astype(np.float32)
            total += table[:, codes[:, s]]
        return np.sqrt(np.maximum(total, 0))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def embedding_groups(vectors: DataFrame, threshold: float = 0.98, sample_rows: int = SAMPLE_ROWS,
                     list_rows: int = LIST_ROWS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Groups vectors (vec_id, embedding, label) linked by cosine >= threshold.

    Only vectors of the same length and the same non-null label are compared.
    One row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id = component_id).
    A vector that is null, empty, zero, or holds a null or non-finite value has
    no links, nor has one without a label; equal vectors are compared once and
    counted in full. vec_id is unique; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = saved(rows.withColumn("print", F.when(usable, F.xxhash64("label", "embedding"))), "vectors")
    distinct = (rows.where("print is not null").groupBy("print", "label", "embedding")
                .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    distinct = saved(distinct, "vectors")
    count = distinct.count()
    # A fixed number of rows, chosen by the hash of the id, fits the quantiser.
    sample = drawn(distinct, "vec_id", sample_rows).select("embedding").toPandas()["embedding"]
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    width = sample.map(len).mode()[0]
    fit = _unit(np.stack([np.asarray(v, np.float64) for v in sample if len(v) == width]))
    model = spark.sparkContext.broadcast(Quantiser(fit, min(MOST_LISTS, -(-count // list_rows))))
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("embedding").value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                home, visits = model.value.lists(model.value.fit_width(_unit(_matrix(part.column("embedding")))), reach)
                # A pair of lists is looked through in the later one only.
                row, at = np.nonzero(visits & (np.arange(visits.shape[1]) >= home[:, None]))
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [out.column("vec_id"), out.column("embedding"), out.column("label"), out.column("copies"),
                     pa.array(np.full(len(row), length), pa.int32()), pa.array(at, pa.int32()),
                     pa.array(home[row] == at)],
                    names=["vec_id", "embedding", "label", "copies", "length", "list", "home"])

    label_type = distinct.schema["label"].dataType.simpleString()
    dealt = distinct.select("vec_id", "embedding", "label", "copies").mapInArrow(
        deal, f"vec_id long, embedding {distinct.schema['embedding'].dataType.simpleString()}, label {label_type}, "
              "copies long, length int, list int, home boolean")
    dealt = saved(dealt.withColumn("bucket", F.xxhash64("label", "length", "list")).drop("length"), "dealt")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["bucket", "tile_a", "tile_b"]):
            tile = tile.combine_chunks()
            ids, copies, home, block, at = (np.asarray(tile.column(c)) for c in ("vec_id", "copies", "home", "block", "list"))
            x = _unit(_matrix(tile.column("embedding")))
            left, right = (np.flatnonzero(block == tile.column(c)[0].as_py()) for c in ("tile_a", "tile_b"))
            same = tile.column("tile_a")[0] == tile.column("tile_b")[0]
            coded = model.value.fit_width(x)
            codes, error = model.value.encode(coded, at[0])
            links, found = np.zeros(len(ids), np.int64), []
            for i in range(0, len(left), 256):
                mine = left[i:i + 256]
                near = model.value.distances(coded[mine], at[0], codes[right]) <= reach + error[right] + 1e-3
                near &= home[mine][:, None] | home[right][None]
                if same:
                    near &= mine[:, None] < right[None]
                a, b = np.nonzero(near)
                for j in range(0, len(a), 1 << 16):
                    p, q = mine[a[j:j + (1 << 16)]], right[b[j:j + (1 << 16)]]
                    ok = np.einsum("ij,ij->i", x[p], x[q]) >= threshold
                    found.append((p[ok], q[ok]))
            p, q = (np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            root = smallest_reachable(len(ids), p, q)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[root[some]])],
                                             names=["vec_id", "links", "other"])

    tiles = by_tile(in_tiles(dealt, "bucket", "vec_id", tile_rows), "bucket")
    found = saved(tiles.mapInArrow(link, "vec_id long, links long, other long"), "links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(totals, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
               .select("print", "label", "embedding", F.col("copies").alias("n"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    compared = join_spread(rows.where("print is not null"), saved(classes, "classes"), ["print", "label", "embedding"])
    alone = rows.where("print is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                               F.col("vec_id").alias("component_id"))
    return (compared.select("vec_id", "n_links", "component_id").unionAll(alone)
            .withColumn("kept", F.expr("vec_id = component_id")))
