"""Token ids in files of byte planes.

A file is a Parquet table with one row for each chunk of whole documents:

    part, chunk      the writing task and the chunk's number there
    start            ids in the part before this chunk
    doc_ids, sizes   its documents and their numbers of ids: the index
    planes           for each block of 65,536 ids, the lowest, second, third and
                     highest bytes of its ids, each compressed with zstandard

Parts follow each other in ascending doc_id order. The index columns can be read
without the planes, and any chunk can be decoded without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardflow.llm.tokens import encoder, texts_of

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
_FIELDS = "part int, chunk int, start long, doc_ids array<long>, sizes array<long>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of ids (unsigned 32-bit), block by block."""
    packer = zstandard.ZstdCompressor(level=1)
    blocks = (ids[i:i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK_IDS))
    return [packer.compress(np.ascontiguousarray(block[:, k])) for block in blocks for k in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids whose planes these are."""
    reader = zstandard.ZstdDecompressor()
    blocks = []
    for i in range(0, len(planes), 4):
        rows = [np.frombuffer(reader.decompress(p), np.uint8) for p in planes[i:i + 4]]
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks or [np.zeros(0, "<u4")])


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encodes documents (doc_id, text) and writes their ids, each text followed
    by `end_id`, to a new folder. Null texts are empty; doc_id is unique."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        docs, sizes, parts, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), np.uint32)
            values = [[part], [chunk], [start], [docs], [sizes], [to_planes(ids)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)],
                                              names=["part", "chunk", "start", "doc_ids", "sizes", "planes"])

        with encoder(tokenizer_json, spaced=True) as words:
            for batch in batches:
                for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text"))):
                    ids = words.encode(text) + end
                    docs.append(doc)
                    sizes.append(len(ids) // 4)
                    parts.append(ids)
                    held += sizes[-1]
                    if held >= CHUNK_IDS or len(sizes) >= CHUNK_IDS // 64:
                        yield row()
                        chunk, start = chunk + 1, start + held
                        docs, sizes, parts, held = [], [], [], 0
            if docs:
                yield row()

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _FIELDS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: doc_id, start (ids of all documents before
    it), n_tokens and ids (binary, little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(_FIELDS).parquet(path)
    # One row for each writing task, whatever the number of documents.
    ends = files.select("part", (F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("end"))
    parts = ends.groupBy("part").agg(F.max("end").alias("size"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, docs, sizes, planes = (batch.column(c)[row].as_py() for c in ("part", "start", "doc_ids", "sizes", "planes"))
                at = np.concatenate([[0], np.cumsum(sizes)])
                ids = from_planes(planes)
                step = 4096
                for i in range(0, len(docs), step):
                    last = min(i + step, len(docs))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(last - i, part), pa.int32()), pa.array(docs[i:last], pa.int64()),
                         pa.array(start + at[i:last]), pa.array(sizes[i:last], pa.int64()),
                         pa.array([ids[a:b].tobytes() for a, b in zip(at[i:last], at[i + 1:last + 1])], pa.binary())],
                        names=["part", "doc_id", "start", "n_tokens", "ids"])

    found = files.select("part", "start", "doc_ids", "sizes", "planes").mapInArrow(
        decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return (found.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
