"""A training corpus from raw documents, in stages.

Each stage takes the documents that the one before it kept and returns those it
keeps itself; the last one places their tokens in training sequences. Stages are
written down in the shared work folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import decontaminate, language_id, order_minhash, packing, quality_trees
from wardflow.llm.frames import saved
from wardflow.llm.queries import read_table, tokenizer_json

LEAST_QUALITY = 0.3


def in_a_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter and those that no learned language fits
    clearly better than the others."""
    language = language_id.identifier(docs, language_id.fit(docs))
    return docs.where(language("text")["score"] > 0.5)


def of_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that score below the quality limit; learns from `labels`."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_trees.scorer(docs, quality_trees.fit(docs, labels))
    return docs.where(score("text") >= LEAST_QUALITY)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each class of near-duplicates."""
    kept = order_minhash.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold an item of `benchmark`."""
    return docs.where(F.size(decontaminate.finder(read_table(spark, root, "benchmark"))) == 0)


def in_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every document's token pieces in sequences of 4096 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_json("word_bpe_49k.json"))
    return packing.pack(saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


STAGES = [
    ("language", in_a_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("packing", in_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
