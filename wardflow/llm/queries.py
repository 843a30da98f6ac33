"""The operators applied to the tables of a data folder, one function a job."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from wardflow.llm import (
    decontaminate,
    embedding_dedup,
    hidden_markov,
    language_id,
    licenses,
    order_minhash,
    packing,
    quality_trees,
    ranked_search,
    shards,
    token_files,
    whitening,
)
from wardflow.llm.frames import saved
from wardflow.session import fresh_dir


_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Sends this package's modules to the executors, once in an application, so
    that their Python workers find them wherever the job was started."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = Path(__file__).parents[1]
        path = Path(tempfile.mkdtemp(prefix="wardflow-")) / "wardflow-modules.zip"
        with zipfile.ZipFile(path, "w") as modules:
            for file in package.rglob("*.py"):
                modules.write(file, file.relative_to(package.parent))
        context.addPyFile(str(path))
        _sent.add(context.applicationId)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of a data folder; from here on the executors know this package."""
    send_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by its id alone, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition from `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label linked by cosine 0.98 or more, with their groups."""
    return embedding_dedup.embedding_groups(read_table(spark, root, "embeddings"), 0.98)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near-duplicates; the first of each class is kept."""
    return order_minhash.near_duplicates(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fold in three is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    found = language_id.identifier(docs, language_id.fit(docs.where("not held_out")))
    return (docs.select("doc_id", "held_out", found("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one fold in five is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = (read_table(spark, root, "labels").where(_fold(5) != 0)
              .select("doc_id", F.col("quality").alias("label")))
    score = quality_trees.scorer(docs, quality_trees.fit(docs, labels))
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ids of every document to token files and sums up what they hold."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, root, "documents"), path, tokenizer_json("byte_bpe_50k.json"))
    return (token_files.read_tokens(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places the token pieces of every document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"), tokenizer_json("word_bpe_49k.json"))
    pieces = saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan(read_table(spark, root, "documents")).drop("places")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, a row for each document and item."""
    return decontaminate.leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; one fold in five is never learned from."""
    scores = hidden_markov.score_texts(read_table(spark, root, "documents").select("doc_id", "text", (_fold(5) != 1).alias("learn")))
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), *scores.columns[1:])


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents to 24 shards of nearly equal bytes and sums up what they hold."""
    docs, path = read_table(spark, root, "documents"), fresh_dir(spark, "shards")
    shards.write_shards(docs, path)
    kept = StructType([f for f in docs.schema if f.name != "shard"]).add("shard", IntegerType())
    text = F.coalesce("text", F.lit(""))
    found = shards.read_shards(spark.read.schema(kept).parquet(path), "doc_id",
                               (F.octet_length(text) + shards.ROW_BYTES).cast("long").alias("size"),
                               F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector's coordinates along the 16 strongest directions, a row for each."""
    found = whitening.whiten(read_table(spark, root, "embeddings"), 16)
    return (found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = ranked_search.build_index(read_table(spark, root, "documents"))
    return ranked_search.search(index, read_table(spark, root, "benchmark"), 50)
