"""Language and quality models: held-out accuracy and odd texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardflow.llm import language_id, quality_trees
from wardflow.llm.queries import document_languages, document_quality
from wardflow.llm.words import text_blocks


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, data_dir("sf0.01")).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_code_lengths_follow_the_definition():
    """Bits of a text by plain recursion over counted contexts."""
    rng = random.Random(2)
    texts = {"aa": "".join(rng.choice("abcd ") for _ in range(3000)), "bb": "".join(rng.choice("abxy ") for _ in range(3000))}
    lang, gram, n = [], [], []
    counts = {}
    for name, text in texts.items():
        data = ("   " + text).encode()
        found = Counter(data[i:i + 4] for i in range(len(data) - 3))
        counts[name] = [Counter() for _ in range(4)]
        for g, k in found.items():
            lang.append(name)
            gram.append(int.from_bytes(g, "big"))
            n.append(k)
            for order in range(4):
                counts[name][order][g[3 - order:]] += k
    trees = language_id.ContextTrees(np.array(lang), np.array(gram), np.array(n), least_share=0)

    def cost(name, before, byte, order):
        if order < 0:
            return 1 / 256
        context = before[len(before) - order:]
        seen = {g: k for g, k in counts[name][order].items() if g[:-1] == context}
        if not seen:
            return cost(name, before, byte, order - 1)
        total = sum(seen.values()) + len(seen)
        mine = seen.get(context + bytes([byte]))
        return mine / total if mine else len(seen) / total * cost(name, before, byte, order - 1)

    for text in ("abxy dab", "a", "zzq", "bad cab yx"):
        (_, data, at), = text_blocks(pa.array([text]))
        padded = b"   " + text.encode()
        expected = [sum(-math.log2(cost(name, padded[i:i + 3], padded[i + 3], 3)) for i in range(len(text))) for name in trees.langs]
        assert np.allclose(trees.code_lengths(data, at)[0], expected, rtol=1e-5)


def test_texts_without_letters_or_model(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et la souris", "fr"), (3, None, "en"), (4, "", None), (5, "12 !?", "fr"),
            (6, "ж", None), (7, "the dog " * 20000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identifier(docs, language_id.fit(docs))
    got = {r.doc_id: r.found for r in docs.select("doc_id", found("text").alias("found")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert got[3].score == 0 and got[6].lang in ("en", "fr") and all(0 <= g.score <= 1 for g in got.values())
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.fit(unlabelled) is None
    nothing = language_id.identifier(docs, None)
    assert {r.found.lang for r in docs.select(nothing("text").alias("found")).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, data_dir("sf0.01")).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95


def test_forest_learns_and_walks_like_single_trees():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 5))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] < 0)).astype(float)
    forest = quality_trees.fit_forest(x, y)
    p = forest.predict(x)
    assert ((p > 0.5) == y).mean() > 0.98
    for row in range(20):
        total = forest.base
        for t in range(len(forest.feature)):
            node = 0
            while node < forest.feature.shape[1]:
                node = 2 * node + (2 if x[row, forest.feature[t, node]] > forest.border[t, node] else 1)
            total += forest.leaf[t, node - forest.feature.shape[1]]
        assert math.isclose(p[row], 1 / (1 + math.exp(-total)), rel_tol=1e-9)


def test_quality_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "fine words here."), (4, "$$$")], "doc_id long, text string")
    for labels in ([], [(3, None)], [(3, 1)], [(3, 1), (4, 0)]):
        forest = quality_trees.fit(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        scores = [r.s for r in docs.select(quality_trees.scorer(docs, forest)("text").alias("s")).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
