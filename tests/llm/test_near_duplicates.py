"""Near-duplicate vectors and texts against plain comparisons of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm.embedding_dedup import embedding_groups
from wardflow.llm.frames import components, drawn, join_spread
from wardflow.llm.order_minhash import near_duplicates


def groups(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(300, i) for i in range(301, 340)] + [(5, 5), (7, 3), (3, 7)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert {i: found.get(i, i) for i in ids} == groups(ids, [p for p in links if p[0] != p[1]])


@pytest.mark.parametrize("tile_rows,list_rows", [(1024, 16384), (16, 60)])
def test_vectors_match_all_pairs(spark, tile_rows, list_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    x = (centres[rng.integers(0, 30, 500)] + 0.12 * rng.normal(size=(500, 24))).astype(np.float32)
    x[50:80] = x[50]
    label = rng.integers(0, 3, 500)
    nan = float("nan")
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [nan] * 24, 1), (903, x[50].tolist(), None), (904, [], 1),
           (905, [None] + [1.0] * 23, 1), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, [float("inf")] * 24, 1)]
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, label))] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("list", F.lit("x"))
    found = {r.vec_id: r for r in embedding_groups(table, 0.98, tile_rows=tile_rows, list_rows=list_rows).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b] + [(906, 907)]
    expected = groups([r[0] for r in rows], links)
    assert len(found) == len(rows)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in links) for i in found}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_no_vectors(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()


def shingle_similarity(a, b):
    """Aligned shingles over all shingles, with a full table of common orders."""
    a, b = ([tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))] for t in (a, b))
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1] / (len(a) + len(b) - row[-1])


@pytest.mark.parametrize("tile_rows", [1024, 8])
def test_texts_match_all_pairs(spark, tile_rows):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(30, 120))]
        for edits in (0, 0, 1, 1, 2, 3, 6, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    shared = [rng.choice(words) for _ in range(12)]   # a passage that different texts begin with
    texts += [shared + [rng.choice(words) for _ in range(60)] for _ in range(20)]
    texts += [["one"], ["one"], ["two", "words"], ["a", "b"] * 50, ["a", "b"] * 50 + ["a"]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(500, None), (501, ""), (502, " !? "), (503, rows[0][1].upper().replace(" ", ", ")), (504, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("x"))
    found = {r.doc_id: r for r in near_duplicates(table, tile_rows=tile_rows).collect()}
    links = [(i, j) for i in range(len(texts)) for j in range(i) if shingle_similarity(texts[i], texts[j]) >= 0.8]
    expected = groups([r[0] for r in rows], links + [(0, 503)])
    assert {i: r.class_id for i, r in found.items()} == expected
    assert all(r.kept == (r.doc_id == r.class_id) for r in found.values())


def test_short_texts_match_all_pairs(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for size in [*range(8, 13)] * 12 + [14, 20, 28, 40, 55, 67, 68, 69] * 3:
        base = [rng.choice(words) for _ in range(size)]
        more = rng.choices(words, k=size // 5)
        texts += [base, base + more[:1], more[:1] + base, base[1:], base + more, base[:size // 2] + more[:1] + base[size // 2:]]
    phrase = rng.choices(words, k=7)   # a phrase that different texts begin with
    texts += [phrase + rng.choices(words, k=rng.randrange(1, 4)) for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if set(texts[i]) & set(texts[j]) and shingle_similarity(texts[i], texts[j]) >= 0.8]
    assert found == groups(range(len(texts)), links)


def test_no_texts(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_a_frequent_key(spark, how):
    keys = [1] * 3000 + list(range(2, 1500)) + [7, 7, -1, None]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    counts = rows.where("k > 0").groupBy("k").agg(F.count("*").alias("n"), F.min("i").alias("first"))
    found = sorted(join_spread(rows, counts, ["k"], how).select("i", "first").collect())
    first = {k: keys.index(k) for k in set(keys) if k and k > 0}
    assert found == [(i, first.get(k)) for i, k in enumerate(keys) if how == "left" or k in first]


@pytest.mark.parametrize("rows", [0, 7, 300, 9000])
def test_drawn_rows_have_the_smallest_hashes(spark, rows):
    table = spark.range(5000).select((F.col("id") * 3).alias("k"))
    everything = [r.k for r in table.orderBy(F.xxhash64("k")).collect()]
    assert [r.k for r in drawn(table, "k", rows).collect()] == everything[:rows]
    assert drawn(table.limit(0), "k", rows).isEmpty()
