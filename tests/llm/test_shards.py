"""Shards of equal bytes: balance, whole groups and gapless places."""

from collections import Counter

import numpy as np
import pytest

from wardflow.llm.shards import differenced, read_shards, write_shards


@pytest.mark.parametrize("n,shards", [(0, 4), (1, 4), (3, 4), (50, 4), (2000, 24)])
def test_differencing(n, shards):
    sizes = np.random.default_rng(n).integers(8, 5000, n)
    at = differenced(sizes, shards)
    sums = np.bincount(at, sizes, shards)
    assert len(at) == n and (not n or at.min() >= 0 and at.max() < shards)
    if n >= 50:
        assert sums.max() - sums.min() < sizes.max() / 10
    if n <= shards:
        assert len(set(at.tolist())) == n


def test_differencing_by_hand():
    """8, 7, 6, 5, 4: the differences 1, 1 and 4, then 0 and 4, leave 16 against 14."""
    sums = np.bincount(differenced(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4], 2)
    assert sorted(sums) == [14, 16]


@pytest.mark.parametrize("bundles", [2, 512])
def test_shards_hold_every_row(spark, tmp_path, bundles):
    rng = np.random.default_rng(8)
    texts = ["é" * int(k) for k in rng.integers(0, 400, 3000)] + ["copied " * 5] * 900 + [None] * 30 + ["long " * 20000]
    rows = [(i, t, i % 7, "old", "old") for i, t in enumerate(texts)] + [(None, "no id", 0, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string, item string").repartition(5)
    write_shards(docs, str(tmp_path / "s"), 6, bundles)
    found = read_shards(spark.read.parquet(str(tmp_path / "s"))).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    homes, places, sizes = {}, {}, Counter()
    for r in found:
        homes.setdefault(r.text, set()).add(r.shard)
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 8
    assert all(len(s) == 1 for s in homes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) - min(sizes.values()) < sum(sizes.values()) * (0.001 if bundles == 512 else 0.2)


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_shards(docs, str(tmp_path / "s"))
    schema = "doc_id long, text string, shard int"
    assert read_shards(spark.read.schema(schema).parquet(str(tmp_path / "s"))).isEmpty()
