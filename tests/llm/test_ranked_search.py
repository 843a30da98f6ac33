"""Ranked search against a plain scan that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from wardflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, most):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, words = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = {}
    for item_id in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, counts in held:
            m = 50 + 50 * sum(counts.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in wanted if t in counts)
            if score > 0:
                scores.append((-score, -1 if doc_id is None else doc_id, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:most], 1):
            out[item_id, rank] = (doc_id, -score)
    return out


@pytest.mark.parametrize("block_words,opened,query_words", [(2_000_000, 64, 1_000_000), (4000, 3, 40)])
def test_matches_a_plain_scan(spark, monkeypatch, block_words, opened, query_words):
    for name, value in (("BLOCK_WORDS", block_words), ("OPENED", opened), ("QUERY_WORDS", query_words)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(900)] + ["été", "Ça", "İx", "ab9", "naïve"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 7 % 1201, " ".join(rng.choices(words, odds, k=rng.choice([3, 30, 80])))) for i in range(1200)]
    docs += [(2000 + i, docs[5][1]) for i in range(150)]   # copies: equal scores go by id
    docs += [(3000, None), (3001, ""), (3002, " ?! "), (3003, "W1, w1.W2\n" * 3000), (None, docs[5][1]), (3004, "Été\x00w3"), (3004, "Été\x00w3")]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for k in range(12)]
    items += [(20, docs[5][1]), (21, None), (22, "unheard of"), (None, "w7 w8"), (23, "w9"), (23, "w9 W10")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as terms", "0 as rank").repartition(7)
    index = ranked_search.build_index(table)
    assert index.count() == 7
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as term"), 50).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == plain_search(docs, items, 50)


def test_nothing_to_find(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert ranked_search.search(ranked_search.build_index(none), items).isEmpty()
    index = ranked_search.build_index(some)
    assert ranked_search.search(index, items.where("item_id = 'b'")).isEmpty()
    assert [tuple(r) for r in ranked_search.search(index, items).collect()] == [("a", 1, 1, 287 * 333333)]
