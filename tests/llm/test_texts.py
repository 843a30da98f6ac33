"""Chats, licences, benchmark items and language-model scores against plain versions."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import chat, decontaminate, hidden_markov, license_texts, licenses


def test_chats_read_back_as_they_were(spark):
    # Made-up chat turns, full of the template's own markup.
    bits = ["\\", "###", "</turn>", "### Assistant: ", ":", "<", "/turn>", "ok", "\n", "é", " "]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "System", "a:b", None]), "".join(rng.choices(bits, k=rng.randrange(0, 9))) or None)
            for c in range(40) for t in range(rng.randrange(1, 6))]
    rows += [(77, t, "assistant", f"turn {t}") for t in range(3000)] + [(78, None, "user", "x"), (79, 0, "user", "x"), (79, 0, "user", "x")]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    found = {r.conv_id: r for r in chat.digests(chat.render(log)).collect()}
    for conv, turns in itertools.groupby(sorted(rows, key=lambda r: (r[0], *((v is not None, v if v is not None else 0) for v in r[1:]))), key=lambda r: r[0]):
        turns = [(r or "", t or "") for _, _, r, t in turns]
        learned = "".join(t for r, t in turns if r == "assistant")
        row = found.pop(conv)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert not found
    assert chat.digests(chat.render(log.limit(0))).isEmpty()


def test_events_change_the_messages_they_name(spark):
    # Made-up chat events.
    rows = [(1, 1, "user", "hi", None, None), (1, 2, "assistant", "He", "message", None), (1, 3, None, "llo", "delta", 2),
            (1, 4, None, "Good day", "regenerate", 2), (1, 5, None, "!", "delta", 2), (1, 6, "user", "hey", "edit", 1),
            (1, 7, None, "lost", "edit", 99), (2, 1, "user", None, "message", None)]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, event string, target long")
    found = sorted((r.conv_id, r.turn, r.role, r.text) for r in chat.fold_events(log).collect())
    assert found == [(1, 1, "user", "hey"), (1, 2, "assistant", "Good day!"), (2, 1, "user", None)]
    renamed = log.withColumnsRenamed({"event": "kind", "target": "of"}).withColumn("event", F.lit("click"))
    assert sorted((r.conv_id, r.turn, r.role, r.text) for r in chat.fold_events(renamed, "kind", "of").collect()) == found
    with pytest.raises(Exception, match="unknown chat event: click"):
        chat.fold_events(renamed.withColumn("target", F.col("of"))).collect()


def test_licence_phrases_at_all_places(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "all rights reserved. All  Rights\nReserved", "gnu General Public License, version 3", None, "",
             "cc", "rights reserved all", "x " * 50000 + "Released under the MIT License.", "é cc,by é", "allrights reserved", "CC", "by cc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for i, text in enumerate(texts):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        hits = [(k, label) for phrase, label in license_texts.BASE_PHRASES.items() for k in range(len(words))
                if words[k:k + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(hits))
        assert (row.first_word, row.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))
        assert {label for _, label in hits} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found[0].labels == "cc-by,cc-by-nc" and found[7].labels == "mit" and found[7].score == 1
    assert licenses.scan(docs.limit(0)).isEmpty()


def test_licence_texts_and_mentions(spark):
    """Whole, shortened, re-wrapped and edited licence texts are found; mentions aren't."""
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "of", "to", "software", "license", "and", "use", "river", "copy"]) for _ in range(n))
    cases = []
    for label, phrases, text in license_texts.TEXTS:
        words = text.split()
        wrapped = "\n".join(" * " + " ".join(words[i:i + 7]) for i in range(0, len(words), 7))
        edited = list(words)
        edited[-1:] = ["made", "up", "ending"]
        cases += [(label, text), (label, f"/*\n{wrapped}\n */\n{prose(300)}"), (label, prose(200) + " " + " ".join(edited))]
        end = max(text.lower().replace("\n", " ").index(p.lower()) + len(p) for p in phrases)
        cases.append((label, text.replace("\n", " ")[:end + len(text) // 5]))   # the rest is cut off
    mentions = ["The MIT license is short, and the Apache License is long.", "Is the Boost Software License like the ISC license?",
                "It says 'Permission is hereby granted, free of charge', and " + prose(150) + " to deal in the Software without restriction.",
                "redistribution and use in source and binary forms", prose(2000)]
    granted = [("mit", "SPDX-License-Identifier: MIT"), ("bsd", "Free under the 3-clause BSD licence... under the 3-Clause BSD License"),
               ("epl", "made available under the terms of the Eclipse Public License 2.0"), ("isc", "is under an ISC license")]
    rows = [t for _, t in cases + granted] + mentions
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    for i, (label, text) in enumerate(cases + granted):
        assert label in found[i].labels.split(","), (label, text)
    assert [found[len(cases + granted) + i].labels for i in range(len(mentions))] == [""] * len(mentions)
    assert [found[i].score for i in range(0, len(cases), 4)] == [1] * (len(cases) // 4)


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_closest_part_by_full_table():
    rng = random.Random(9)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc ", k=rng.randrange(1, n))) for n in (15, 40))
        distance, end = decontaminate.closest(item, text)
        assert distance == edit_distance_within(item, text) and edit_distance_within(item[::-1], text[:end][::-1]) == distance


def test_benchmark_items_with_edits(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 8)))
    items = [" ".join(word() for _ in range(rng.randrange(9, 40))) for _ in range(30)]
    docs, expected = [], set()
    for i in range(200):
        text = [word() for _ in range(rng.randrange(0, 60))]
        if i % 3 == 0:
            k = rng.randrange(30)
            item = list(items[k])
            for _ in range(rng.randrange(0, len(item) // 20 + 1)):
                item[rng.randrange(len(item))] = "z"
            at = rng.randrange(len(text) + 1)
            text[at:at] = "".join(item).upper().split(" ")
            expected.add((i, k))
        docs.append((i, ", ".join(text)))
    docs += [(900, None), (901, ""), (902, items[0]), (903, items[0])]
    expected |= {(902, 0), (903, 0)}
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short"), (52, items[0])], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    for block in (4_000_000, 500):
        found = table.select("doc_id", decontaminate.finder(benchmark, block).alias("found")).collect()
        assert {(r.doc_id, f.item_id) for r in found for f in r.found} == expected | {(d, 52) for d, k in expected if k == 0}
    assert decontaminate.leaks(table, benchmark.limit(0)).isEmpty()


def test_items_at_the_start_with_a_character_more_or_less():
    item = "one small item of a benchmark that has room for several edits in its many plain words"
    index = decontaminate.ItemIndex([(7, item)])
    for at in range(len(item)):
        for text in (item[:at] + item[at + 1:], item[:at] + "z" + item[at:]):   # made-up damage
            for rest in ("", " and more"):
                assert [(f["item_id"], f["edits"] <= 1) for f in index.find(text + rest)] == [(7, True)]


def test_items_with_a_shared_opening_and_ending():
    """Damaged items are found by what they don't share, and without comparing all of them."""
    rng = random.Random(14)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9)))
    opening, ending = "read the passage below and answer the question that follows it in one word ", " choose one of the answers a b c or d"
    items = [(i, opening + " ".join(word() for _ in range(20)) + ending) for i in range(2000)]
    index = decontaminate.ItemIndex(items)
    tried = []
    closest = decontaminate.closest
    decontaminate.closest = lambda item, text: tried.append(item) or closest(item, text)
    try:
        for k in range(0, 2000, 100):
            text = list(items[k][1])
            for _ in range(len(text) // decontaminate.CHARS_PER_EDIT):
                at = rng.randrange(len(text))
                text[at:at + 1] = rng.choice([[], ["z"], ["z", text[at]]])   # made-up damage, one edit
            text = " ".join(word() for _ in range(300)) + " " + opening + "".join(text)
            found = index.find(text)
            assert k in [f["item_id"] for f in found]
    finally:
        decontaminate.closest = closest
    assert len(tried) < 20 * 40


def test_short_items_at_word_borders(spark):
    items = ["What is the capital of France?", "cat", "the cat sat", "a cat", " ?! "]
    docs = ["So: what is the capital of  FRANCE", "what is the capitol of france", "concat cats, cat", "The cat sat", "the cat sats", "a", None]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = decontaminate.leaks(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.end, r.words) for r in found) == [
        (0, 0, 0, 32, 6), (2, 1, 0, 15, 1), (3, 1, 0, 7, 1), (3, 2, 0, 11, 3), (4, 1, 0, 7, 1)]


def test_sequence_likelihood_sums_over_all_paths():
    rng = np.random.default_rng(4)
    share = lambda *n: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(n))
    model = hidden_markov.Model(share(3), share(3, 3), share(3, 5).T)
    texts = [[0], [1, 2, 4], [3, 3, 1, 0, 2], []]
    at = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    got = hidden_markov.log_likelihood(model, np.array(sum(texts, []), np.uint16), at)
    counts = hidden_markov.expected_counts(model, np.array(sum(texts, []), np.uint16), at)
    moves, emits = np.zeros((3, 3)), np.zeros((5, 3))
    for text, score in zip(texts, got):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = 1.0
            for t, (s, w) in enumerate(zip(path, text)):
                p *= (model.move[path[t - 1], s] if t else model.start[s]) * model.emit[w, s]
            paths[path] = p
        assert math.isclose(10 ** score, sum(paths.values()), rel_tol=1e-9)
        for path, p in paths.items():
            for t, (s, w) in enumerate(zip(path, text)):
                emits[w, s] += p / sum(paths.values())
                if t:
                    moves[path[t - 1], s] += p / sum(paths.values())
    assert np.allclose(counts.move, moves) and np.allclose(counts.emit, emits)


def test_language_model_scores(spark):
    rng = random.Random(5)
    kinds = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=rng.randrange(1, 80))), i % 5 != 1) for i in range(300)]
    rows += [(900, None, True), (901, "", False), (902, "New\x0bwords a1 A1", False), (903, "a1 " * 30000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("word", F.lit("x"))
    found = {r.doc_id: r for r in hidden_markov.score_texts(docs, states=4, frequent=80).collect()}
    split = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if w] + [None]
    seen = Counter(w for _, t, learn in rows if learn for w in split(t))
    total = sum(seen.values())
    for i, text, _ in rows:
        words, row = split(text), found[i]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0
    held_out = [found[i] for i, _, learn in rows[:300] if not learn]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)   # it tells the two kinds apart
    assert hidden_markov.score_texts(docs.limit(0)).isEmpty()
