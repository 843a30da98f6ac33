"""Token ids, token files and packing: exact round trips."""

import itertools
import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardflow.llm import packing, token_files
from wardflow.llm.queries import tokenizer_json
from wardflow.llm.tokens import WordEncoder
from wardflow.session import fresh_dir

FILES = {"byte_bpe_50k.json": True, "word_bpe_49k.json": False}
ODD = [None, "", " ", "a  b", " a b ", "a \n b", "x\x1cy z", "don't they'll 'tis", "é ́x", "İstanbul ΑΣ", "日本 語",
       "a<|endoftext|>b <|endoftext|>", "½ x² 12 345", "a'.s b", "\x85 q\x85 r", "foo.'s #'s", "\0abc \0 x\0y a.\nB", "long " * 6000]


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_whole_texts(name):
    encoder, rng = WordEncoder(tokenizer_json(name), FILES[name]), random.Random(1)
    signs = " \n\t\r\0\x0b\x1c\x85  aB'sS.,é1²ñ́語<|#_"
    texts = ODD[1:] + ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    for text in texts:
        assert encoder.encode(text) == array("I", encoder.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def test_planes_round_trip():
    for n in (0, 1, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 7):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert np.array_equal(token_files.from_planes(token_files.to_planes(ids)), ids)


def test_token_files_round_trip(spark, monkeypatch):
    rows = [(3 * i - 20, t) for i, t in enumerate(ODD * 3)]
    docs = spark.createDataFrame(random.Random(3).sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(docs, path, tokenizer_json("byte_bpe_50k.json"))
    start = 0
    for row, (doc, text) in zip(token_files.read_tokens(spark, path).orderBy("doc_id").collect(), rows, strict=True):
        ids = plain_ids("byte_bpe_50k.json", text) + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(docs, path, tokenizer_json("byte_bpe_50k.json"))
    assert token_files.read_tokens(spark, path).isEmpty()
    assert packing.pack(packing.token_pieces(docs, tokenizer_json("word_bpe_49k.json"))).isEmpty()


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(8)
    rows = [(i, "word " * rng.choice([1, 3, 50, 400, 900, 2500])) for i in range(300)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer_json("word_bpe_49k.json"))
    found = packing.pack(pieces, group_rows=40).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) // 4 and r.start == 4096 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, bytes(r.ids)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    for doc, text in rows:
        ids = b"".join(p for _, p in sorted(texts[doc]))
        assert zlib.crc32(ids) == zlib.crc32(np.array(plain_ids("word_bpe_49k.json", text) + [1], "<u4").tobytes())
    gaps = []   # plain best fit, longest first, needs no fewer sequences
    for length in sorted((r.length for r in found), reverse=True):
        best = min((g for g in gaps if g >= length), default=None)
        if best is not None:
            gaps.remove(best)
        gaps.append((4096 if best is None else best) - length)
    assert len(sequences) <= len(gaps)


def test_sums_of_the_lengths_left():
    rng = np.random.default_rng(3)
    left = rng.random(41) < 0.4
    left[0] = False
    sums = packing.LengthSums(left)
    for gone in [None, *rng.permutation(np.flatnonzero(left)).tolist()]:
        if gone:
            sums.remove(gone)
            left[gone] = False
        for k, found in ((2, sums.pairs), (3, sums.triples)):
            totals = [sum(c) for c in itertools.product(np.flatnonzero(left).tolist(), repeat=k)]
            assert found.tolist() == [totals.count(s) for s in range(41)]


def test_every_gap_of_three_lengths_is_filled():
    """A gap that only one rare combination fills exactly, among many that don't."""
    lengths = {3000: 1, 500: 1, 401: 1, 195: 1} | {n: 1 for n in range(1098, 1500, 2)}
    plan = packing.plan_sequences(lengths)
    first = plan[plan[:, 3] == plan[plan[:, 0] == 3000][0, 3]]
    assert first[:, 0].sum() == 4096


def test_plans_reach_the_fewest_sequences():
    rng = np.random.default_rng(0)
    lengths, n = np.unique(np.clip(rng.lognormal(6, 1.2, 20000).astype(int), 1, 4096), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), n.tolist())))
    assert (plan[:, 3] + plan[:, 2]).max() == -(-(lengths * n).sum() // 4096)
