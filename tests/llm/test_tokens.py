"""Encoders against their libraries, packing and length sums against plain counts, on made-up texts."""

from __future__ import annotations

import base64
import hashlib
import random
import time
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tillstar.llm import bpe, packing, token_counts

TEXTS = [None, "", "  ", " a", "a  ", "a \n b\n", "x  y", "É  z  ", "　 　a", "a   b", "don't I'LL", "<|endoftext|>", "ab" * 300, "🎉" * 40 + " 漢字",
         "\x1c a \x1f\tb", "12 345", "_" * 200, "ΑΣ ΟΔΟΣ", "İstanbul é ́x", "a\x85 b", "ठ ठ", " " * 100, "the cat sat on the mat, unbelievably " * 40]
SCHEMA = "doc_id long, text string, extra int"


def rows():
    return [(i, t, 1) for i, t in enumerate(TEXTS * 2)] + [(None, "lost id", None)]


def library():
    raw = bpe.read_vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    return raw, tiktoken.Encoding("own", pat_str=bpe.BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_round_trips_match_library(spark):
    raw, known = library()
    got = bpe.round_trips(spark.createDataFrame(rows(), SCHEMA), raw).collect()
    assert len(got) == len(rows())
    digest = lambda x: hashlib.sha256(x).hexdigest()
    texts = {i: t or "" for i, t, _ in rows()}
    for r in got:
        ids = known.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids)).encode()), digest(texts[r.doc_id].encode()))


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(0, 2**63, 5000, dtype=np.uint64)
    found = bpe.PerfectHash(keys)
    assert (found.find(keys) == np.arange(5000)).all() and len(found.keys) == 5000
    assert (found.find(keys + np.uint64(1)) == -1).all()


def test_context_limits(spark):
    raw, known = library()
    lengths = [len(known.encode_ordinary(t or "")) for _, t, _ in rows()]
    got = token_counts.context_limits(token_counts.token_lengths(spark.createDataFrame(rows(), SCHEMA), raw)).collect()
    assert sorted(r.context_limit for r in got) == sorted(set(lengths))
    for r in got:
        limit = r.context_limit
        assert (r.documents, r.documents_longer) == (lengths.count(limit), sum(n > limit for n in lengths))
        assert (r.total_tokens, r.kept_tokens) == (sum(lengths), sum(min(n, limit) for n in lengths))
        assert abs(r.quantile - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12


def test_context_limits_that_no_document_has(spark):
    lengths = spark.createDataFrame([(3,), (10,), (10,), (5000,)], "length long")
    got = {r.context_limit: r for r in token_counts.context_limits(lengths, [5, 10, 4096, 8192]).collect()}
    assert sorted(got) == [3, 5, 10, 4096, 5000, 8192]
    assert [(got[x].documents, got[x].documents_longer, got[x].kept_tokens, got[x].lost_tokens) for x in (5, 10, 4096, 8192)] == [
        (0, 3, 18, 5005), (2, 1, 33, 4990), (0, 1, 4119, 904), (0, 0, 5023, 0)]
    assert token_counts.context_limits(lengths.limit(0), [5]).count() == 0


def test_packing_places_every_piece_once(spark):
    raw = bpe.read_vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_str(raw.decode())
    known.encode_special_tokens = True
    got = packing.pack_documents(spark.createDataFrame(rows(), SCHEMA), raw, size=64, with_ids=True).collect()
    texts = {i: known.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in rows()}
    sequences: dict = {}
    for r in got:
        assert r.ids == texts[r.doc_id][r.start : r.start + r.length] and r.start == 64 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in got) == sum(map(len, texts.values()))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_is_near_the_bound():
    rng = random.Random(5)
    counts = np.zeros(4097, np.int64)
    for _ in range(20_000):
        counts[min(4096, int(rng.lognormvariate(6.5, 1)) + 1)] += 1
    plan = packing.Plan(counts, 4096)
    assert plan.sequences <= 1.005 * -(-int((counts * np.arange(4097)).sum()) // 4096)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, bpe.read_vocabulary("word_bpe_49k.json")).count() == 0
    assert token_counts.context_limits(token_counts.token_lengths(empty, library()[0])).count() == 0


def test_very_long_words(spark):
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefghijklmnop") for _ in range(1_000_000))
    began = time.monotonic()
    got = bpe.round_trips(spark.createDataFrame([(1, text, 0)], SCHEMA), bpe.read_vocabulary("byte_bpe_50k.tiktoken")).first()
    assert got.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert time.monotonic() - began < 60
