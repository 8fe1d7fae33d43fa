"""Language-model scores against plain counts, and held-out likelihood, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import language_model

SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("frequent", [1 << 17, 5])
def test_base_score_is_exact_and_model_beats_it(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    after = {w: rng.sample(vocabulary, 3) for w in vocabulary}
    rows = [(0, None, "a"), (1, "", "a"), (2, " New Words only ", "a"), (3, "W1 w1\nÉ é", None)]
    for i in range(4, 300):
        text = [rng.choice(vocabulary)]
        for _ in range(rng.randrange(60)):
            text.append(rng.choice(after[text[-1]]))
        rows.append((i, " ".join(text), "a"))
    tokens = {i: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + [None] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 2 for w in ws)
    total = sum(counts.values())
    got = language_model.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 4 == 2, bits=1 << 21).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 4 == 2, len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-6
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)  # log scores: less negative is better


def test_empty(spark):
    assert language_model.score_documents(spark.createDataFrame([], SCHEMA), F.lit(False), bits=1 << 20).count() == 0


@pytest.mark.parametrize("bits", [1 << 30, 1 << 20])
def test_filter_grows_with_the_words(spark, bits):
    """Unseen words score as unseen however many words were seen, with the filter whole or dealt out."""
    texts = spark.range(400).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.concat(
        F.when(F.col("id") % 40 == 0, "new").otherwise("w"), (F.col("id") * 1000 + i).cast("string"))), " ").alias("text"))
    got = language_model.score_documents(texts, F.col("doc_id") % 40 == 0, bits=bits).filter("held_out").collect()
    assert len(got) == 10
    for r in got:
        assert r.n_known == 1 and abs(r.score - r.base_score) < 0.01 * abs(r.base_score)


def test_pairs_seen_once_count(spark):
    text = " ".join(f"w{i}" for i in range(50))
    got = language_model.score_documents(spark.createDataFrame([(1, text, "a"), (2, text, "a")], SCHEMA), F.col("doc_id") == 2).filter("held_out").first()
    weight, single = language_model.PAIR_WEIGHT, 1.5 / (51 + 0.5 * 52)  # every word and every pair was seen once
    assert abs(got.score - 51 * math.log10((1 - weight) * single + weight)) < 1e-6


def test_no_stored_row_grows_with_the_number_of_documents(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "new_run_folder", lambda spark, purpose: str(tmp_path / purpose))
    texts = spark.range(500).select(F.col("id").alias("doc_id"), F.format_string("a b w%d", "id").alias("text"))
    assert language_model.score_documents(texts, F.lit(False), bits=0).count() == 500
    largest = spark.read.parquet(str(tmp_path / "token-slices")).agg(F.max(F.length("tokens"))).first()[0]
    assert largest == 4 * 8  # a text's words and its end, 8 bytes each


def test_misses_and_frequent_words_take_few_probes(monkeypatch):
    # Made-up n-grams; half of them are in the filter, at levels of up to 40.
    grams = np.arange(1, 60_001, dtype=np.uint64)
    held, levels = grams[:30_000], np.r_[np.full(100, 40), np.ones(29_900)].astype(np.uint8)
    data = language_model.fill(held, levels)
    read = []
    plain = language_model.CountFilter._set
    monkeypatch.setattr(language_model.CountFilter, "_set", lambda self, at: read.append(len(at)) or plain(self, at))
    found = language_model.CountFilter(data).levels(grams)
    assert (found[:30_000] >= levels).all() and (found[30_000:] == 0).mean() > 0.99
    assert sum(read) < 1.1 * (4 * levels.sum(dtype=int) + 60_000)
    model = language_model.CountFilter(data, held[:100])
    read.clear()
    assert (model.levels(grams) == found).all() and (model.levels(held[:100]) == found[:100]).all()
    assert sum(read) < 1.1 * (4 * 29_900 + 60_000)
