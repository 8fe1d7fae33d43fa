"""Near copies against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillstar.llm import near_copies

SCHEMA = "doc_id long, text string, lang string"


def sample_rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    passage = [word() for _ in range(60)]
    for base in range(12):
        text = [word() for _ in range(rng.choice([3, 6, 9, 14, 30, 120, 400]))]
        if base % 3 == 0:
            text += passage
        for _ in range(9):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, len(text) // 40, len(text) // 25])):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = copy[: max(1, int(len(copy) * rng.uniform(0.8, 1)))]
            rows.append((len(rows), rng.choice([" ", "\n", " \t"]).join(copy), "en"))
    rows += [(900, None, None), (901, "", "x"), (902, "  \n", "x"), (903, "One Two", "x"), (904, "one  two", "x"), (905, "one two", "x")]
    rng.shuffle(rows)
    return rows


def brute(rows, n, percent):
    sets = {}
    for i, text, _ in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("n", "percent", "block"), [(4, 85, 1500), (5, 80, 3)])
def test_near_copies_match_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "SKETCH_BLOCK", 2 * block)
    monkeypatch.setattr(near_copies, "COMMON", block // 3 + 2)  # with small blocks, common segments are passed on in parts
    rows = sample_rows()
    got = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4), n, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, n, percent)


def test_one_of_each_and_empty(spark):
    rows = sample_rows()
    expected = {i for i, (_, c) in brute(rows, 5, 80).items() if i == c}
    kept = near_copies.one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang"] and {r.doc_id for r in kept.collect()} == expected
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_keep_links_and_part_documents_that_share_a_passage():
    rng = np.random.default_rng(5)
    shared, rows, sets = rng.integers(0, 2**63, 150, np.uint64), [], []
    for i in range(40):
        own = rng.integers(0, 2**63, 150, np.uint64)
        for _ in range(2):  # a copy with 10 of 300 n-grams changed
            own = np.r_[rng.integers(0, 2**63, 10, np.uint64), own[10:]]
            sets.append(np.unique(np.r_[shared, own]))
            rows.append((len(rows), len(sets[-1]), near_copies.sketch(sets[-1])))
    found = {tuple(sorted(p)) for p in near_copies.possible_links(rows, 80)}
    assert found == {(i, i + 1) for i in range(0, 80, 2)}
