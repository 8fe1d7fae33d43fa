"""Periodic runs against a search of every stretch and period, on made-up texts."""

from __future__ import annotations

import random

from tillstar.llm import runs

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def plain(words, least, times):
    """Runs by comparing words at every distance, and the words that stay."""
    n, found = len(words), {}
    for q in range(1, n):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(least, times * q):
                found.setdefault((start, end + q - start), q)  # the smallest period comes first
            start = end + 1
    listed = sorted((s, length, q) for (s, length), q in found.items())
    gone = {i for s, length, q in listed for i in range(s + q, s + length)}
    return listed, " ".join(w for i, w in enumerate(words) if i not in gone)


def sample_texts():
    rng = random.Random(6)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a\na\ta a  a a b", "a b " * 500, "é É " * 9 + "é", "x" * 100_000, "a" + " b" * 5000]
    for _ in range(400):
        words = []
        while len(words) < rng.choice([5, 30, 150]):
            unit = [rng.choice("abc" if rng.random() < 0.5 else "abcdefghijkl") for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))]
            words += unit * rng.choice([1, 1, 1, 4, 5, 7]) + unit[: rng.randrange(len(unit))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_match_plain_search(spark, monkeypatch):
    texts = sample_texts()
    df = spark.createDataFrame([(i, t, "mine", None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    for least, times, size in ((6, 4, 4 << 20), (6, 2, 500), (11, 3, 4 << 20)):
        monkeypatch.setattr(runs, "SLICE_BYTES", size)
        got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(df, least, times).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            assert got[i] == plain((text or "").split(), least, times), (i, text)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "b " * 8, "", ""), (1, "b " * 8, "", ""), (None, "c d", "", "")], SCHEMA)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(df).collect()]
    assert sorted(got, key=str) == [(1, [(0, 8, 1)], "b"), (1, [(0, 8, 1)], "b"), (None, [], "c d")]
    assert runs.periodic_runs(df.limit(0)).count() == 0
