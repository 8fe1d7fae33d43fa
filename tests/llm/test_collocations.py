"""Collocations against plain counting of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tillstar.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain(rows, top, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if len(p) == 2 and any(c >= least and 100 * c >= 50 * a and p in (q[:2], q[1:]) for q, c in f.items() if len(q) == 3):
                continue
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


def sample_rows():
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "日本", "a-b", "x y", "\U0001f389", "san", "francisco", "bay"]
    rows = []
    for i in range(150):
        words = []
        while len(words) < 60:
            words += rng.choice([["new", "york"], ["New", "York", "City"], ["san", "francisco", "bay"], [rng.choice(vocabulary)], [rng.choice(vocabulary)]])
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ! "]) for w in words)
        rows.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", None), (" \n ", "de"), ("once only", "xx"), ("go " * 3000, "en"), ("go " * 30, "a\nb")]


def test_matches_plain_counting(spark, monkeypatch):
    rows = sample_rows()
    df = spark.createDataFrame([(1, t, lang, 5, "mine") for t, lang in rows], SCHEMA).repartition(3)
    for top, size in ((2000, 5 << 20), (7, 3000)):  # one slice, and many small ones
        monkeypatch.setattr(collocations, "SLICE_BYTES", size)
        got = [tuple(r) for r in collocations.collocations(df, top=top).collect()]
        assert sorted(got) == sorted(plain(rows, top, 10))


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 4_000_000_000
    counts = [("en", "a", None, None, 3 * big), ("en", "b", None, None, big + 1), ("en", "a", "b", None, big), ("en", None, None, None, 9 * big)]
    monkeypatch.setattr(collocations, "count_phrases", lambda documents, least: documents)
    got = collocations.collocations(spark.createDataFrame(counts, "lang string, w1 string, w2 string, w3 string, n long")).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b", big, 3 * big, big + 1, 9 * big, 1_000_000 * big * big // (3 * big * (big + 1)))]


def test_empty(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
