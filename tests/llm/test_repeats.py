"""Repeated passages against a brute-force search over small made-up texts."""

from __future__ import annotations

import hashlib
import random

from tillstar.llm import repeats

SCHEMA = "doc_id long, text string, source string"


def brute(rows, length):
    """Expected n_bytes, n_removed, n_spans and hash of the rest by id."""
    seen, out = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            w = data[p : p + length]
            if w in seen:
                gone[p : p + length] = [True] * length
            seen.add(w)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def sample_rows():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passage, long = text(150), text(900)
    rows = [(i, text(rng.randrange(0, 400)), "a") for i in range(40)]
    rows += [(100 + i, text(50) + passage[rng.randrange(40) :] + text(60), "b") for i in range(30)]
    rows += [(200 + i, long[:k] + "#" + long[k + 1 :], "c") for i, k in enumerate(rng.sample(range(900), 25))]
    rows += [(300, "ab" * 600, "d"), (301, "x" * 900 + text(30), "d"), (302, "x" * 99, "d"), (303, "x" * 100, "d")]
    rows += [(400, None, "e"), (401, "", "e"), (402, long, None), (403, long, None), (404, "\0" * 130, "e"), (405, long + long, "e")]
    rng.shuffle(rows)
    return rows


def test_find_repeats_matches_brute_force(spark, monkeypatch):
    rows = sample_rows()
    expected = brute(rows, 100)
    for most in (4096, 5):  # few phrases in one suffix array: dealt triggers
        monkeypatch.setattr(repeats, "ARRAY_PHRASES", most)
        got = repeats.find_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected, most
        assert len(got) == len(rows)


def test_remove_repeats_keeps_columns_and_clean_rows(spark):
    rows = sample_rows()
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = brute(rows, 100)
    given = {r[0]: r for r in rows}
    assert 403 not in got and 402 not in got  # whole copies
    assert got[400].text is None and got[401].text == ""
    for i, r in got.items():
        assert r.source == given[i][2]
        if not expected[i][1]:
            assert r.text == given[i][1]


def test_empty_table_and_rows_without_id(spark):
    assert repeats.find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    got = {r.doc_id: r.n_removed for r in repeats.find_repeats(spark.createDataFrame([(None, text, "a"), (5, text, "a")], SCHEMA)).collect()}
    assert got == {None: 0, 5: 300}
