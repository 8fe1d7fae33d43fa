"""Quality measures against plain Python, and the verdict on made-up prose and junk."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillstar.llm import quality
from tillstar.llm.quality import judge_quality

SCHEMA = "doc_id long, text string, kept string"
WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def plain_scores(trusted, buckets):
    """Mean log ratios and telling sums by their definition, from each document's buckets."""
    fine, fine_good = Counter(), Counter()
    for i, found in buckets.items():
        fine.update(found)
        fine_good.update(found if i in trusted else [])
    share = sum(fine_good.values()) / sum(fine.values())

    def tells(b):
        expected = fine[b] * share
        ratio = math.log((fine_good[b] + 2) / (expected + 2))
        return ratio if abs(fine_good[b] - expected) >= quality.CHANCE * math.sqrt(expected + 1) and abs(ratio) >= quality.LEAST else 0

    telling = {i: sum(map(tells, found)) / math.sqrt(len(found)) for i, found in buckets.items() if found}
    buckets = {i: [b % quality.BUCKETS for b in found] for i, found in buckets.items()}
    good, every = Counter(), Counter(range(quality.BUCKETS))
    for i, found in buckets.items():
        every.update(found)
        good.update(found if i in trusted else [])
    n, total = sum(good.values()), sum(every.values())
    ratio = lambda b: math.log((good[b] + quality.PRIOR * every[b] / total) / (n + quality.PRIOR) * total / every[b])
    return {i: (sum(map(ratio, found)) / len(found), telling[i]) for i, found in buckets.items() if found}


def test_measures_and_verdict(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 8))) for _ in range(40)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    rows = [(i, prose(rng.randrange(30, 300)), "x") for i in range(400)]
    junk = [(1000 + i, " ".join(w.upper() + "$$$" for w in prose(100).split()), "x") for i in range(10)]  # made-up shouting
    curse = lambda n: " ".join(w if i % 25 else "foulword" for i, w in enumerate(prose(n).split()))  # a made-up term of abuse
    foul = [(3000 + i, curse(100), "x") for i in range(80)]
    line = prose(12)
    odd = [(2000, None, None), (2001, "", None), (2002, " \n\t ", None), (2003, "é 🎉\x0b" * 30, "x"), (2004, prose(40) + "\n" + "\n".join([line] * 3) + "\n " + prose(90), "x"),
           (2005, line + " " + prose(70) + " " + line, "x"), (None, prose(50), "x"), (2006, "\n".join([line, "", "", line + " "]), "x"), (2007, "a\u00a0b " * 25, "x")]
    df = spark.createDataFrame(rows + junk + foul + odd, SCHEMA)
    trusted = set(range(200))
    judged = judge_quality(df, df.filter("doc_id < 200").select("doc_id"))
    assert {r.kept for r in judged.collect()} == {"x", None}  # the documents' own column
    got = judged.select("doc_id", "verdict.*").collect()
    texts = {i: t for i, t, _ in rows + junk + foul + odd}
    buckets = {r.doc_id: r.b for r in df.select("doc_id", quality.ngrams(quality.words_of(df["text"])).alias("b")).collect()}
    scores = plain_scores(trusted, buckets)
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(texts[r.doc_id]), r.doc_id
        if r.n_words:
            score, telling = scores[r.doc_id]
            assert math.isclose(r.score, score, abs_tol=1e-9) and math.isclose(r.telling, telling, abs_tol=1e-3 * math.sqrt(2 * r.n_words))
        assert r.kept == (not r.base_failed and r.score >= quality.THRESHOLD and r.telling >= quality.TELLING)
    kept = {r.doc_id for r in got if r.kept}
    assert {i for i, _, _ in rows} <= kept and not {i for i, _, _ in junk + foul} & kept  # half of the clean ones aren't trusted
    assert {r.doc_id for r in judged.filter("verdict.kept").select("doc_id").collect()} == kept


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_clean_documents_outside_the_trusted_set_are_kept(spark, data_dir, size):
    documents, labels = (spark.read.parquet(f"{data_dir}/{size}/{t}.parquet") for t in ("documents", "labels"))
    clean = labels.filter("quality = 1 and toxic = 0").select("doc_id")
    held_out = clean.filter("doc_id % 5 = 0")
    judged = judge_quality(documents, clean.join(held_out, "doc_id", "left_anti")).join(held_out, "doc_id").filter("not verdict.base_failed")
    assert judged.filter("verdict.kept").count() >= 0.95 * judged.count() > 0


def test_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_quality(empty, empty).count() == 0
