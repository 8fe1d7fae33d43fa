"""Quality rules for whole documents, with DataFrame functions only.

A document fails outright when it has too few words or too many of its words lie in passages
of eight words that it repeats. The others are judged by importance: how much likelier their
words and word pairs are among trusted documents than in the raw corpus.

*Model.* Each document gives hashed counts of its words and of its pairs of neighbouring words
over ``FINE`` buckets. Two multinomials, of trusted documents and of the whole corpus,
are summed per task before any shuffle, so the model is ``FINE`` numbers at any corpus
size. The corpus counts cover every document; the trusted side is fitted on up to ``TRUSTED`` labelled
documents, drawn by a hash of their id, whose ids are broadcast. It starts from the
corpus distribution with the weight of ``PRIOR`` n-grams, so little evidence gives ratios near 0.

*Verdict.* The log ratios judge a document twice, with the same bars for every document.
``score`` is their mean over its n-grams, with the buckets folded to ``BUCKETS``; it tells junk
all through. ``telling`` tells a few foul words in ordinary prose, which no mean shows: only
buckets whose trusted count lies far from what the corpus lets expect, by ``CHANCE`` standard
deviations and a log ratio of ``LEAST``, have a part in it, and their sum is divided by the root of the number of n-grams.

Case is kept, since shouting is a sign of junk. Defined cases: NULL text has no words and
fails; without trusted documents all ratios are 0; other columns pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
FINE = 32 * BUCKETS  # a multiple, so that fine buckets fold into the others
WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
TRUSTED = 50_000
PRIOR = 80_000
#: Mean log ratio (natural) at which a document is kept. Prose like the trusted documents lies near 0.
THRESHOLD = -0.08
#: Standard deviations and log ratio from which a bucket is telling, and the bar for what such buckets tell together.
CHANCE = 8
LEAST = 2.0
TELLING = -0.5


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the document."""
    windows = F.when(F.size(words) > WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(1))),
                                                         lambda i: F.xxhash64(F.slice(words, i, WINDOW))))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return with_value(F.sort_array(ordered), lambda s: with_value(
            F.sort_array(F.transform(F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
                                     lambda x: x["i"])),
            lambda p: F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
                                  F.lit(0), lambda a, b: a + b)))

    return F.coalesce(with_value(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0))


def ngrams(words: Column) -> Column:
    """The buckets of all words and of all pairs of neighbouring words."""
    return with_value(words, lambda w: F.concat(
        F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(FINE)).cast("int")),
        F.transform(w, lambda x, i: F.pmod(F.xxhash64(x, F.get(w, i + 1)), F.lit(FINE)).cast("int"))))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> tuple[list[float], list[float]]:
    """log P(bucket | trusted) - log P(bucket | corpus) for ``BUCKETS`` buckets, and for ``FINE`` ones where it is telling (else 0).

    ``trusted`` lists doc_id. Only the ``FINE`` sums reach the driver.
    """
    sample = trusted.select(F.col("doc_id").alias("_trusted")).distinct().orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED)
    marked = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_trusted"), "left")
    sums = (marked.select(F.col("_trusted").isNotNull().cast("int").alias("good"), F.explode(ngrams(words_of(F.col("text")))).alias("bucket"))
            .groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("all")).collect())
    good, every = [0] * BUCKETS, [1] * BUCKETS
    for r in sums:
        good[r["bucket"] % BUCKETS] += r["good"]
        every[r["bucket"] % BUCKETS] += r["all"]
    n, total = sum(good), sum(every)
    telling = [0.0] * FINE
    for r in sums:
        expected = n * r["all"] / (total - BUCKETS)
        ratio = math.log((r["good"] + 2) / (expected + 2))
        if abs(r["good"] - expected) >= CHANCE * math.sqrt(expected + 1) and abs(ratio) >= LEAST:
            telling[r["bucket"]] = round(ratio, 3)
    return [math.log((g + PRIOR * a / total) / (n + PRIOR) / (a / total)) for g, a in zip(good, every, strict=True)], telling


def constant(numbers: list[float]) -> Column:
    """An array of numbers that is folded once."""
    return F.split(F.lit(",".join(f"{x!r}" if x else "0" for x in numbers)), ",").cast("array<double>")


def judge_quality(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, into: str = "verdict") -> DataFrame:
    """``documents`` with a struct ``into`` of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, telling and kept."""
    if into.lower() in map(str.lower, documents.columns):
        raise ValueError(f"the documents have a column {into!r} already")
    ratios, telling = map(constant, log_ratios(documents, trusted))
    text = F.coalesce("text", F.lit(""))

    def verdict(words: Column) -> Column:
        totals = with_value(ngrams(words), lambda found: F.struct(
            with_value(ratios, lambda r: F.aggregate(found, F.lit(0.0), lambda a, b: a + F.get(r, b % BUCKETS))).alias("all"),
            with_value(telling, lambda r: F.aggregate(found, F.lit(0.0), lambda a, b: a + F.get(r, b))).alias("telling")))
        parts = with_value(totals, lambda t: F.struct(
            F.size(words).cast("long").alias("n"), repeated_words(words).cast("long").alias("repeated"),
            F.when(F.size(words) > 0, t["all"] / (2 * F.size(words))).alias("score"),
            F.when(F.size(words) > 0, t["telling"] / F.sqrt(2 * F.size(words))).alias("telling")))
        return with_value(parts, lambda m: with_value((m["n"] < 20) | (100 * m["repeated"] > 30 * m["n"]), lambda failed: F.struct(
            m["n"].alias("n_words"),
            F.length(F.regexp_replace(text, WHITE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
            m["repeated"].alias("n_repeat_words"), failed.alias("base_failed"), m["score"].alias("score"), m["telling"].alias("telling"),
            (~failed & F.coalesce((m["score"] >= threshold) & (m["telling"] >= TELLING), F.lit(False))).alias("kept"))))

    # One expression for the whole verdict: a filter on it, moved down to the scan, repeats no work.
    return documents.withColumn(into, with_value(words_of(F.col("text")), verdict))
