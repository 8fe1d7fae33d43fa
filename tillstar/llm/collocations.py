"""Finds word sequences that stand together more often than their parts would by chance.

Phrases of two and three words are counted per language and scored by a*a / (l*r): ``a`` is the
count of the phrase, ``l`` and ``r`` are those of the two parts that a cut leaves, and the lowest
cut counts. A phrase that mostly occurs inside a longer one is left out.

1. *Counts.* A slice of texts is counted before anything is sent, so a phrase leaves a slice
   once, however common it is. A phrase that occurs ``least`` times consists of pairs of words that do,
   so hashes of pairs are counted first, and phrases with a rarer pair are never sent. The filter that
   says so has ``FILTER_BITS`` bits at most; it errs towards sending, and counts of phrases are exact.
2. *Prefix order.* Sorted by first, second and third word, every phrase follows its
   beginnings. One pass in step over the sorted stream gives each phrase the counts of its left
   parts, and each pair of words its commonest extension to the right.
3. *Suffix order.* Sorted by last word first, the same pass gives right parts and extensions
   to the left.

A word that begins or ends very many phrases is dealt over ``DEALS`` streams, each with the
word's own count. Counts are exact, and scores are computed in 38-digit decimals.

Defined cases: A-Z is lower-cased; punctuation and line ends part a text into pieces that no
phrase crosses. NULL texts are empty, NULL languages are ``und``. Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.text import MIX, RollingHash, byte_view, mixed, slices, utf8
from tillstar.session import new_run_folder

SLICE_BYTES = 5 << 20
DEALS = 16
FILTER_BITS = 1 << 30
LINE, BLANK, NOTHING = (pa.scalar(x, pa.large_string()) for x in ("\n", " ", ""))
WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[[0x20, 0x09]] = SPACE
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK


def piece_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of many lower-cased texts, the text of each and the piece of each."""
    data, offsets = byte_view(texts)
    kind = KINDS[data]
    inside = kind == WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    text = np.searchsorted(offsets, start, side="right") - 1
    piece = np.cumsum(kind == BREAK)[start] + text
    letters = data[inside]
    place = np.r_[np.cumsum(inside) - inside, len(letters)][np.r_[start, len(data)]].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(place), pa.py_buffer(letters)])
    return words, text, piece


class Slice:
    """The words of some texts: number, language and piece of each, with both vocabularies."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        words, text, self.piece = piece_words(texts)
        words, langs = words.dictionary_encode(), pc.binary_join_element_wise(langs, NOTHING, LINE).dictionary_encode()
        self.code, self.vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
        self.lang, self.langs = langs.indices.to_numpy().astype(np.int64)[text], langs.dictionary

    def pairs(self) -> np.ndarray:
        """Where a word is followed by another one in its piece."""
        return np.flatnonzero(self.piece[1:] == self.piece[:-1])

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the pairs of words at these places, with their language."""
        word, lang = (RollingHash(data).of(ends[:-1], ends[1:]) for data, ends in map(byte_view, (self.vocabulary, self.langs)))
        return mixed(mixed(word[self.code[at]] * MIX + word[self.code[at + 1]]) + lang[self.lang[at]])

    def phrases(self, at: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Words, the pairs at these places and three words made of such pairs, as ``lang \\n words``, with their
        counts; ``lang \\n`` counts all words."""
        yield self.langs, np.bincount(self.lang, minlength=len(self.langs))
        size, every = len(self.vocabulary), np.arange(len(self.code))
        three = at[:-1][at[1:] == at[:-1] + 1]
        names, group = self.langs, self.lang
        for n, (places, gap) in enumerate(((every, NOTHING), (at, BLANK), (three, BLANK))):
            distinct, number, times = np.unique(group[places] * size + self.code[places + n], return_inverse=True, return_counts=True)
            names = pc.binary_join_element_wise(names.take(pa.array(distinct // size)), self.vocabulary.take(pa.array(distinct % size)), gap)
            group = np.zeros(len(self.code), np.int64)
            group[places] = number
            yield names, times


def read_slices(documents: DataFrame, use, schema: str) -> DataFrame:
    """The batches that ``use`` makes of each slice of (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = pc.fill_null(batch.column(0).cast(pa.large_string()), "und")
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                for key, times in use(Slice(pc.ascii_lower(part), langs.slice(at, len(part)))):
                    for k in range(0, len(key), 100_000):
                        yield pa.RecordBatch.from_arrays([key.slice(k, 100_000), pa.array(times[k : k + 100_000])], ["key", "n"])

    return documents.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(run, schema)


def common_pairs(documents: DataFrame, least: int) -> np.ndarray:
    """A filter that holds the hash of every pair of words that occurs ``least`` times, as bytes of bits."""

    def count(part: Slice) -> Iterator[tuple[pa.Array, np.ndarray]]:
        pair, times = np.unique(part.hashes(part.pairs()), return_counts=True)
        yield pa.array(pair.view(np.int64)), times

    folder = new_run_folder(documents.sparkSession, "collocations")
    counted = read_slices(documents, count, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    counted.filter(F.col("n") >= least).select("key").write.parquet(folder)
    pairs = documents.sparkSession.read.parquet(folder)
    bits = min(FILTER_BITS, 1 << max(15, (32 * pairs.count()).bit_length()))
    place = F.pmod("key", F.lit(bits)) + 1
    blocks = pairs.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((bits >> 15, 4096), np.uint8)
    for r in blocks.toLocalIterator():  # at most FILTER_BITS in all
        marks[r["block"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return marks.reshape(-1)


def count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """(lang, w1, w2, w3, n) of phrases of up to three words that occur ``least`` times; all NULL: all words."""
    shared = documents.sparkSession.sparkContext.broadcast(common_pairs(documents, least))

    def count(part: Slice) -> Iterator[tuple[pa.Array, np.ndarray]]:
        at, marks = part.pairs(), shared.value
        bit = part.hashes(at) & np.uint64(len(marks) * 8 - 1)
        common = marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
        yield from ((phrase.cast(pa.string()), times) for phrase, times in part.phrases(at[common == 1]))

    key, words = F.col("key"), F.split(F.substring_index("key", "\n", -1), " ")
    counted = read_slices(documents, count, "key string, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | key.endswith("\n")).select(
        F.expr("substring(key, 1, length(key) - length(substring_index(key, '\n', -1)) - 1)").alias("lang"),
        F.nullif(F.get(words, F.lit(0)), F.lit("")).alias("w1"), F.get(words, F.lit(1)).alias("w2"), F.get(words, F.lit(2)).alias("w3"), "n")


def in_step(phrases: DataFrame, outer: Column, middle: Column, part: str, longer: str) -> DataFrame:
    """``phrases`` with the counts of their parts that begin at one end.

    ``outer`` is the word at that end and ``middle`` the one next to it. ``part``1 and ``part``2
    are the counts of the parts of one and two words there, and ``longer`` is the largest count of
    three words of which a phrase of two is that end.
    """
    every = F.sequence(F.lit(0), F.lit(DEALS - 1))
    dealt = phrases.withColumns({"_outer": outer, "_middle": middle}).withColumn(
        "_deal", F.explode(F.when(F.col("size") == 1, every).otherwise(F.array(F.pmod(F.xxhash64("_middle"), F.lit(DEALS)).cast("int")))))
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    stream = dealt.repartition("lang", "_outer", "_deal")
    one = Window.partitionBy("lang", "_outer", "_deal").orderBy("_middle", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    two = Window.partitionBy("lang", "_outer", "_deal", "_middle").orderBy("size")
    return (stream.withColumn(f"{part}1", F.first("n").over(one))
            .withColumn(f"{part}2", F.first("n").over(two.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn(longer, F.max(F.when(F.col("size") == 3, F.col("n"))).over(two.rowsBetween(*whole)))
            .filter("size > 1").drop("_outer", "_middle", "_deal"))


def collocations(documents: DataFrame, top: int = 2000, least: int = 10, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score (in millionths).

    Order: score and count, largest first, then the phrase. A phrase goes if ``covered_percent`` of
    its occurrences or more lie in one longer phrase.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "collocations")
    count_phrases(documents, least).write.parquet(folder)
    counted = spark.read.parquet(folder)
    w1, w2, w3 = (F.col(w) for w in ("w1", "w2", "w3"))
    phrases = counted.filter(w1.isNotNull()).withColumn("size", F.when(w3.isNotNull(), 3).when(w2.isNotNull(), 2).otherwise(1))
    # In prefix order a phrase reads w1 w2 w3, in suffix order its last word comes first.
    left = in_step(phrases, w1, w2, "left", "onward")
    ones = phrases.filter("size = 1").withColumns({c: F.lit(None).cast("long") for c in ("left1", "left2", "onward")})
    both = in_step(left.unionByName(ones), F.coalesce(w3, w2, w1), F.when(w3.isNotNull(), w2).when(w2.isNotNull(), w1), "right", "back")

    def cut(k: int, l: str, r: str) -> Column:
        a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("n", l, r))
        return F.struct(F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r).alias("score"), F.lit(k).alias("k"),
                        l.cast("long").alias("l"), r.cast("long").alias("r"))

    lowest = F.when(F.col("size") == 2, cut(1, "left1", "right1")).otherwise(F.least(cut(1, "left1", "right2"), cut(2, "left2", "right1")))
    apart = F.coalesce(100 * F.greatest("onward", "back") < covered_percent * F.col("n"), F.lit(True)) | (F.col("size") == 3)
    scored = both.filter(apart).withColumn("cut", lowest).select(
        "lang", F.concat_ws(" ", w1, w2, w3).alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # Of each part only the first can be among the first of all, so no task sorts a whole language.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    first = scored.withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top)
    totals = counted.filter(w1.isNull()).select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
