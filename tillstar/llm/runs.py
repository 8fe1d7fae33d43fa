"""Finds periodic runs of words in documents, such as a phrase that a faulty scraper repeats.

A run is a stretch of words with smallest period q that no neighbouring word extends, of at
least ``max(least, times * q)`` words. Of each run its first period can be kept and the rest dropped.

*Method.* A run of period q is a maximal pair: its words from the start on and from q words
later on agree over length - q words, and differ just before and after. Such pairs are read off
the tree of common prefixes, bottom up:

1. the suffixes of all texts of a slice that repeat as many words as a pair needs are put in order, by doubling the
   compared length, which also gives the common prefix of each two neighbours;
2. intervals of suffixes are joined from the longest common prefix to the shortest. An interval
   lists its places by the word to their left;
3. places of the two intervals joined make a pair if their left words differ and their
   distance is short enough for the prefix. Only the next place on either side can be: one
   further off would leave a smaller period between. The smaller interval looks up the larger one.

A pair may show a multiple of the period, so of pairs with one stretch the smallest distance counts.
Texts are independent of each other, so nothing is shuffled; a slice needs about 100 bytes of memory for
each word of its repetitive texts, by slice or by the longest single text.

Defined cases: NULL and blank texts have no words and no runs; repeated rows are reported each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import slices, utf8, words

SLICE_BYTES = 4 << 20


def ordered_suffixes(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``code``, and the common prefix of each suffix with the next one in it."""
    ranks, span = [np.unique(code, return_inverse=True)[1].astype(np.int64)], 1
    while ranks[-1].max() + 1 < len(code):
        rank = ranks[-1]
        after = np.zeros(len(code), np.int64)
        after[:-span] = rank[span:] + 1
        ranks.append(np.unique(rank * (len(code) + 1) + after, return_inverse=True)[1])
        span *= 2
    order = np.empty(len(code), np.int64)
    order[ranks[-1]] = np.arange(len(code))
    one, two, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(code) - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(one, two) < len(code)
        same = np.zeros(len(one), bool)
        same[inside] = ranks[level][one[inside]] == ranks[level][two[inside]]
        step = same * (1 << level)
        one, two, common = one + step, two + step, common + step
    return order, common


def shortest(least: int, times: int) -> int:
    """The fewest words over which the two places of a pair agree."""
    return -(-least * (times - 1) // times)


def maximal_pairs(code: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int, int]]:
    """(start, distance, common length) of pairs of places that make up runs.

    Texts in ``code`` must end in a number of their own each, and so must its front.
    """
    order, common = ordered_suffixes(code)
    joins = np.flatnonzero(common >= shortest(least, times))
    joins = joins[np.argsort(-common[joins], kind="stable")]
    first, last = {}, {}  # interval by its last suffix: its first one; and the other way round
    held: dict[int, list[int]] = {}  # places of an interval in order, by its first suffix; single ones aren't listed
    for k, length in zip(joins.tolist(), common[joins].tolist(), strict=True):
        low, high = first.pop(k, k), last.pop(k + 1, k + 1)
        one = held.pop(low, None) or [int(order[low])]
        two = held.pop(k + 1, None) or [int(order[k + 1])]
        small, large = (one, two) if len(one) < len(two) else (two, one)
        for place in small:
            at = bisect_left(large, place)
            for other in large[max(at - 1, 0) : at + 1]:
                start, distance = min(place, other), abs(place - other)
                if length >= (times - 1) * distance and length + distance >= least and code[place - 1] != code[other - 1]:
                    yield start, distance, length
        if len(small) * 8 < len(large):
            for place in small:
                large.insert(bisect_left(large, place), place)
        else:
            large = sorted(large + small)
        held[low], first[high], last[low] = large, low, high


def find_runs(code: np.ndarray, text: np.ndarray, least: int, times: int) -> np.ndarray:
    """Runs of many texts: rows (text, start in ``code``, length, period), by text and start, then period.

    ``code`` numbers the words of all texts in a row and ``text`` their text, in rising order.
    """
    none = np.zeros((0, 4), np.int64)
    more = min(shortest(least, times), 8) - 1
    same = text[more:] == text[: len(text) - more] if len(text) > more else np.zeros(0, bool)
    if not same.any():
        return none
    grams, size = code[: len(same)], int(code.max()) + 1
    for k in range(1, more + 1):  # a number for each few words, in steps that don't overflow
        grams = np.unique(grams * size + code[k : k + len(same)], return_inverse=True)[1]
    key = (text[: len(same)] * (len(same) + 1) + grams)[same]
    key, n = np.unique(key, return_counts=True)
    busy = np.unique(key[n > 1] // (len(same) + 1))
    chosen = np.flatnonzero(np.isin(text, busy))
    if not len(chosen):
        return none
    ends = np.flatnonzero(np.r_[text[chosen][1:] != text[chosen][:-1], True])
    places = np.insert(chosen, ends + 1, -1)  # an end follows each text
    marked = code[places]
    marked[places < 0] = size + 1 + np.arange(len(ends))
    found = np.array(list(maximal_pairs(np.r_[size, marked], least, times)), np.int64).reshape(-1, 3)
    start, period = places[found[:, 0] - 1], found[:, 1]
    length = found[:, 2] + period
    found = np.stack([text[start], start, length, period], axis=1)[np.lexsort((period, length, start))]
    repeated = (found[1:, 1] == found[:-1, 1]) & (found[1:, 2] == found[:-1, 2])
    found = found[np.r_[True, ~repeated]] if len(found) else found
    return found[np.lexsort((found[:, 3], found[:, 1]))]


def periodic_runs(documents: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Every document's runs and its words without their repetitions.

    Columns: doc_id; ``runs``, an array of (start, length, period) in words, by start and then
    period; ``collapsed``, the words that no run holds after its first period, joined by blanks.
    """
    if least < 6 or times < 2:
        raise ValueError("runs need six words and two periods at least")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                flat, count = words(part)
                code = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
                ends = np.r_[0, np.cumsum(count)]
                runs = find_runs(code, np.repeat(np.arange(len(part)), count), least, times)
                gone = np.zeros(len(flat) + 1, np.int64)
                np.add.at(gone, runs[:, 1] + runs[:, 3], 1)
                np.add.at(gone, runs[:, 1] + runs[:, 2], -1)
                stays = np.cumsum(gone[:-1]) == 0
                left = np.r_[0, np.cumsum(stays)][ends]
                kept = pa.LargeListArray.from_arrays(pa.array(left), flat.filter(pa.array(stays)))
                listed = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 1] - ends[runs[:, 0]], runs[:, 2], runs[:, 3])], fields=list(kind.value_type))
                bounds = np.searchsorted(runs[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.ListArray.from_arrays(pa.array(bounds), listed),
                     pc.binary_join(kept, pa.scalar(" ", flat.type)).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summaries(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the one of the most periods, and digests of all runs and of what collapsing them leaves.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (thousandths of periods, cut off) of the
    run with most periods (then smallest start and period), NULL without runs; runs_sha256, collapsed_sha256.
    """
    periods = lambda x, y: x["length"] * y["period"] - y["length"] * x["period"]  # compares them without dividing
    order = lambda x, y: F.when(periods(x, y) != 0, -F.signum(periods(x, y))).when(x["start"] != y["start"], F.signum(x["start"] - y["start"])).otherwise(
        F.signum(x["period"] - y["period"])).cast("int")
    line = lambda x: F.concat(F.concat_ws(",", *(x[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    return (periodic_runs(documents).withColumn("best", F.get(F.array_sort("runs", order), F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
