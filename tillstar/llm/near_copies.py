"""Finds every pair of documents whose sets of word n-grams are alike, and the groups they form.

Two documents link when the Jaccard similarity of their sets reaches a threshold. The join is
exact: no link between different texts is lost, whatever the sizes of groups.

1. *Candidates.* A set is cut by hash range into so many segments that two linked sets must
   agree on ``spare`` + 1 whole segments. So each set may leave out its ``spare`` commonest ones: the
   rarest one that a pair agrees on always stays. What common passages bring together by
   chance is mostly left out that way. Documents of one set are one entry from here on.
2. *Sketches.* Documents that share passages may still agree on a segment by chance, and such chains
   can connect many. So connected entries first meet with sketches of ``SKETCH`` bits that
   bound from below in how many n-grams two sets differ; only what they leave stays connected.
3. *Signature trees.* Entries still connected meet in one task with their whole sets.
   A tree over them holds OR-combined token bitmaps and size ranges; a dual traversal drops
   pairs of nodes whose largest possible overlap is too small, or that are connected already,
   and the rest are compared set by set. Groups over ``BLOCK`` entries are dealt as pairs of
   blocks, so a task never holds more than two blocks.
4. *Groups.* Links that join entries form components, found in turns over DataFrames.

A slice sends each set once, whatever the number of its documents that have it.

Defined cases: words are runs without ASCII white space, A-Z lower-cased; a text with fewer
words than n is one n-gram; NULL and blank texts have none and link with nothing. Repeated ids
count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.graphs import components, shortened
from tillstar.llm.text import MIX, RollingHash, byte_view, mixed, slices, utf8, words
from tillstar.operators.joins import broadcast_if_small
from tillstar.session import new_run_folder

SLICE_BYTES = 2 << 20
BLOCK = 1500
SKETCH = 1024
SKETCH_BLOCK = 8192
#: Number of sets from which on a segment counts as common.
COMMON = 1 << 20
#: Most documents named in a broadcast; more are joined by a shuffle of the texts.
BROADCAST_ROWS = 500_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's word n-grams."""
    flat, per_text = words(texts, lower=True)
    data, offsets = byte_view(flat.cast(pa.large_string()))
    word = RollingHash(data).of(offsets[:-1], offsets[1:])
    grams = np.zeros(max(len(word) - n + 1, 0), np.uint64)
    for k in range(n):
        grams = grams * ODD + word[k : k + len(grams)]
    grams, end = mixed(grams), 0
    for count in per_text.tolist():
        start, end = end, end + count
        if count >= n:
            yield np.unique(grams[start : end - n + 1])
        elif count:
            whole = np.uint64(count)
            for w in word[start:end]:
                whole = np.uint64((int(whole) * int(ODD) + int(w)) & 0xFFFFFFFFFFFFFFFF)
            yield mixed(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)


def set_id(grams: np.ndarray) -> int:
    return int(mixed(np.array([mixed(grams * MIX).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def sketch(grams: np.ndarray) -> bytes:
    """For each of ``SKETCH`` classes of n-grams, whether the set holds an odd number of them.

    Sketches of two sets differ in at most as many bits as the sets do in n-grams.
    """
    return np.packbits(np.bincount((grams % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).tobytes()


def segment_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the set's segments, for both ranges of sizes that it shares with possible partners.

    Beside each stands a code: 4 * the number of commonest segments that the set may leave out,
    + 2 for the second range, + 1 for a segment without n-grams.
    """
    ratio, n, keys, codes = 100 / percent, len(grams), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    level = int(math.log(n) / math.log(ratio) + 1e-9)
    sums = np.r_[np.uint64(0), np.cumsum(mixed(grams + ODD), dtype=np.uint64)]
    for second, top in enumerate((level, level + 1)):
        largest = math.ceil(ratio ** (top + 1) + 1e-6)
        differ = int(2 * largest * (100 - percent) / (100 + percent) + 1e-9)  # most grams in one set only
        if not differ:  # only equal sets link, and these are one entry
            continue
        spare = 1 + differ // 4
        count = differ + 1 + spare
        borders = np.arange(1, count, dtype=np.uint64) * np.uint64(2**64 // count)
        cuts = np.r_[0, np.searchsorted(grams, borders), n]
        of = mixed(sums[cuts[1:]] - sums[cuts[:-1]] + (np.arange(count) + (top << 32)).astype(np.uint64) * ODD)
        empty = cuts[1:] == cuts[:-1]
        if empty.sum() > spare:  # the set may agree with another on empty segments alone
            keys.append(of)
            codes.append(4 * spare + 2 * second + empty)
        else:
            keys.append(of[~empty])
            codes.append(np.full(len(keys[-1]), 4 * (spare - empty.sum()) + 2 * second))
    return np.concatenate(keys), np.concatenate(codes)


def _segments(n: int, percent: int):
    """Rows (meet, entry, code): the segments of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(utf8(batch.column(0)), SLICE_BYTES):
                sets = {set_id(s): s for s in shingle_sets(part, n) if len(s)}
                if not sets:
                    continue
                keys, codes = zip(*(segment_keys(s, percent) for s in sets.values()), strict=True)
                entry = np.repeat(np.array(list(sets), np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(entry),
                                                  pa.array(np.concatenate(codes).astype(np.int32))], ["meet", "entry", "code"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of segment and entry: those of segments that several entries hold, with their number.

    Numbers end at ``COMMON``, so that no more rows of one segment are held at once.
    """
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    last, common = None, None  # the last row passed on, and its segment if it is common

    def passed(rows: list[np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
        times = np.minimum(np.diff(ends), COMMON)
        if len(times) and rows[0][0] == common:
            times[0] = COMMON
        times = np.repeat(times, np.diff(ends))
        meet, entry, code = (r[: len(times)][times > 1] for r in rows)
        n = np.where(code & 1, COMMON + 1, times[times > 1])  # empty segments count as the commonest
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (meet, entry, code >> 1 & 1, code >> 2, n)], ["meet", "entry", "side", "spare", "n"])

    for batch in batches:
        rows = [np.r_[h, c.to_numpy()] for h, c in zip(held, batch.columns, strict=True)]
        new = np.ones(len(rows[0]), bool)
        new[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
        if len(new) and last == (rows[0][0], rows[1][0]):
            new[0] = False
        rows = [r[new] for r in rows]
        if not len(rows[0]):
            continue
        starts = np.flatnonzero(np.r_[True, rows[0][1:] != rows[0][:-1]])
        if len(rows[0]) - starts[-1] >= COMMON or rows[0][-1] == common:  # its other rows needn't be awaited
            starts = np.r_[starts, len(rows[0])]
        yield passed(rows, starts)
        if starts[-1]:
            last = rows[0][starts[-1] - 1], rows[1][starts[-1] - 1]
            common = last[0] if starts[-1] == len(rows[0]) else None
        held = [r[starts[-1] :] for r in rows]
    yield passed(held, np.array([0, len(held[0])] if len(held[0]) else [0]))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (meet, entry) in order of segment: each entry with the one before it that holds the same segment."""
    meet, entry = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        meet, entry = (np.r_[held[-1:], c.to_numpy()] for held, c in zip((meet, entry), batch.columns, strict=True))
        same = meet[1:] == meet[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(entry[1:][same]), pa.array(entry[:-1][same])], ["a", "b"])


def candidates(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all entries that may link."""
    held = texts.select("text").mapInArrow(_segments(n, percent), "meet long, entry long, code int").repartition("meet").sortWithinPartitions("meet", "entry")
    shared = held.mapInArrow(_shared, "meet long, entry long, side int, spare int, n long")
    commonest = Window.partitionBy("entry", "side").orderBy(F.desc("n"), "meet")
    rare = shared.withColumn("place", F.row_number().over(commonest)).filter("place > spare").select("meet", "entry")
    return rare.repartition("meet").sortWithinPartitions("meet").mapInArrow(lambda batches: shortened(_meet(batches)), "a long, b long")


class SignatureTree:
    """Sets in order of size under nodes with OR-combined bitmaps and size ranges."""

    FAN = 8

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.sets = sets
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, s in zip(maps, sets, strict=True):
            marks = np.zeros(bits, bool)
            marks[(s % np.uint64(bits)).astype(np.int64)] = True
            row[:] = np.packbits(marks)
        size = np.array([len(s) for s in sets])
        spare = size - np.bitwise_count(maps).sum(axis=1)  # grams that share a bit with another
        self.levels = [(maps, size, size, spare)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, spare = self.levels[-1]
            cuts = np.arange(0, len(maps), self.FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
                                np.maximum.reduceat(spare, cuts)))

    def may_link(self, level: int, one: np.ndarray, other: "SignatureTree", two: np.ndarray, percent: int) -> np.ndarray:
        """Of pairs of nodes of one level: whether some of their sets can overlap enough."""
        (maps, low, high, spare), (maps2, low2, high2, spare2) = self.levels[level], other.levels[level]
        near = (100 * high[one] >= percent * low2[two]) & (100 * high2[two] >= percent * low[one])
        out = np.zeros(len(one), bool)
        at = np.flatnonzero(near)
        for k in range(0, len(at), 4096):
            i, j = one[at[k : k + 4096]], two[at[k : k + 4096]]
            overlap = np.bitwise_count(maps[i] & maps2[j]).sum(axis=1) + np.minimum(spare[i], spare2[j])
            out[at[k : k + 4096]] = (100 + percent) * overlap >= percent * (low[i] + low2[j])
        return out


def links(one: list[np.ndarray], two: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Linked pairs that connect all linked sets: within ``one``, or between ``one`` and ``two``.

    Sets must be in order of size. Pairs whose sets are connected already aren't compared.
    """
    bits = 1 << max(9, int(4 * max(len(s) for s in [*one, *(two or [])])).bit_length())
    tree = SignatureTree(one, min(bits, 1 << 15))
    other = SignatureTree(two, min(bits, 1 << 15)) if two else tree
    root = list(range(len(one) + len(two or [])))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    shift = len(one) if two else 0
    top = min(len(tree.levels), len(other.levels)) - 1
    stack = [(top, i, j) for i in range(len(tree.levels[top][0])) for j in range(len(other.levels[top][0])) if two or i <= j]
    known: dict[int, set] = {}

    def members(k: int) -> set:
        if k not in known:
            known[k] = set((one[k] if k < len(one) else two[k - len(one)]).tolist())
        return known[k]

    while stack:
        level, i, j = stack.pop()
        if not level:
            a, b = i, j + shift
            if a != b and find(a) != find(b):
                common = len(members(a) & members(b))
                if (100 + percent) * common >= percent * (len(members(a)) + len(members(b))):
                    root[find(a)] = find(b)
                    yield a, b
            continue
        below, below2 = len(tree.levels[level - 1][0]), len(other.levels[level - 1][0])
        x, y = np.meshgrid(np.arange(i * tree.FAN, min((i + 1) * tree.FAN, below)), np.arange(j * tree.FAN, min((j + 1) * tree.FAN, below2)), indexing="ij")
        x, y = x.ravel(), y.ravel()
        if not two:
            x, y = x[x <= y], y[x <= y]
        may = tree.may_link(level - 1, x, other, y, percent)
        stack += [(level - 1, a, b) for a, b in zip(x[may].tolist(), y[may].tolist(), strict=True)]


def possible_links(rows: list[tuple[int, int, bytes]], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all rows (entry, size, sketch) whose sets may link by their sketches."""
    entry, size = (np.array([r[c] for r in rows], np.int64) for c in (0, 1))
    bits = np.frombuffer(b"".join(r[2] for r in rows), np.uint64).reshape(len(rows), -1)
    reached: list[tuple] = []
    while len(entry):
        if not reached:
            reached.append((entry[0], size[0], bits[0]))
            entry, size, bits = entry[1:], size[1:], bits[1:]
        one, n, marks = reached.pop()
        differ = np.maximum(np.bitwise_count(bits ^ marks).sum(axis=1, dtype=np.int64), np.abs(size - n))
        near = (100 + percent) * differ <= (100 - percent) * (size + n)
        if near.any():
            yield from ((int(one), e) for e in entry[near].tolist())
            reached += zip(entry[near], size[near], bits[near], strict=True)
            entry, size, bits = entry[~near], size[~near], bits[~near]


def _by_sketch(percent: int):
    """Possible links within each group of rows (meeting, side, entry, size, sketch)."""
    return _each_meeting(lambda rows: possible_links([r[1:] for r in rows], percent) if rows else ())


def _joined(percent: int):
    """Links within each group of rows (meeting, side, entry, grams)."""

    def solve(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        sides = [sorted((len(g) // 8, e, g) for s, e, g in rows if s == side) for side in (0, 1)]
        one, two = ([np.frombuffer(g, np.uint64) for _, _, g in side] for side in sides)
        if one:
            entries = [e for side in sides for _, e, _ in side]
            yield from ((entries[a], entries[b]) for a, b in links(one, two or None, percent))

    return _each_meeting(solve)


def _each_meeting(solve):
    """Applies ``solve`` to the rows of each meeting; rows are sorted by meeting, their first column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            found = []
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != group:
                    found += solve(rows)
                    group, rows = key, []
                rows.append(row)
            yield _edges(found)
        yield _edges(list(solve(rows)))

    return lambda batches: shortened(run(batches))


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def in_blocks(groups: DataFrame, most: int) -> DataFrame:
    """Rows (node, component) as (entry, component, blocks, block): components over ``most`` rows are cut into blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("entry"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))


def meetings(dealt: DataFrame, *carried: str) -> DataFrame:
    """Rows of :func:`in_blocks` sent so that any two of a component meet: (meeting, side, entry, carried columns), in order.

    For block pair (i, j), i <= j, side 0 holds block i and side 1 block j; (i, i) has side 0 only.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select("entry", "component", "block", *carried, other).select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "entry", *carried).repartition("meeting").sortWithinPartitions("meeting")


def near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reached by links) of every document.

    Documents link when 100 * |intersection| >= ``percent`` * |union| of their sets of ``n``-word grams.
    """
    spark = documents.sparkSession

    def written(df: DataFrame) -> DataFrame:
        folder = new_run_folder(spark, "near-copies")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                sets = list(shingle_sets(part, n))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()), pa.array(map(sketch, sets), pa.binary())],
                                                 ["doc_id", "n_shingles", "entry", "sketch"])

    entries = written(texts.mapInArrow(describe, "doc_id long, n_shingles long, entry long, sketch binary"))
    described = entries.filter("entry is not null").groupBy("entry").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    close = meetings(in_blocks(components(candidates(texts, n, percent)), SKETCH_BLOCK).join(described, "entry"), "size", "sketch").mapInArrow(
        _by_sketch(percent), "a long, b long")
    groups = components(close)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(utf8(batch.column(0)), SLICE_BYTES):
                grams = pa.array([s.tobytes() for s in shingle_sets(part, n)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(part)) for c in batch.columns[1:]), grams], ["entry", "component", "blocks", "block", "grams"])

    first = entries.filter("entry is not null").groupBy("entry").agg(F.min("doc_id").alias("doc_id"))
    chosen = broadcast_if_small(written(in_blocks(groups, BLOCK).join(first, "entry")), BROADCAST_ROWS)
    sets = texts.join(chosen, "doc_id").select("text", "entry", "component", "blocks", "block").mapInArrow(
        whole_sets, "entry long, component long, blocks int, block int, grams binary")
    parts = components(meetings(sets, "grams").mapInArrow(_joined(percent), "a long, b long"))
    labelled = entries.join(parts, entries["entry"] == parts["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "entry").alias("part"))
    least = labelled.filter("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "part", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near copies, that of the smallest id; rows without id stay."""
    folder = new_run_folder(documents.sparkSession, "near-copies")
    near_copies(documents, n, percent).filter("doc_id != component_id").select("doc_id").distinct().write.parquet(folder)
    gone = broadcast_if_small(documents.sparkSession.read.parquet(folder), BROADCAST_ROWS)
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
