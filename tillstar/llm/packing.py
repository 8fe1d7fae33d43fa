"""Packs documents into as few fixed-length token sequences as it can, by linear grouping.

Documents longer than a sequence are cut into full pieces and a rest. How the pieces go
together depends on their lengths only, so it is planned on the counts of each length, at most
one number a token of sequence length, whatever the size of the corpus:

1. large lengths, sorted, form groups of equal cardinality and are rounded up to the longest
   of their group;
2. for these few sizes, fillings of a sequence are chosen, each the fullest that holds the
   largest size left, and repeated while its sizes last;
3. the actual pieces take their places, which leaves true gaps;
4. small pieces go where they fit best, longest first.

The plan is a short table of runs (so many pieces of one length go to consecutive sequences);
it is broadcast, and each piece finds its place by its number among the pieces of its length.
A task numbers its own pieces as it writes them, and sums over the tasks say where its numbers
begin, so the ids stay where they are. If the sums outgrow ``BROADCAST_COUNTS``, pieces are numbered
by a shuffle instead, in ``DEALS`` parts of each length, so that no length is one task's work.

Defined cases: NULL and empty texts are the end token alone; repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.bpe import SLICE_BYTES, WordEncoder, encoder
from tillstar.llm.text import slices, utf8
from tillstar.session import new_run_folder

DEALS = 64
GROUPS = 384
#: Most numbers (one for each task and token of sequence length) in a broadcast: 128 MB.
BROADCAST_COUNTS = 1 << 24


class Plan:
    """Where pieces go, from the number of pieces of each length (``counts[length]``)."""

    def __init__(self, counts: np.ndarray, size: int, groups: int = GROUPS):
        self.size, self.sequences = size, 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
        self.next = np.zeros(size + 1, np.int64)  # numbers given out of each length
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, how many)
        small = size // 8
        self._large(counts, small, groups)
        for length in range(small, 0, -1):
            self._best_fit(length, int(counts[length]))

    def _place(self, length: int, first: int, n: int, gap: int) -> None:
        self.runs.append((length, int(self.next[length]), first, self.size - gap))
        self.next[length] += n

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _large(self, counts: np.ndarray, small: int, groups: int) -> None:
        most = max(1, -(-int(counts[small + 1 :].sum()) // groups))
        stock: list[list[list[int]]] = []  # for each group its lengths, longest first, and how many are left
        room = 0
        for length in range(self.size, small, -1):
            left = int(counts[length])
            while left:
                if not room:
                    stock.append([])
                    room = most
                stock[-1].append([length, min(left, room)])
                left, room = left - stock[-1][-1][1], room - stock[-1][-1][1]
        rounded = [g[0][0] for g in stock]
        left = [sum(n for _, n in g) for g in stock]
        largest = 0
        while largest < len(stock):
            if not left[largest]:
                largest += 1
                continue
            filling = self._fullest(rounded, left, largest)
            times = min(left[g] // n for g, n in filling.items())
            runs = [(self._open(times), times, self.size)]
            for g, n in filling.items():
                left[g] -= n * times
                for _ in range(n):
                    runs = list(self._substitute(runs, stock[g]))
            for first, n, gap in runs:
                self.gaps.setdefault(gap, []).append((first, n))

    def _fullest(self, rounded: list[int], left: list[int], largest: int) -> dict[int, int]:
        """Groups and numbers of the fullest sequence with a piece of the largest group."""
        room = self.size - rounded[largest]
        every = (1 << room + 1) - 1
        reach, steps = 1, []  # bit s: the sum s can be made
        for g in range(largest, len(rounded)):
            n = left[g] - (g == largest)
            for _ in range(min(n, room // rounded[g])):
                more = (reach | reach << rounded[g]) & every
                if more == reach:
                    break
                steps.append((g, reach))
                reach = more
            if reach >> room & 1:
                break
        total, filling = reach.bit_length() - 1, {largest: 1}
        for g, before in reversed(steps):
            if not before >> total & 1:
                total -= rounded[g]
                filling[g] = filling.get(g, 0) + 1
        return filling

    def _substitute(self, runs: list[tuple[int, int, int]], stock: list[list[int]]) -> Iterator[tuple[int, int, int]]:
        """Puts one actual piece of a group into each sequence of the runs."""
        for first, n, gap in runs:
            while n:
                length, there = stock[0]
                now = min(n, there)
                self._place(length, first, now, gap)
                yield first, now, gap - length
                first, n, stock[0][1] = first + now, n - now, there - now
                if there == now:
                    stock.pop(0)

    def _best_fit(self, length: int, n: int) -> None:
        while n:
            gap = min((g for g in self.gaps if g >= length), default=0)
            if not gap:
                gap, new = self.size, -(-n // (self.size // length))
                self.gaps[gap] = [(self._open(new), new)]
            first, there = self.gaps[gap].pop()
            now = min(n, there)
            if there > now:
                self.gaps[gap].append((first + now, there - now))
            if not self.gaps[gap]:
                del self.gaps[gap]
            self._place(length, first, now, gap)
            if gap > length:
                self.gaps.setdefault(gap - length, []).append((first, now))
            n -= now


def token_pieces(documents: DataFrame, tokenizer: bytes, size: int, end_id: int, with_ids: bool) -> DataFrame:
    """Each document's ids with the end token, cut after every ``size`` ids.

    ``deal`` is the task and ``number`` counts its pieces of one length, from 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder(WordEncoder, tokenizer))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "deal", "number"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, given = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for at, part in slices(utf8(batch.column(1)), SLICE_BYTES):
                ids, counts = shared.value.encode(part)
                stops = np.cumsum(counts)
                ids = np.insert(ids, stops, end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // size)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(counts[row] - piece * size, size)
                ends = np.r_[0, np.cumsum(length)]
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                order = np.argsort(length, kind="stable")  # numbers within each length
                number = np.empty(len(length), np.int64)
                number[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order]) + given[length[order]]
                given += np.bincount(length, minlength=size + 1)
                columns = [batch.column(0).take(pa.array(row + at)), pa.array(piece.astype(np.int32)), pa.array(piece * size), pa.array(length),
                           pa.array(sums, pa.int64()), pa.array(np.full(len(row), task, np.int32)), pa.array(number)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, deal int, number long" + ", ids array<int>" * with_ids)


def pack_documents(documents: DataFrame, tokenizer: bytes, size: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row a piece: doc_id, piece, start, length, ids_crc32, (ids,) sequence_id and offset.

    Sequences are filled from offset 0 without gaps; a sequence's ids are those of its pieces in
    order of offset.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "packing")
    token_pieces(documents, tokenizer, size, end_id, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    deals = (pieces.agg(F.max("deal")).first()[0] or 0) + 1
    if deals * (size + 1) > BROADCAST_COUNTS:
        deals = DEALS
        pieces = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(DEALS)).cast("int"))
        order = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
        pieces = pieces.withColumn("number", F.row_number().over(order).cast("long") - 1)
    counts = np.zeros((size + 1, deals), np.int64)
    for r in pieces.groupBy("length", "deal").count().toLocalIterator():  # at most BROADCAST_COUNTS rows
        counts[r["length"], r["deal"]] = r["count"]
    plan = Plan(counts.sum(axis=1), size)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((np.cumsum(counts, axis=1) - counts, runs[:, 0] << 44 | runs[:, 1], runs))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, deal: pd.Series, number: pd.Series) -> pd.DataFrame:
        before, keys, runs = shared.value
        number = number.to_numpy() + before[length, deal]
        run = runs[np.searchsorted(keys, length.to_numpy() << 44 | number, side="right") - 1] if len(number) else runs[:0]
        return pd.DataFrame({"sequence_id": run[:, 2] + number - run[:, 1], "offset": run[:, 3]})

    placed = pieces.withColumn("place", place("length", "deal", "number"))  # the ids stay out of Python
    return placed.select(*pieces.drop("deal", "number").columns, "place.sequence_id", "place.offset")
