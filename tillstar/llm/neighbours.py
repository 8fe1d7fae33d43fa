"""Nearest neighbours by inner product from a hash-prefix forest.

Vectors are turned into long bit strings, one for each tree, by random hyperplanes; vectors
are first lifted by one component to equal length, so that a larger inner product means a
smaller angle. A tree is the sorted array of its strings. A query descends every tree to its longest
matching prefix; then all trees ascend together, one bit at a time, until enough candidates
share the prefix. Candidates are scored exactly, in double precision.

Rows are dealt evenly over blocks of about ``BLOCK`` vectors, each with a forest of its own,
and the stated queries visit every block; a block returns its best ``k``, so what is shuffled
follows the number of queries. Of equal vectors only the k + 1 smallest ids can be among
anyone's nearest, so the others leave before, and a vector that fills a third of the table
weighs no more than one.

Defined cases: vectors that are NULL, zero, of another dimension than most or hold NULL or
non-finite components take no part, nor do rows without id. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384
TREES = 48
BITS = 32
#: Share of a block's vectors that a query looks at before it stops ascending.
SHARE = 0.6


class Forest:
    """Sorted bit strings of a block's vectors, by tree."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((vectors.shape[1] + 1, TREES * BITS)).astype(np.float32)
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        strings = self.strings(np.c_[vectors, lift])
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, lifted: np.ndarray) -> np.ndarray:
        """Bit strings as numbers: a row for each vector, a column for each tree."""
        bits = (lifted.astype(np.float32) @ self.planes > 0).reshape(len(lifted), TREES, BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def candidates(self, query: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query the positions that share the longest prefixes in any tree, ``enough`` at least."""
        strings = self.strings(np.c_[query, np.zeros(len(query))])
        level = np.full(len(query), BITS)  # bits that may differ; starts at all and halves down
        low, high = np.zeros(len(query), np.int64), np.full(len(query), BITS)
        while (low < high).any():
            level = (low + high) // 2
            first, last = self._range(strings, level)
            full = (last - first).sum(axis=1) >= enough
            high, low = np.where(full, level, high), np.where(full, low, np.minimum(level + 1, high))
        for drop, own in zip(high.tolist(), strings, strict=True):
            found = np.zeros(len(self.order), bool)
            while True:
                first, last = self._range(own[None], np.array([drop]))
                for tree, (a, b) in enumerate(zip(first[0].tolist(), last[0].tolist(), strict=True)):
                    found[self.order[a:b, tree]] = True
                if drop >= BITS or np.count_nonzero(found) >= min(enough, len(found)):
                    break
                drop += 1
            yield np.flatnonzero(found)

    def _range(self, strings: np.ndarray, drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings lie that agree but for the last ``drop`` bits."""
        start = strings >> drop[:, None] << drop[:, None]
        stop = start + (1 << drop[:, None])
        columns = range(self.sorted.shape[1])
        return tuple(np.stack([np.searchsorted(self.sorted[:, t], x[:, t]) for t in columns], axis=1) for x in (start, stop))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of rows that take part, equal vectors apart from each other."""
    v = F.col(vector).cast("array<double>")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), v.alias("v")).filter(F.col("id").isNotNull() & whole)
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("v") == (size["size"] if size else 0))


def nearest(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding", share: float = SHARE) -> DataFrame:
    """The ``k`` nearest found of each query (rows for which ``is_query(id)`` holds), itself excluded.

    Columns: query_id, rank (from 1), vec_id, score (inner product).
    """
    spark = vectors.sparkSession
    rows = usable(vectors, key, vector)
    count, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    blocks = max(1, -(-count // BLOCK))
    # Equal vectors are thinned in parts first, so a very common one is never one task's work.
    copies = Window.partitionBy("hash", "part").orderBy("id")
    thin = (rows.withColumn("hash", F.xxhash64("v")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
            .withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k + 1).withColumn("part", F.lit(0))
            .withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k + 1))
    indexed = thin.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "v")
    asking = rows.filter(is_query(F.col("id"))).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows are sorted by block, indexed vectors before queries."""
        block, ids, parts, forest = None, [], [], None
        for batch in batches:
            blocks, asks, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1, 2))
            values = batch.column(3).flatten().to_numpy().reshape(len(own), -1) if len(own) else None
            edges = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])]) if len(own) else []
            for a, b in zip(edges, [*edges[1:], len(own)], strict=True):
                if blocks[a] != block:
                    block, ids, parts, forest = blocks[a], [], [], None
                if not asks[a]:
                    ids.append(own[a:b])
                    parts.append(values[a:b])
                    continue
                if not ids:
                    continue
                if forest is None:
                    known, data = np.concatenate(ids), np.concatenate(parts)
                    forest = Forest(data, longest)
                yield from answer(forest, known, data, own[a:b], values[a:b])

    def answer(forest, known, data, asked, values) -> Iterator[pa.RecordBatch]:
        enough = max(int(share * len(known)), 8 * k)
        out = []
        for name, query, found in zip(asked, values, forest.candidates(values, enough), strict=True):
            found = found[known[found] != name]
            score = data[found] @ query
            if len(found) > k:
                near = np.flatnonzero(score >= np.partition(score, -k)[-k])
                found, score = found[near], score[near]
            best = np.lexsort((known[found], -score))[:k]
            out.append((np.full(len(best), name), known[found[best]], score[best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    found = (indexed.unionByName(asking).repartition(max(blocks, 1), "block").sortWithinPartitions("block", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
