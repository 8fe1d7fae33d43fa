"""Connected components of a graph that lies in DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import new_run_folder

#: Edges that a task holds at once.
HELD = 1 << 21


def least_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges that reach a smaller one, and the smallest that each reaches."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's edges (a, b) by one from each node to the smallest that it reaches.

    Tasks that make edges may pass them through this first, which saves turns.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def stars() -> pa.RecordBatch:
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*held, strict=True) if held else ((), ())))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in least_reached(a, b)], ["a", "b"])

    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        if sum(len(a) for a, _ in held) >= HELD:
            yield stars()
            held.clear()
    yield stars()


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) its component: (node, component), the smallest node reached.

    In each turn, edges lead on to the smallest neighbour of their smaller end, and those of one
    larger end meet in a task, which joins their smaller ends. It is over when no node has two
    different labels. Every turn is written to the shared folder; only the number
    of unsettled nodes reaches the driver. Edges of a node to itself don't count.
    """
    spark = edges.sparkSession

    def written(df: DataFrame) -> DataFrame:
        folder = new_run_folder(spark, "components")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    # The tasks that made the edges may each have led a node elsewhere; here its edges meet before any join.
    state = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = written(state.repartition("a").mapInArrow(shortened, "a long, b long"))
    while True:
        labels = state.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
            state.select(F.col("b").alias("node"), F.col("b").alias("label")))
        labels = written(labels.groupBy("node").agg(F.min("label").alias("component"), F.max("label").alias("other")))
        if not labels.filter("component != other").count():
            return labels.select("node", "component")
        onward = state.join(labels, state["b"] == labels["node"]).select("a", F.col("component").alias("b"))
        own = labels.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        state = written(onward.unionByName(own).repartition("a").mapInArrow(shortened, "a long, b long"))
