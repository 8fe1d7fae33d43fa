"""Exact answers on token lengths for every context limit, from one histogram.

Documents are encoded whole and counted by their number of ids. The histogram has a row for
each length that occurs and for each limit asked for; running sums over it give, for a limit of that length, the documents
that fit, the tokens of all and the tokens left when longer documents are cut to the limit.
Sums run inside blocks of lengths and over the blocks, so no task holds the whole histogram.

Defined cases: NULL and empty texts have length 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.bpe import SLICE_BYTES, ByteEncoder, encoder
from tillstar.llm.text import slices, utf8
from tillstar.session import new_run_folder

BLOCK = 1024


def token_lengths(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``length``: the number of ids of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(encoder(ByteEncoder, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(utf8(batch.column(0)), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(shared.value.count(part))], ["length"])

    return documents.select(F.col("text").cast("string")).mapInArrow(run, "length long")


def context_limits(lengths: DataFrame, limits: Iterable[int] = ()) -> DataFrame:
    """One row for each length that occurs, read as a context limit, and for each of ``limits``.

    Columns: context_limit, documents (of just this length), documents_longer, quantile (share of
    documents at or below the limit), total_tokens, kept_tokens (longer documents cut to the
    limit) and lost_tokens.
    """
    asked = lengths.sparkSession.createDataFrame([(x, 0) for x in limits], "length long, n long")
    folder = new_run_folder(lengths.sparkSession, "token-counts")  # stored, as it is read twice
    counted = lengths.select("length", F.lit(1).cast("long").alias("n")).union(asked).groupBy("length").agg(F.sum("n").alias("n"))
    counted.write.parquet(folder)
    histogram = lengths.sparkSession.read.parquet(folder).withColumn("block", F.floor(F.col("length") / BLOCK))
    tokens = F.col("length") * F.col("n")
    blocks = histogram.groupBy("block").agg(F.sum("n").alias("n"), F.sum(tokens).alias("tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)  # one row for 1,024 lengths
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("n_later"),
                           F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("tokens_later"),
                           F.sum("n").over(every).alias("n_all"), F.sum("tokens").over(every).alias("tokens_all")).filter("n_all > 0")
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("n_later") + F.coalesce(F.sum("n").over(within), F.lit(0))
    beyond = F.col("tokens_later") + F.coalesce(F.sum(tokens).over(within), F.lit(0))
    return (histogram.join(blocks, "block").withColumn("longer", longer).withColumn("beyond", beyond)
            .withColumn("lost", F.col("beyond") - F.col("longer") * F.col("length"))
            .select(F.col("length").alias("context_limit"), F.col("n").alias("documents"), F.col("longer").alias("documents_longer"),
                    (1 - F.col("longer") / F.col("n_all")).alias("quantile"), F.col("tokens_all").alias("total_tokens"),
                    (F.col("tokens_all") - F.col("lost")).alias("kept_tokens"), F.col("lost").alias("lost_tokens")))
