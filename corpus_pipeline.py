"""Pretraining corpus from raw documents: filter, drop near copies, cut repeats, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet in
the shared folder and read again as the next stage's documents. All but the last return the
columns of ``documents``; the last returns where each piece lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import bpe, near_copies, packing, quality, repeats
from tillstar.session import new_run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality = 1 and toxic = 0")
    verdict = "verdict"
    while verdict in docs.columns:
        verdict = "_" + verdict
    return quality.judge_quality(docs, trusted, into=verdict).filter(f"{verdict}.kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are 80 % alike."""
    return near_copies.one_of_each(docs, n=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes or more that stand earlier in the corpus."""
    return repeats.remove_repeats(docs, length=100)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4,096, with the ids of each piece."""
    return packing.pack_documents(docs, bpe.read_vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_run_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
