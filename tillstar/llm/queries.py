"""Each operator with production parameters over a folder of tables.

A folder holds ``documents``, ``embeddings``, ``pages``, ``labels`` and ``conversations`` as
Parquet. Every function takes (spark, folder) and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import bpe, collocations, language_model, near_copies, neighbours, packing, quality, repeats, secrets, token_counts, url_rules


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every string of 100 bytes seen earlier in the corpus leaves of each document."""
    return repeats.find_repeats(table(spark, folder, "documents"), length=100).drop("spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4,096."""
    return packing.pack_documents(table(spark, folder, "documents"), bpe.read_vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules; labelled good, non-toxic documents are the trusted ones."""
    trusted = table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    judged = quality.judge_quality(table(spark, folder, "documents"), trusted)
    return judged.select("doc_id", "verdict.*")


USUAL_LIMITS = [2**k for k in range(9, 18)]


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit keeps and loses of the documents' tokens, the usual limits of 512 to 131,072 included."""
    lengths = token_counts.token_lengths(table(spark, folder, "documents"), bpe.read_vocabulary("byte_bpe_50k.tiktoken"))
    return token_counts.context_limits(lengths, USUAL_LIMITS)


def byte_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    return bpe.round_trips(table(spark, folder, "documents"), bpe.read_vocabulary("byte_bpe_50k.tiktoken"))


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and deciding rule of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 85 % alike."""
    return near_copies.near_copies(table(spark, folder, "documents"), n=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id among all."""
    return neighbours.nearest(table(spark, folder, "embeddings"), lambda i: i % 20 == 0, k=20)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a fifth, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score_documents(table(spark, folder, "documents"), held_out)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets as ``kind:start:end``, with the counts and a digest of those found by pattern."""
    found, patterns = secrets.secrets(table(spark, folder, "documents")), secrets.KINDS[:3]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, patterns), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*patterns))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"), top=2000, least=10)
