"""Readers of the raw feeds and the product master, with declared schemas.

The feeds land as Parquet; each reader passes the declared type so the scan
never infers one, and projects the columns in their declared order. Column
pruning and filters of later steps still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar import schemas

WEB_FEED_TABLE = "web_order_feed"
POS_FEED_TABLE = "pos_receipt_feed"
CATALOG_TABLE = "product_catalog"


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(folder: str, table: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{table}.parquet")


def read_web_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw web order feed at ``path`` (a Parquet file or folder)."""
    return _read_declared(spark, path, schemas.WEB_FEED)


def read_pos_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw store receipt feed at ``path``."""
    return _read_declared(spark, path, schemas.POS_FEED)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The product master at ``path``."""
    return _read_declared(spark, path, schemas.CATALOG)


def read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both raw feeds from a folder holding ``web_order_feed`` and ``pos_receipt_feed``."""
    return (
        read_web_feed(spark, table_path(folder, WEB_FEED_TABLE)),
        read_pos_feed(spark, table_path(folder, POS_FEED_TABLE)),
    )


def read_catalog_in(spark: SparkSession, folder: str) -> DataFrame:
    """The product master from a folder of tables."""
    return read_catalog(spark, table_path(folder, CATALOG_TABLE))


def with_row_identity(df: DataFrame, name: str = "_row_id") -> DataFrame:
    """Add a unique, deterministic identity per row of a file-backed feed.

    The identity is the source file (as a 64-bit hash of its path, to keep
    shuffled rows small) and the row's position in it, taken from the
    file-source metadata: it survives recomputation after a lost executor,
    and needs no shuffle or ranking to assign. It only has to tell apart rows
    of the same order id, for which a path-hash collision at the same row
    position is not a practical concern.
    """
    return df.withColumn(
        name,
        F.struct(
            F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row")
        ),
    )
