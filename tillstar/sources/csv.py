"""Headered CSV export and import of the raw feeds, losing nothing.

Spark's CSV writer trims leading and trailing white space by default, which
would change raw values (a padded country code is a fault the cleaning rules
must see), so both directions keep white space. Quotes are doubled inside
quoted fields, text is UTF-8, and values may span lines. Timestamps are
written as plain text, so no time-zone shift can occur, and read back through the declared schema. Reading is ``FAILFAST``: a row
that does not fit the schema fails the read instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar import schemas

READ_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(
    df: DataFrame, path: str, whole_seconds: tuple[str, ...] = (), mode: str = "errorifexists", compression: str = "none"
) -> None:
    """Write ``df`` as a folder of headered CSV files, compressed if asked (``gzip``).

    Timestamps are written with six decimals, those of ``whole_seconds``
    without. Their text comes from a plain cast: a date pattern would read a
    zone-free time as one of the session's zone and move it.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = F.col(field.name).cast("string")
            seconds = F.substring(text, 1, 19)
            micros = F.concat(seconds, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
            cols.append((seconds if field.name in whole_seconds else micros).alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).write.mode(mode).options(**_COMMON).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, empty_as_null: bool = False) -> DataFrame:
    """Read a folder of headered CSV files with a declared schema, failing on bad rows.

    Files without ``landed_at``, as the shops export them, are read with NULL
    there. ``empty_as_null`` reads empty text as NULL too.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true")
    if "landed_at" in schema.fieldNames() and "landed_at" not in reader.csv(path).columns:
        twelve = T.StructType([f for f in schema.fields if f.name != "landed_at"])
        rows = read_csv(spark, path, twelve, empty_as_null)
        return rows.withColumn("landed_at", F.lit(None).cast(schema["landed_at"].dataType)).select(*schema.fieldNames())
    rows = (
        reader.option("mode", "FAILFAST")
        .option("timestampNTZFormat", READ_TIMESTAMP)
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    if not empty_as_null:
        return rows
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})


def write_web_csv(df: DataFrame, path: str) -> None:
    """Export the web feed (13 columns) as headered CSV."""
    write_csv(df.select(*schemas.WEB_FEED.fieldNames()), path)


def write_pos_csv(df: DataFrame, path: str) -> None:
    """Export the receipt feed as headered CSV, till times as ``yyyy-MM-dd HH:mm:ss``."""
    write_csv(df.select(*schemas.POS_FEED.fieldNames()), path, ("sale_datetime",))


def read_web_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a web feed exported as headered CSV."""
    return read_csv(spark, path, schemas.WEB_FEED)


def read_pos_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a receipt feed exported as headered CSV."""
    return read_csv(spark, path, schemas.POS_FEED)
