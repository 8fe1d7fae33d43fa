"""Keep one row per key: the newest version of each order or receipt.

A feed may resend an order many times, and one id can carry a large share of
all rows. Ranking every row with a window would send each id's rows to one
task and sort them there. Instead the newest row is the *minimum* of a
struct whose fields encode the ordering, which Spark computes as a partial
aggregate inside every map task before the shuffle: however hot an id is,
each task forwards at most one candidate row for it.

Ordering of the candidates for one key:

1. every ``newest_first`` column descending, a NULL counting as the newest;
2. then every ``tie`` column ascending, NULLs last.

Rows equal in all of these are identical, so any of them is the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FAR_FUTURE = "9999-12-31 23:59:59.999999"


def _descending(col: Column, dtype: T.DataType) -> Column:
    """A value that sorts ascending exactly when ``col`` sorts descending."""
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.TimestampNTZType):
        # Interval to a far-future instant: no time zone is involved.
        return F.lit(_FAR_FUTURE).cast("timestamp_ntz") - col
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"cannot order {dtype.simpleString()} newest-first")


def _ascending(key: Column, dtype: T.DataType) -> Column:
    """The value that :func:`_descending` turned into ``key``."""
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(-key)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(_FAR_FUTURE).cast("timestamp_ntz") - key
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(-key)
    return -key


def ordering_struct(
    df: DataFrame, newest_first: Sequence[str], tie: Sequence[str], carry: Sequence[str] = ()
) -> Column:
    """Struct whose ascending order is the keep-one order of a row.

    ``carry`` columns ride along after the ordering fields; they never decide
    the order because the ordering fields already identify the row. Newest-first columns
    are read back from their keys, so no row carries them twice through a shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, name in enumerate(newest_first):
        col = F.col(name)
        fields.append(col.isNotNull().alias(f"n{i}_known"))
        fields.append(_descending(col, types[name]).alias(f"n{i}_key"))
    for i, name in enumerate(tie):
        col = F.col(name)
        fields.append(col.isNull().alias(f"t{i}_null"))
        fields.append(col.alias(name))
    for name in carry:
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    tie: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys`` value (NULL keys form one group), columns unchanged.

    ``tie`` defaults to every other column in schema order. ``count_as``
    adds the number of rows each key had, from the same aggregate.
    """
    keys = list(keys)
    newest_first = [c for c in newest_first if c in df.columns]
    taken = set(keys) | set(newest_first)
    if tie is None:
        tie = [c for c in df.columns if c not in taken]
    carry = [c for c in df.columns if c not in taken and c not in tie]
    best = ordering_struct(df, newest_first, tie, carry)
    counts = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    winners = df.groupBy(*keys).agg(F.min(best).alias("_best"), *counts)
    return winners.select(*_row(df, keys, newest_first, "_best"), *([F.col(count_as)] if count_as else []))


def _row(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str], best: str) -> list[Column]:
    """The columns of ``df`` from its keys and an ordering struct named ``best``."""
    newest = {c: _ascending(F.col(f"{best}.n{i}_key"), df.schema[c].dataType).alias(c) for i, c in enumerate(newest_first)}
    return [F.col(c) if c in keys else newest[c] if c in newest else F.col(f"{best}.{c}").alias(c) for c in df.columns]


def latest_before_and_after(earlier: DataFrame, new: DataFrame, key: str, newest_first: Sequence[str], tie: Sequence[str]) -> DataFrame:
    """Per ``key`` the newest row of ``earlier`` and that of both together, as structs ``before`` and ``after``.

    ``before`` is NULL for a key that ``earlier`` lacks; ``sent`` tells whether ``new`` holds
    the key. One aggregate finds them, so no join has to match them, and each row takes part once.
    """
    rows = earlier.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    best = ordering_struct(earlier, newest_first, tie)
    found = rows.groupBy(key).agg(F.min(F.when(~F.col("_new"), best)).alias("_before"), F.min(F.when(F.col("_new"), best)).alias("_sent"))
    found = found.withColumn("_after", F.least("_before", "_sent"))
    before, after = (F.struct(*_row(earlier, [key], newest_first, b)) for b in ("_before", "_after"))
    return found.select(
        F.when(F.col("_before").isNotNull(), before).alias("before"), after.alias("after"), F.col("_sent").isNotNull().alias("sent")
    )
