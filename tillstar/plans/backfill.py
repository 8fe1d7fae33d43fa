"""Rebuild the stored daily mart for a date range only.

Deduplication spans all dates (a late correction may move an order into or
out of the range), so the range cannot simply be cut from the feeds. But an
order can only land in the range if at least one of its raw rows is dated in
the range: the kept row is one of the order's own rows. The job therefore

1. finds the ids with a raw row dated in the range (a filtered scan);
2. keeps only those ids' rows (a semi-join; the id set is broadcast when
   its size is within the bound, otherwise shuffled with hot ids split off);
3. runs the normal keep-newest, validation and mart logic on them, and keeps
   the mart rows dated in the range.

A narrow range over a year of sales therefore shuffles a small fraction of
the feeds. The mart itself is small (one row per date, channel and country),
so the new version is the stored rows outside the range, untouched, plus the
recomputed rows inside it, committed in one step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators import cleansing, marts
from tillstar.operators.joins import join_dimension
from tillstar.sources.tables import TableStore

AsOf = _dt.datetime | str | None


def _in_range(col: Column, start: _dt.date, end: _dt.date) -> Column:
    return col.cast("date").between(F.lit(start), F.lit(end))


def _rows_of_ids_in_range(raw: DataFrame, key: str, time: str, start: _dt.date, end: _dt.date) -> DataFrame:
    ids = raw.where(_in_range(F.col(time), start, end)).select(F.col(key).alias("_id")).distinct()
    # NULL ids form one order group too, so the ids are matched NULL-safely.
    return join_dimension(raw, ids, key, "left_semi", dim_key="_id", null_safe=True)


def mart_for_range(
    web_raw: DataFrame, pos_raw: DataFrame, start: _dt.date, end: _dt.date, as_of: AsOf = None
) -> DataFrame:
    """Daily mart rows dated ``start``..``end`` (inclusive), computed from the whole feeds."""
    web = _rows_of_ids_in_range(web_raw, "order_id", "order_date", start, end)
    pos = _rows_of_ids_in_range(pos_raw, "receipt_no", "sale_datetime", start, end)
    conformed = cleansing.conformed_from_raw(web, pos, as_of)
    return marts.daily_channel_performance(marts.fact_sales(conformed)).where(
        _in_range(F.col("order_date"), start, end)
    )


def mart_date_backfill(
    store: TableStore,
    web_raw: DataFrame,
    pos_raw: DataFrame,
    start: _dt.date,
    end: _dt.date,
    as_of: AsOf = None,
    table: str = "gold_daily_channel_performance",
) -> DataFrame:
    """Replace the stored mart's rows dated in the range; return the stored rows in the range.

    Dates in the range that no longer have sales lose their rows; rows of
    other dates are carried over unchanged, even if stale. Rerunning gives the
    same table.
    """
    current = store.read(table)
    kept = current.where(~_in_range(F.col("order_date"), start, end))
    fresh = mart_for_range(web_raw, pos_raw, start, end, as_of).select(*current.columns)
    location = store.write_version(kept.unionByName(fresh), table)
    store.commit({table: location})
    return store.read(table).where(_in_range(F.col("order_date"), start, end))
