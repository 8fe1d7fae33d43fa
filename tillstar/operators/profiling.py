"""Profiles and quarantine of the raw feeds.

These jobs look at raw rows before cleaning: how many there are, which ids
repeat, which country values fall outside the accepted codes, and which rows
never reach silver and why. Each is a handful of partial aggregates; none
ranks rows per id, so a hot id or a large group of identical copies is
collapsed inside the map tasks before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import config
from tillstar.functions import as_of_date, as_of_timestamp
from tillstar.operators import cleansing
from tillstar.operators.joins import join_splitting_hot_keys, top_counted

AsOf = _dt.datetime | str | None


@dataclass(frozen=True)
class FeedShape:
    """Where a feed keeps the columns the profiles look at."""

    channel: str
    id: str
    customer: str
    time: str
    quantity: str
    price: str
    blocked_country: str
    time_is_date: bool


WEB_SHAPE = FeedShape(config.WEB, "order_id", "customer_id", "order_date", "quantity", "unit_price",
                      config.WEB_BLOCKED_COUNTRY, True)
POS_SHAPE = FeedShape(config.POS, "receipt_no", "loyalty_card_no", "sale_datetime", "qty", "item_price",
                      config.POS_BLOCKED_COUNTRY, False)

PROFILE_MEASURES = (
    "raw_rows", "distinct_ids", "null_ids", "repeated_rows", "null_customers", "null_times",
    "future_rows", "nonpositive_quantity", "nonpositive_price", "blocked_country",
)


def _future(shape: FeedShape, as_of: AsOf) -> Column:
    limit = as_of_date(as_of) if shape.time_is_date else as_of_timestamp(as_of)
    return F.col(shape.time) > limit


def raw_feed_profile(web_raw: DataFrame, pos_raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Volumes, ids, repeats and known-fault counts per channel (sales_channel, measure, value)."""
    parts = []
    for raw, shape in ((web_raw, WEB_SHAPE), (pos_raw, POS_SHAPE)):
        feed_columns = [c for c in raw.columns if not c.startswith("_")]
        one = raw.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(shape.id).alias("distinct_ids"),
            F.count_if(F.col(shape.id).isNull()).alias("null_ids"),
            F.count_if(F.col(shape.customer).isNull()).alias("null_customers"),
            F.count_if(F.col(shape.time).isNull()).alias("null_times"),
            F.count_if(_future(shape, as_of)).alias("future_rows"),
            F.count_if(F.col(shape.quantity) <= 0).alias("nonpositive_quantity"),
            F.count_if(F.col(shape.price) <= 0).alias("nonpositive_price"),
            F.count_if(F.col("country") == F.lit(shape.blocked_country)).alias("blocked_country"),
        )
        # Each distinct full row with its number of copies; copies collapse map-side.
        copies = raw.groupBy(*feed_columns).agg(F.count(F.lit(1)).alias("copies"))
        repeated = copies.agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
        measures = [m for m in PROFILE_MEASURES if m != "repeated_rows"]
        stacked = one.select(
            F.explode(
                F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
                          for m in measures])
            ).alias("r")
        ).select("r.*")
        repeated_row = repeated.select(
            F.lit("repeated_rows").alias("measure"),
            F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("value"),
        )
        parts.append(
            stacked.unionByName(repeated_row).select(F.lit(shape.channel).alias("sales_channel"), "measure", "value")
        )
    return parts[0].unionByName(parts[1])


def duplicate_order_ids(web_raw: DataFrame, pos_raw: DataFrame) -> DataFrame:
    """Ids on two or more raw rows: row_count and distinct full versions, per channel.

    First every distinct full row is counted (copies collapse map-side), then
    the versions are summed per id (a hot id collapses map-side again).
    """
    parts = []
    for raw, shape in ((web_raw, WEB_SHAPE), (pos_raw, POS_SHAPE)):
        feed_columns = [c for c in raw.columns if not c.startswith("_")]
        copies = raw.where(F.col(shape.id).isNotNull()).groupBy(*feed_columns).agg(
            F.count(F.lit(1)).alias("copies")
        )
        per_id = copies.groupBy(shape.id).agg(
            F.sum("copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        parts.append(
            per_id.where(F.col("row_count") >= 2).select(
                F.lit(shape.channel).alias("sales_channel"),
                F.col(shape.id).alias("order_id"),
                "row_count",
                "distinct_rows",
            )
        )
    return parts[0].unionByName(parts[1])


def country_value_violations(
    web_raw: DataFrame, pos_raw: DataFrame, accepted: Sequence[str] = config.ACCEPTED_COUNTRIES
) -> DataFrame:
    """Raw country values outside ``accepted`` (exact text), with row counts, per channel."""
    parts = []
    for raw, shape in ((web_raw, WEB_SHAPE), (pos_raw, POS_SHAPE)):
        parts.append(
            raw.where(F.col("country").isNotNull() & ~F.col("country").isin(*accepted))
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(shape.channel).alias("sales_channel"), "country", "row_count")
        )
    return parts[0].unionByName(parts[1])


def _reason(shape: FeedShape, as_of: AsOf) -> Column:
    """First failed validity rule of a row, NULL when it passes."""
    t, q, p, c = (F.col(x) for x in (shape.time, shape.quantity, shape.price, "country"))
    limit = as_of_date(as_of) if shape.time_is_date else as_of_timestamp(as_of)
    return (
        F.when(t.isNull() | (t > limit), F.lit("bad_date"))
        .when(q.isNull() | (q <= 0), F.lit("bad_quantity"))
        .when(p.isNull() | (p <= 0), F.lit("bad_price"))
        .when(c.isNull() | (c == F.lit(shape.blocked_country)), F.lit("bad_country"))
    )


def _rejected_one(raw: DataFrame, shape: FeedShape, as_of: AsOf, row_id: str) -> DataFrame:
    dedup = cleansing.dedup_web if shape.channel == config.WEB else cleansing.dedup_pos
    # The row identity is the last tie-breaker, so exactly one copy of the
    # newest version is kept and the other copies are superseded.
    winners = dedup(raw, count_as="_raw_rows").select(
        F.col(shape.id).alias("_w_id"),
        F.col(row_id).alias("_w_row"),
        _reason(shape, as_of).alias("_w_reason"),
        F.col("_raw_rows"),
    )
    # One winner per id; the ids carrying most raw rows (the NULL id
    # included), counted by the same aggregate, meet their winners through a
    # broadcast, the rest by shuffle.
    hot = top_counted(winners, "_w_id", "_raw_rows")
    joined = join_splitting_hot_keys(
        raw.select(shape.id, "landed_at", row_id), winners.drop("_raw_rows"), shape.id, "_w_id", "inner",
        null_safe=True, hot=hot,
    )
    reason = F.when(F.col(row_id) != F.col("_w_row"), F.lit("superseded")).otherwise(F.col("_w_reason"))
    return joined.select(
        F.lit(shape.channel).alias("sales_channel"),
        F.col(shape.id).alias("order_id"),
        F.col("landed_at"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def rejected_sales(web_raw: DataFrame, pos_raw: DataFrame, as_of: AsOf = None, row_id: str = "_row_id") -> DataFrame:
    """Raw rows that yield no silver row, each with the reason it was dropped.

    ``superseded`` when another row of its id was kept; otherwise the kept
    row's first failed rule: bad_date, bad_quantity, bad_price, bad_country.
    Both feeds must carry a unique per-row identity column ``row_id`` (see
    :func:`tillstar.sources.feeds.with_row_identity`), which separates
    identical copies without ranking them in one task.
    """
    return _rejected_one(web_raw, WEB_SHAPE, as_of, row_id).unionByName(
        _rejected_one(pos_raw, POS_SHAPE, as_of, row_id)
    )
