"""Bronze and silver layers: stamp, deduplicate, validate and standardise.

Silver keeps the order *deduplicate, then validate*: the newest version of an
order is chosen first, and if that version is invalid the order is dropped —
an older valid version never takes its place. The validity filters therefore
sit above the keep-one aggregate, and the raw country is tested before it is
normalised (a lower-case ``unknown`` passes and is stored upper-cased).

Revenue deliberately includes cancelled and returned orders: nothing here
filters on status.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import config, schemas
from tillstar.functions import (
    as_of_date,
    as_of_timestamp,
    date_of,
    impute_customer,
    line_amount,
    map_tender,
    midnight_timestamp,
    normalize_country,
    to_cents,
    to_quantity,
    trim_spaces,
)
from tillstar.operators.dedup import keep_latest, latest_before_and_after

AsOf = _dt.datetime | str | None

WEB_ORDER_BY_NEWEST = ["order_date", "landed_at"]
POS_ORDER_BY_NEWEST = ["sale_datetime", "landed_at"]
AUDIT_COLUMNS = {"landed_at", "_loaded_at"}


def _stamp(df: DataFrame, as_of: AsOf) -> DataFrame:
    return df.withColumn("_loaded_at", as_of_timestamp(as_of))


def bronze_web(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The raw web feed unchanged, each row stamped with ``_loaded_at = as_of``."""
    return _stamp(raw, as_of)


def bronze_pos(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The raw receipt feed unchanged, each row stamped with ``_loaded_at = as_of``."""
    return _stamp(raw, as_of)


def tie_columns(df: DataFrame, key: str, newest: list[str]) -> list[str]:
    """The columns that settle ties between versions of an order, in feed order."""
    skip = {key} | set(newest) | AUDIT_COLUMNS
    return [c for c in df.columns if c not in skip]


def dedup_web(bronze: DataFrame, count_as: str | None = None) -> DataFrame:
    """Newest row per ``order_id``: latest date (NULL latest), then latest landing.

    Remaining ties fall to the other raw columns in feed order, ascending with
    NULLs last, so the result never depends on partitioning. ``count_as``
    adds each order's raw row count.
    """
    newest = [c for c in WEB_ORDER_BY_NEWEST if c in bronze.columns]
    return keep_latest(bronze, ["order_id"], newest, tie_columns(bronze, "order_id", newest), count_as)


def dedup_pos(bronze: DataFrame, count_as: str | None = None) -> DataFrame:
    """Newest row per ``receipt_no``, ordered as :func:`dedup_web`."""
    newest = [c for c in POS_ORDER_BY_NEWEST if c in bronze.columns]
    return keep_latest(bronze, ["receipt_no"], newest, tie_columns(bronze, "receipt_no", newest), count_as)


def web_versions(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Newest row per ``order_id`` before and after ``new`` rows arrived, chosen as by :func:`dedup_web`."""
    tie = tie_columns(earlier, "order_id", WEB_ORDER_BY_NEWEST)
    return latest_before_and_after(earlier, new, "order_id", WEB_ORDER_BY_NEWEST, tie)


def pos_versions(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Newest row per ``receipt_no`` before and after ``new`` rows arrived, chosen as by :func:`dedup_pos`."""
    tie = tie_columns(earlier, "receipt_no", POS_ORDER_BY_NEWEST)
    return latest_before_and_after(earlier, new, "receipt_no", POS_ORDER_BY_NEWEST, tie)


def web_validity(as_of: AsOf = None, blocked_country: str = config.WEB_BLOCKED_COUNTRY) -> Column:
    """True for a web row that may enter silver; NULL in any tested column fails."""
    return F.coalesce(
        (F.col("order_date") <= as_of_date(as_of))
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & (F.col("country") != F.lit(blocked_country)),
        F.lit(False),
    )


def pos_validity(as_of: AsOf = None, blocked_country: str = config.POS_BLOCKED_COUNTRY) -> Column:
    """True for a receipt row that may enter silver; the time is compared inclusively."""
    return F.coalesce(
        (F.col("sale_datetime") <= as_of_timestamp(as_of))
        & (F.col("qty") > 0)
        & (F.col("item_price") > 0)
        & (F.col("country") != F.lit(blocked_country)),
        F.lit(False),
    )


def valid_web(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Rows passing the web validity rules."""
    return df.where(web_validity(as_of))


def valid_pos(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Rows passing the store validity rules."""
    return df.where(pos_validity(as_of))


def web_sale(as_of: AsOf = None) -> list[Column]:
    """A web row's columns in the shared sales shape."""
    return [
        F.col("order_id"),
        F.col("order_date"),
        midnight_timestamp("order_date").alias("transaction_timestamp"),
        impute_customer("customer_id", config.GUEST_CUSTOMER).alias("customer_id"),
        trim_spaces("customer_name").alias("customer_name"),
        normalize_country("country").alias("country"),
        F.col("product_id"),
        F.col("category"),
        to_quantity("quantity").alias("quantity"),
        to_cents("unit_price").alias("unit_price"),
        line_amount("quantity", "unit_price").alias("total_amount"),
        F.col("payment_method"),
        F.col("order_status"),
        F.col("platform"),
        F.lit(config.WEB).alias("sales_channel"),
        as_of_timestamp(as_of).alias("_transformed_at"),
    ]


def standardize_web(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Web rows in the shared sales shape."""
    return df.select(*web_sale(as_of))


def pos_sale(as_of: AsOf = None) -> list[Column]:
    """A receipt row's columns in the shared sales shape, plus store, register and cashier."""
    return [
        F.col("receipt_no").alias("order_id"),
        F.col("sale_datetime").alias("transaction_timestamp"),
        date_of("sale_datetime").alias("order_date"),
        impute_customer("loyalty_card_no", config.WALK_IN_CUSTOMER).alias("customer_id"),
        F.lit(config.POS_CUSTOMER_NAME).alias("customer_name"),
        normalize_country("country").alias("country"),
        F.col("item_code").alias("product_id"),
        F.col("department").alias("category"),
        to_quantity("qty").alias("quantity"),
        to_cents("item_price").alias("unit_price"),
        line_amount("qty", "item_price").alias("total_amount"),
        map_tender("tender_type").alias("payment_method"),
        F.lit(config.POS_ORDER_STATUS).alias("order_status"),
        F.lit(config.POS_PLATFORM).alias("platform"),
        F.col("store_location"),
        F.col("register_no"),
        F.col("cashier_id"),
        F.lit(config.POS).alias("sales_channel"),
        as_of_timestamp(as_of).alias("_transformed_at"),
    ]


def standardize_pos(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Receipt rows in the shared sales shape, plus store, register and cashier."""
    return df.select(*pos_sale(as_of))


def silver_web(bronze: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Clean web sales: keep the newest row per order, validate it, standardise it."""
    return standardize_web(valid_web(dedup_web(bronze), as_of), as_of)


def silver_pos(bronze: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Clean store sales: keep the newest row per receipt, validate it, standardise it."""
    return standardize_pos(valid_pos(dedup_pos(bronze), as_of), as_of)


def conform_sales(web: DataFrame, pos: DataFrame) -> DataFrame:
    """Both silver tables stacked by column name in the shared sales columns.

    No row is merged or removed; equal ids in the two channels stay apart.
    """
    cols = schemas.SALES_COLUMNS
    return web.select(*cols).unionByName(pos.select(*cols))


def conformed_from_raw(web_raw: DataFrame, pos_raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Conformed sales straight from the two raw feeds (bronze → silver → union)."""
    return conform_sales(
        silver_web(bronze_web(web_raw, as_of), as_of),
        silver_pos(bronze_pos(pos_raw, as_of), as_of),
    )
