"""Scalar column expressions of the warehouse."""

from tillstar.functions.expressions import (
    as_of_date,
    as_of_timestamp,
    count_text,
    date_of,
    impute_customer,
    line_amount,
    map_tender,
    mean_money,
    midnight_timestamp,
    money_text,
    normalize_country,
    ratio_to_cents,
    safe_ratio,
    sum_money,
    surrogate_key,
    to_cents,
    to_quantity,
    trim_spaces,
)

__all__ = [
    "as_of_date",
    "as_of_timestamp",
    "count_text",
    "date_of",
    "impute_customer",
    "line_amount",
    "map_tender",
    "mean_money",
    "midnight_timestamp",
    "money_text",
    "normalize_country",
    "ratio_to_cents",
    "safe_ratio",
    "sum_money",
    "surrogate_key",
    "to_cents",
    "to_quantity",
    "trim_spaces",
]
