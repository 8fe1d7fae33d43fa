"""Column expressions shared by the cleaning, mart and report jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar import config

ColumnLike = Column | str


def _c(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_of_timestamp(as_of: _dt.datetime | str | None) -> Column:
    """The run clock as a zone-free timestamp literal.

    Parsing text into ``timestamp_ntz`` never consults the session time zone,
    so the same clock gives the same cut-offs on every cluster.
    """
    if as_of is None:
        as_of = config.DEFAULT_AS_OF
    text = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def as_of_date(as_of: _dt.datetime | str | None) -> Column:
    """Calendar date of the run clock."""
    return as_of_timestamp(as_of).cast("date")


def impute_customer(col: ColumnLike, sentinel: str) -> Column:
    """Replace a NULL customer id by the channel's sentinel; blank text stays."""
    return F.coalesce(_c(col), F.lit(sentinel))


def trim_spaces(col: ColumnLike) -> Column:
    """Strip leading and trailing spaces only; tabs and other white space stay."""
    return F.btrim(_c(col), F.lit(" "))


def normalize_country(col: ColumnLike) -> Column:
    """Edge spaces removed, then upper-cased; no lookup against a code list."""
    return F.upper(trim_spaces(col))


def midnight_timestamp(col: ColumnLike) -> Column:
    """A date as the zone-free timestamp of its midnight."""
    return _c(col).cast("timestamp_ntz")


def date_of(col: ColumnLike) -> Column:
    """The calendar date of a zone-free timestamp."""
    return _c(col).cast("date")


def to_quantity(col: ColumnLike) -> Column:
    """A quantity as a 32-bit integer."""
    return _c(col).cast("int")


def to_cents(col: ColumnLike) -> Column:
    """A decimal rounded half away from zero to two places, as ``decimal(10,2)``."""
    return F.round(_c(col), 2).cast("decimal(10,2)")


def line_amount(quantity: ColumnLike, price: ColumnLike) -> Column:
    """Raw quantity times raw price, rounded to cents after multiplying.

    The quantity is widened to a decimal so the product is exact before the
    single rounding step.
    """
    return to_cents(_c(quantity).cast("decimal(10,0)") * _c(price))


def sum_money(col: ColumnLike) -> Column:
    """Exact sum of a money column, widened so large totals cannot overflow."""
    return F.sum(_c(col)).cast("decimal(18,2)")


def ratio_to_cents(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Division of decimals keeps twenty fractional digits, so the one rounding
    step sees the exact quotient (``avg`` would round to six places first).
    """
    return F.round(num.cast("decimal(20,2)") / den.cast("decimal(20,0)"), scale)


def mean_money(col: ColumnLike) -> Column:
    """Sum of a money column divided by the group's row count, rounded to cents."""
    return ratio_to_cents(F.sum(_c(col)), F.count(F.lit(1))).cast("decimal(10,2)")


def map_tender(col: ColumnLike, renames: Mapping[str, str] | None = None) -> Column:
    """Rename till tender types for the shared shape; others and NULL unchanged."""
    renames = config.POS_TENDER_RENAMES if renames is None else renames
    c = _c(col)
    out = c
    for src, dst in renames.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def surrogate_key(*cols: ColumnLike) -> Column:
    """Lower-case hex MD5 of the parts joined by ``_``; a NULL part is empty text."""
    parts: list[Column] = []
    for i, col in enumerate(cols):
        if i:
            parts.append(F.lit("_"))
        parts.append(F.coalesce(_c(col), F.lit("")))
    return F.md5(F.concat(*parts))


def safe_ratio(num: ColumnLike, den: ColumnLike, scale: int = 2) -> Column:
    """Rounded quotient, or zero unless the denominator is positive."""
    n, d = _c(num), _c(den)
    return F.when(d > 0, ratio_to_cents(n, d, scale)).otherwise(F.lit(0))


def money_text(col: ColumnLike) -> Column:
    """Money as display text: ``$1,234.56``."""
    return F.concat(F.lit("$"), F.format_number(_c(col), 2))


def count_text(col: ColumnLike) -> Column:
    """An integer with comma thousands separators: ``12,345``."""
    return F.format_number(_c(col), 0)
