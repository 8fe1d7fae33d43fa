"""Join helpers: broadcast a side only when its size is proven small, split hot keys.

A broadcast copies one side to every executor, so it must never depend on
data that grows without bound. :func:`broadcast_if_small` counts the
candidate side and hints the broadcast only under the bound; above it the join keeps its
shuffle, and adaptive execution re-plans it at run time (including splitting
partitions of a skewed key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import config


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; each task counts its own."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, top: int = 1000, min_rows: int = 1_000_000) -> list:
    """The at most ``top`` most frequent values of ``key`` that have ``min_rows`` rows or more.

    Counting is a partial aggregate (a hot value collapses map-side) and the
    top values come from a per-task top-k, so only ``top`` rows reach the
    driver. A NULL key counts as one value.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return top_counted(counts, key, "_n", top, min_rows)


def top_counted(counts: DataFrame, key: str, count: str, top: int = 1000, min_rows: int = 1_000_000) -> list:
    """From (key, count) rows, the at most ``top`` keys with the largest counts of ``min_rows`` or more."""
    hot = counts.where(F.col(count) >= min_rows).orderBy(F.col(count).desc()).limit(top)
    return [r[key] for r in hot.select(key).collect()]


def _in(col: Column, values: list) -> Column:
    """Membership that is never NULL: a NULL key is a member only if None is listed."""
    known = [v for v in values if v is not None]
    member = F.coalesce(col.isin(*known), F.lit(False)) if known else F.lit(False)
    return member | col.isNull() if len(known) < len(values) else member


def _condition(big: DataFrame, small: DataFrame, big_key: str, small_key: str, null_safe: bool) -> Column | str:
    if null_safe:
        return big[big_key].eqNullSafe(small[small_key])
    return big_key if big_key == small_key else big[big_key] == small[small_key]


def join_splitting_hot_keys(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    null_safe: bool = False,
    top: int = 1000,
    min_rows: int = 1_000_000,
    hot: list | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on one key, with the hottest keys joined by broadcast.

    Rows of keys that hold a large share of ``big`` would all meet in one
    task of a shuffle join. Those keys (see :func:`hot_keys`) are joined
    separately against a broadcast of their ``small`` rows; ``small`` holds
    one row per key (a dimension, or a keep-newest result), so that broadcast
    is at most ``top`` rows. All other keys use the ordinary shuffle join. A
    key is either hot on both sides or on neither, so for inner, left, semi
    and anti joins the union of the two parts is the plain join.
    ``null_safe`` matches NULL keys to each other (the NULL group can be hot
    too). Equal key names join on the column, keeping one copy of it.
    ``hot`` passes hot keys already known (for example from an aggregate
    that counted rows per key anyway), saving the counting pass.
    """
    if hot is None:
        hot = hot_keys(big, big_key, top, min_rows)
    if not hot:
        return big.join(small, _condition(big, small, big_key, small_key, null_safe), how)
    if not null_safe:
        hot = [v for v in hot if v is not None]
    is_hot_big, is_hot_small = _in(F.col(big_key), hot), _in(F.col(small_key), hot)
    big_hot, big_cold = big.where(is_hot_big), big.where(~is_hot_big)
    small_hot, small_cold = small.where(is_hot_small), small.where(~is_hot_small)
    hot_part = big_hot.join(F.broadcast(small_hot), _condition(big_hot, small_hot, big_key, small_key, null_safe), how)
    cold_part = big_cold.join(small_cold, _condition(big_cold, small_cold, big_key, small_key, null_safe), how)
    return hot_part.unionByName(cold_part)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_rows: int = config.BROADCAST_MAX_ROWS,
    dim_key: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join a fact-like table to a table with one row per key (``dim_key``, or ``key`` by default).

    The dimension is broadcast when a count shows it is small; otherwise the
    join shuffles, with the fact's hottest keys split off and joined by
    broadcast (see :func:`join_splitting_hot_keys`).
    """
    dim_key = dim_key or key
    if not row_count_at_most(dim, max_rows):
        return join_splitting_hot_keys(fact, dim, key, dim_key, how, null_safe)
    return fact.join(F.broadcast(dim), _condition(fact, dim, key, dim_key, null_safe), how)
