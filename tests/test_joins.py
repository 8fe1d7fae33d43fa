"""Hot-key split joins equal plain joins, and broadcasts stay within their bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from tillstar.operators import joins

BIG = "k string, v int"
SMALL = "k2 string, w int"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def frames(spark):
    # Made-up keys: "HOT" holds most rows, NULL is frequent too, "MISS" has no partner.
    big = [("HOT", i) for i in range(60)] + [(None, i) for i in range(20)] + [(f"K{i}", i) for i in range(10)]
    big += [("MISS", 1)]
    small = [("HOT", 100), (None, 200)] + [(f"K{i}", i * 10) for i in range(0, 10, 2)]
    return spark.createDataFrame(big, BIG).repartition(4), spark.createDataFrame(small, SMALL)


def test_hot_keys_are_bounded(frames):
    big, _ = frames
    assert joins.hot_keys(big, "k", top=1, min_rows=5) == ["HOT"]
    assert set(joins.hot_keys(big, "k", top=5, min_rows=5)) == {"HOT", None}
    assert joins.hot_keys(big, "k", top=5, min_rows=1000) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_split_equals_plain_join(frames, how, null_safe):
    big, small = frames
    plain_cond = big["k"].eqNullSafe(small["k2"]) if null_safe else big["k"] == small["k2"]
    plain = big.join(small, plain_cond, how)
    split = joins.join_splitting_hot_keys(big, small, "k", "k2", how, null_safe=null_safe, top=3, min_rows=5)
    assert _rows(split) == _rows(plain)


def test_join_dimension_same_key_name(spark, frames):
    big, small = frames
    dim = small.withColumnRenamed("k2", "k")
    plain = big.join(dim, "k", "left")
    assert _rows(joins.join_dimension(big, dim, "k", "left")) == _rows(plain)
    assert _rows(joins.join_dimension(big, dim, "k", "left", max_rows=1)) == _rows(plain)
