"""Incremental upsert: later rows update or delete orders; repeats and restarts change nothing."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from tests import golden
from tillstar import jobs


def _landed(rows, when):
    return [r[:-1] + (when,) for r in rows]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_default_boundaries_end_at_the_latest_landing(spark):
    rows = [r[:-1] + (_dt.datetime(2024, 1 + i % 5, 17),) for i, r in enumerate(golden.WEB_ROWS)]
    cuts = jobs.landing_boundaries(golden.web_feed(spark, rows), golden.pos_feed(spark, []), 2)
    assert cuts == [_dt.datetime(2024, 3, 1), _dt.datetime(2024, 5, 1), _dt.datetime(2024, 5, 17)]
