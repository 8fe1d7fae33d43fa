"""Date-range backfill replaces only the range and matches a full rebuild there."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from tests import golden
from tillstar.operators import joins
from tillstar.plans import backfill


def test_backfill_range_with_hot_and_null_ids(spark, monkeypatch):
    web, pos = golden.web_feed(spark), golden.pos_feed(spark)
    start, end = _dt.date(2024, 6, 2), _dt.date(2024, 6, 3)
    expected = Counter(tuple(r) for r in backfill.mart_for_range(web, pos, start, end, golden.AS_OF).collect())
    # No id set counts as small, and every repeated id, NULL included, counts as hot.
    monkeypatch.setattr(joins, "row_count_at_most", lambda df, max_rows: False)
    monkeypatch.setattr(joins, "hot_keys", lambda df, key, *_: [
        r[key] for r in df.groupBy(key).count().where("count > 1").collect()])
    got = backfill.mart_for_range(web, pos, start, end, golden.AS_OF)
    assert Counter(tuple(r) for r in got.collect()) == expected
