"""Erasing inactive customers: no due id is left in any file, sales figures stay, reruns and restarts agree."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from tillstar.sources.tables import TableStore


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _stored_text(con, root):
    """Every customer id in any Parquet file under ``root``, current or not."""
    found = set()
    for folder, _, files in os.walk(root):
        if any(f.endswith(".parquet") for f in files):
            path = f"'{folder}/*.parquet'"
            columns = {r[0] for r in con.execute(f"DESCRIBE SELECT * FROM {path}").fetchall()}
            for c in columns & {"customer_id", "loyalty_card_no"}:
                found |= {r[0] for r in con.execute(f"SELECT DISTINCT {c} FROM {path}").fetchall()}
    return found


def test_versions_of_earlier_runs_are_reported_not_deleted(spark, scratch):
    rows = spark.range(3)
    TableStore(spark, scratch).publish_table(rows, "t")
    later = TableStore(spark, scratch)
    later.publish_table(rows, "t")
    later.publish_table(rows, "t")
    left = later.remove_superseded()
    assert len(left) == 1 and left == later.superseded_versions()
    assert later.read("t").count() == 3
