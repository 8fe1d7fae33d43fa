"""CSV export and import keep raw text exactly and reject rows that do not fit."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter

import pytest

from tests import golden
from tillstar import schemas
from tillstar.sources import csv


def test_bad_row_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(",".join(schemas.WEB_FEED.fieldNames()) + "\n")
        fh.write("WEB-1,2025-01-02,C,N,US,P,K,one,1.00,W,S,P,2025-01-02 00:00:00.000000\n")
    with pytest.raises(Exception):
        csv.read_web_csv(spark, path).collect()


def test_compressed_export_reads_back_the_same(spark, scratch):
    web = golden.web_feed(spark)
    csv.write_csv(web, f"{scratch}/web", compression="gzip")
    assert all(f.endswith(".csv.gz") for f in spark.read.text(f"{scratch}/web").inputFiles())
    assert Counter(csv.read_web_csv(spark, f"{scratch}/web").collect()) == Counter(web.collect())
