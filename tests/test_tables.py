"""Versioned tables: a build becomes visible all at once, or not at all."""

from __future__ import annotations
from tillstar.sources.tables import TableStore


def test_uncommitted_versions_are_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish({"t": spark.createDataFrame([(1,)], "x int"), "u": spark.createDataFrame([(1,)], "y int")})
    # A build that stops after writing, before committing, changes nothing readers see.
    store.write_version(spark.createDataFrame([(2,), (3,)], "x int"), "t")
    assert [r["x"] for r in store.read("t").collect()] == [1]
    store.publish({"t": spark.createDataFrame([(4,)], "x int")})
    assert [r["x"] for r in store.read("t").collect()] == [4]
    assert [r["y"] for r in store.read("u").collect()] == [1]


def test_commit_switches_tables_together(spark, scratch):
    store = TableStore(spark, scratch)
    a = store.write_version(spark.createDataFrame([(1,)], "x int"), "a")
    b = store.write_version(spark.createDataFrame([(2,)], "x int"), "b")
    assert not store.exists("a") and not store.exists("b")
    store.commit({"a": a, "b": b})
    assert store.read("a").first()["x"] == 1 and store.read("b").first()["x"] == 2


def test_superseded_versions_are_listed_not_deleted(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish({"t": spark.createDataFrame([(1,)], "x int")})
    first = store.location("t")
    store.publish({"t": spark.createDataFrame([(2,)], "x int")})
    old = store.superseded_versions()
    assert len(old) == 1 and old[0].endswith(first.rsplit("/", 1)[-1])
    assert spark.read.parquet(first).first()["x"] == 1
