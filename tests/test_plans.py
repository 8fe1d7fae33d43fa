"""Plan properties: no Python per row, map-side partial aggregation, partition-independent results."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter

import pytest

from tillstar import jobs
from tillstar.operators import cleansing, marts
from tillstar.sources import feeds


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["daily_channel_performance", "dim_customers", "rejected_sales",
                                  "static_report", "price_band_outliers", "quality_report"])
def test_no_python_in_job_plans(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keep_newest_aggregates_before_the_shuffle(spark, data_dir):
    web, _ = feeds.read_feeds(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(cleansing.silver_web(cleansing.bronze_web(web)))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    web, _ = feeds.read_feeds(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(web.where("country = 'US'").select("order_id"))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,US)]" in plan
    assert "ReadSchema: struct<order_id:string,country:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    web, pos = feeds.read_feeds(spark, os.path.join(data_dir, "sf0.001"))

    def mart(w, p):
        return Counter(tuple(r) for r in marts.daily_channel_performance(
            marts.fact_sales(cleansing.conformed_from_raw(w, p))).collect())

    assert mart(web, pos) == mart(web.repartition(7), pos.repartition(5).sortWithinPartitions("landed_at"))


def test_sketch_estimate_ignores_partitioning_and_order(spark, data_dir):
    web, pos = feeds.read_feeds(spark, os.path.join(data_dir, "sf0.001"))
    fact = marts.fact_sales(cleansing.conformed_from_raw(web, pos)).cache()
    one = marts.approx_daily_unique_customers(fact.coalesce(1))
    many = marts.approx_daily_unique_customers(fact.repartition(9, "customer_id").sortWithinPartitions("order_id"))
    assert Counter(tuple(r) for r in one.collect()) == Counter(tuple(r) for r in many.collect())
    fact.unpersist()


def test_order_count_shortcut_equals_distinct_count(spark, data_dir):
    # Silver keeps one row per id and channel, so counting ids per mart group is the distinct count.
    web, pos = feeds.read_feeds(spark, os.path.join(data_dir, "sf0.001"))
    fact = marts.fact_sales(cleansing.conformed_from_raw(web, pos))
    fast = Counter(tuple(r) for r in marts.daily_channel_performance(fact).collect())
    exact = Counter(tuple(r) for r in marts.daily_channel_performance_exact(fact).collect())
    assert fast == exact


def test_sketch_estimate_of_a_large_group_ignores_row_order(spark):
    ids = spark.range(50_000).selectExpr("id", "'d' AS order_date", "'w' AS sales_channel", "'US' AS country", "cast(id AS string) AS customer_id")
    orders = [ids.coalesce(1).sortWithinPartitions("id"), ids.coalesce(1).sortWithinPartitions(ids["id"].desc()), ids.repartition(6)]
    assert len({marts.approx_daily_unique_customers(df).first()["approx_unique_customers"] for df in orders}) == 1
