"""Steps that would otherwise shuffle far more than their results need."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import golden
from tillstar.operators import cleansing, customers_over_time, marts


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _sales(spark):
    """Golden sales, with the web ids also on receipts of the same customers and products (made up for the test)."""
    sales = cleansing.conformed_from_raw(golden.web_feed(spark), golden.pos_feed(spark), golden.AS_OF)
    return sales.unionByName(sales.where("sales_channel = 'WEB'").withColumn("sales_channel", F.lit("POS"))).localCheckpoint()


def test_a_batch_needs_one_aggregate_for_its_newest_rows_and_their_changes(spark):
    web = golden.web_feed(spark)
    earlier, new = web.where("order_id <> 'WEB-2'"), web.where("order_id <> 'WEB-1'")
    versions = cleansing.web_versions(earlier, new)
    assert _plan(versions).count("Aggregate") == 1
    sent = versions.where("sent").select("after.*")
    assert sorted(map(str, sent.collect())) == sorted(map(str, cleansing.dedup_web(new).collect()))
    assert {r["order_id"] for r in versions.where("NOT sent").select("after.order_id").collect()} == {"WEB-1"}


def test_customer_orders_are_counted_without_a_distinct_aggregate(spark):
    sales = _sales(spark)
    expected = sorted(marts.dim_customers(sales).collect())
    assert sorted(marts.dim_customers(sales, marts.distinct_orders(sales)).collect()) == expected
    assert sorted(marts.dim_customers(sales, marts.distinct_orders(sales, most=1)).collect()) == expected
    once = sales.where("sales_channel = 'WEB'").dropDuplicates(["order_id"])
    assert "distinct" not in _plan(marts.dim_customers(once, marts.distinct_orders(once))).lower()


def test_product_orders_are_counted_without_a_distinct_aggregate(spark):
    sales = _sales(spark)
    expected = sorted(marts.dim_products(sales).collect())
    assert sorted(marts.dim_products(sales, marts.distinct_orders(sales)).collect()) == expected


def test_purchases_are_not_copied_per_filter_choice_before_the_window(spark):
    plan = _plan(customers_over_time.daily_customer_returns(marts.fact_sales(_sales(spark))))
    assert "Generate" in plan and "Generate" not in plan[plan.index("Window"):]
