"""Each query equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from tillstar import jobs, sql_statements

# Queries compared as multisets of rows; ordered ones are also compared in order.
UNORDERED = [
    "bronze_web", "bronze_pos", "silver_web_sales", "silver_pos_sales", "conformed_sales", "fact_sales",
    "dim_customers", "dim_products", "daily_channel_performance", "catalog_orphan_sales", "rejected_sales",
    "raw_feed_profile", "harmonized_category_revenue", "price_band_outliers", "store_daily_sales",
    "order_status_revenue", "executive_kpis", "tier_channel_summary", "tier_distribution", "tier_share",
    "filter_options", "static_report", "duplicate_order_ids", "country_value_violations",
    "nonpositive_amount_sales", "web_csv_roundtrip", "pos_csv_roundtrip", "customer_cohort_retention",
    "product_recommendations", "sale_customer_tiers", "unique_customers_by_range", "resent_orders", "unusual_revenue_days",
    "dashboard_refresh",
]
ORDERED = ["daily_mart_sorted", "product_performance", "top_products", "category_summary", "country_revenue",
           "daily_revenue_trend"]
FOLDERS = ["sf0.001", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("web_order_feed", "pos_receipt_feed", "product_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    return folder, _duck(folder)


def test_late_row_restatements(spark, tables):
    folder, con = tables
    cutoff = jobs.DEFAULT_RESTATEMENT_CUTOFF
    sql = sql_statements.statement("late_row_restatements", params={"cutoff": f"'{cutoff:%Y-%m-%d %H:%M:%S}'"})
    got = [tuple(r) for r in jobs.late_row_restatements(spark, folder, cutoff).collect()]
    assert Counter(got) == Counter(tuple(r) for r in con.execute(sql).fetchall())


def test_approx_unique_customers_within_five_percent(spark, tables):
    folder, con = tables
    exact = {r[:3]: r[3] for r in con.execute(sql_statements.statement("approx_daily_unique_customers_exact")).fetchall()}
    got = {tuple(r)[:3]: r[3] for r in jobs.approx_daily_unique_customers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_monthly_rollup(spark, tables):
    folder, con = tables
    exact = {
        tuple(r[:3]): tuple(r[3:])
        for r in con.execute(
            "WITH f AS (" + sql_statements.statement("fact_sales") + ") "
            "SELECT date_trunc('month', order_date)::DATE, sales_channel, country, count(order_id), "
            "count(DISTINCT customer_id), sum(quantity), CAST(sum(total_amount) AS DECIMAL(18, 2)) "
            "FROM f GROUP BY ALL"
        ).fetchall()
    }
    got = {tuple(r[:3]): r for r in jobs.monthly_channel_performance(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, row in got.items():
        orders, customers, units, revenue = exact[key]
        assert (row["total_orders"], row["total_units_sold"], row["total_revenue"]) == (orders, units, revenue)
        assert abs(row["approx_unique_customers"] - customers) <= 0.05 * customers
