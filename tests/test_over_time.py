"""History of orders, running values, customer ranges, re-sent sales and shared buyers, by brute force."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import golden
from tillstar import jobs, schemas, sql_statements
from tillstar.operators import customers_over_time, forecast, recommendations, reports, resends

T = _dt.datetime


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_holds_conformed_sales_of_every_moment(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    spans = [tuple(r) for r in jobs.conformed_sales_history(spark, folder).collect()]
    moments = sorted({t for s in spans for t in s[-2:] if t})
    con = duckdb.connect()
    for t in [moments[0], *moments[7 :: len(moments) // 6], moments[-1]]:
        for table in ("web_order_feed", "pos_receipt_feed"):
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet' WHERE landed_at <= '{t}'")
        expected = con.execute(f"SELECT * EXCLUDE (_transformed_at) FROM ({sql_statements.statement('conformed_sales')})").fetchall()
        assert Counter(s[:-2] for s in spans if s[-2] <= t and (s[-1] is None or s[-1] > t)) == Counter(expected), t
    ends = {(s[14], s[0], s[-1]): s[:-2] for s in spans}
    assert len({(s[14], s[0], s[-2]) for s in spans}) == len(spans)
    assert all(ends.get((s[14], s[0], s[-2])) != s[:-2] for s in spans)  # no span could be longer


def test_shared_buyers_with_a_customer_who_bought_everything(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BASKET", 4)
    bought = {(f"C{c}", f"P{p}") for c in range(30) for p in range(40) if (c * p + c) % 7 == 0} | {("C99", f"P{p}") for p in range(40)}
    rows = [*bought, ("C0", "P0"), ("WALK-IN", "P1"), ("CUST-GUEST", "P2"), ("C2", None)]
    got = recommendations.product_recommendations(spark.createDataFrame(rows, "customer_id string, product_id string"), k=5)
    buyers = {f"P{p}": {c for c, q in bought if q == f"P{p}"} for p in range(40)}
    expected = []
    for p, own in buyers.items():
        near = sorted((-len(own & other) / len(own | other), q, len(own & other)) for q, other in buyers.items() if p != q and own & other)
        expected += [(p, k, q, n, -s) for k, (s, q, n) in enumerate(near[:5], 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_repeats_across_midnight(spark):
    # Made-up receipts: a chain over three days, then a sale of its own.
    times = [T(2025, 3, 1, 23, 30), T(2025, 3, 2, 0, 20), *(T(2025, 3, 2, h, 10) for h in range(1, 24)), T(2025, 3, 3, 0, 5), T(2025, 3, 3, 2), T(2025, 3, 5, 2)]
    rows = [("POS", "WALK-IN", "x", "P", Decimal("1.00"), "S", None, f"O{i:02d}", t) for i, t in enumerate(times)]
    rows += [("POS", "WALK-IN", "x", "P", Decimal("1.00"), "S", "R", "A", times[0]), (*rows[0][:7], None, times[0])]
    pos = spark.createDataFrame(rows, "sales_channel string, customer_id string, customer_name string, product_id string, total_amount decimal(10,2), "
                                "store_location string, register_no string, order_id string, transaction_timestamp timestamp_ntz")
    got = resends.resent_orders(pos.where("false"), pos).collect()
    assert {(r.order_id, r.original_order_id) for r in got} == {(f"O{i:02d}", "O00") for i in range(1, 26)} and len(got) == 25
    again = {r.order_id for r in got}
    left = pos.where(~F.coalesce(F.col("order_id").isin(*again), F.lit(False)))
    assert resends.resent_orders(left.where("false"), left).count() == 0


def test_unique_customers_of_any_days(spark, data_dir):
    fact = jobs.fact_sales(spark, os.path.join(data_dir, "sf0.001"))
    returns = customers_over_time.daily_customer_returns(fact)
    rows = fact.select("order_date", "sales_channel", "country", "customer_id").collect()
    for first, last in ((_dt.date(2025, 1, 1), _dt.date(2025, 12, 31)), (_dt.date(2025, 3, 9), _dt.date(2025, 5, 20)), (_dt.date(2025, 6, 6), _dt.date(2025, 6, 6))):
        expected = {}
        for day, channel, country, customer in rows:
            if first <= day <= last:
                for key in ((channel, country), (channel, "All"), ("All", country), ("All", "All")):
                    expected.setdefault(key, set()).add(customer)
        got = customers_over_time.unique_customers(returns, first, last).collect()
        assert {(r.sales_channel, r.country): r.unique_customers for r in got} == {k: len(v) for k, v in expected.items()}


def test_unusual_days_and_filters_of_small_marts(spark):
    day = lambda n: _dt.date(2025, 1, 1) + _dt.timedelta(days=n)
    revenue = {n: Decimal(100 + n % 7) for n in range(80) if n != 75} | {70: Decimal(900)}  # a spike and a silent day
    trend = spark.createDataFrame([(day(n), "WEB", r) for n, r in revenue.items()], "order_date date, sales_channel string, daily_revenue decimal(18,2)")
    got = {r.order_date: r for r in reports.unusual_revenue_days(trend).collect()}
    assert len(got) == 80
    assert {d for d, r in got.items() if r.verdict == "high"} == {day(70)} and {d for d, r in got.items() if r.verdict == "low"} == {day(75)}
    assert [d for d, r in sorted(got.items()) if r.verdict is None] == [day(n) for n in range(28)]
    mart = spark.createDataFrame([], "sales_channel string, country string, total_revenue decimal(18,2), total_orders long, total_units_sold long")
    assert [tuple(r) for r in reports.filter_kpis(mart).collect()] == [("All", "All", 0, 0, 0, 0)]


def test_forecast_beats_the_last_four_weeks_and_ignores_later_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.product_demand_forecast(spark, folder).collect()
    missed = lambda c: sum(abs(r[c] - r.actual_units) for r in rows)
    assert missed("forecast_units") <= 0.9 * missed("recent_units")
    assert min(r.forecast_units for r in rows) >= 0 and len({r.product_id for r in rows}) == len(rows)
    start = jobs.DEFAULT_FORECAST_START
    fact = jobs.fact_sales(spark, folder)
    later = fact.where(F.col("order_date") >= F.lit(start))
    alone = forecast.product_demand_forecast(fact.where("false"), later, start)
    assert alone.count() == 0
    assert {r.product_id: r.forecast_units for r in forecast.product_demand_forecast(fact, later, start).collect()} == {
        r.product_id: r.forecast_units for r in forecast.product_demand_forecast(fact.where(F.col("order_date") < F.lit(start)), later.where("false"), start).collect()}


def test_check_history_equals_the_report_of_each_month(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    got = [tuple(r) for r in jobs.quality_check_history(spark, folder, store_root=scratch).collect()]
    months = sorted({r[0] for r in got})
    con = duckdb.connect()
    for month in (months[2], months[-1]):
        for table in ("web_order_feed", "pos_receipt_feed"):
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet' WHERE landed_at < DATE '{month}' + INTERVAL 1 MONTH")
        assert Counter(r[1:] for r in got if r[0] == month) == Counter(con.execute(sql_statements.statement("quality_report")).fetchall())
    assert len(got) == 39 * len(months)
    assert sorted(tuple(r) for r in jobs.quality_check_history(spark, folder, store_root=scratch).collect()) == sorted(got)  # nothing new


@pytest.fixture()
def small_feeds(spark):
    """Made-up feeds in which one web order landed a second time."""
    web = [*golden.WEB_ROWS, (*golden.WEB_ROWS[0][:-1], T(2024, 8, 1))]
    return spark.createDataFrame(web, schemas.WEB_FEED), spark.createDataFrame(golden.POS_ROWS, schemas.POS_FEED)


def test_sales_are_cleaned_once(spark, small_feeds, scratch):
    """Tiers read the clean sales several times, so they take them from storage."""
    for feed, name in zip(small_feeds, ("web_order_feed", "pos_receipt_feed"), strict=True):
        feed.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    tiers = jobs.sale_customer_tiers(spark, scratch)
    assert tiers.count() and not [f for f in tiers.inputFiles() if "_feed.parquet" in f]


def test_forecast_reads_the_known_sales_once(spark, tmp_path):
    day = _dt.date(2025, 3, 1)
    sales = spark.createDataFrame([("P", 3, day - _dt.timedelta(days=2)), ("P", 4, day)], "product_id string, quantity int, order_date date")
    sales.write.parquet(str(tmp_path / "known"))
    got = forecast.product_demand_forecast(spark.read.parquet(str(tmp_path / "known")), sales, day)
    assert [tuple(r) for r in got.collect()] == [("P", 3, 3.0, 4)]
    assert not [f for f in got.inputFiles() if str(tmp_path) in f]
