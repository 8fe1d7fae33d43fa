"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import datetime as _dt
import os
from decimal import Decimal

from tillstar import __main__ as cli
from tillstar.sources.tables import TableStore


def test_cli_lists_jobs():
    jobs = cli.available_jobs()
    assert {"build_warehouse", "daily_channel_performance", "executive_kpis", "rejected_sales"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_cli_writes_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "tiers")
    cli.main(["tier_distribution", os.path.join(data_dir, "sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert sum(r["customer_count"] for r in rows) > 0 and len(rows) <= 4


def test_reports_read_a_stored_warehouse(spark, scratch):
    mart = spark.createDataFrame(
        [(_dt.date(2025, 1, 1), "WEB", "US", 2, 2, 3, Decimal("30.00"), Decimal("15.00")),
         (_dt.date(2025, 1, 1), "POS", "GB", 1, 1, 1, Decimal("5.00"), Decimal("5.00"))],
        "order_date date, sales_channel string, country string, total_orders bigint, total_unique_customers bigint, "
        "total_units_sold bigint, total_revenue decimal(18,2), avg_order_value decimal(10,2)",
    )
    root = os.path.join(scratch, "store")
    TableStore(spark, root).publish({"gold_daily_channel_performance": mart})
    for options, orders in ([["--channel", "WEB", "--country", "US"], [2]], [["--channel", "All"], [1, 2]], [["--country", "FR"], []]):
        out = os.path.join(scratch, "-".join(options).replace("--", ""))
        cli.main(["dashboard_daily_kpis", "/no/raw/tables", "--store", root, *options, "--output", out])
        assert sorted(r["total_orders"] for r in spark.read.parquet(out).collect()) == orders
