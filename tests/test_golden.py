"""Hand-derived expected results of the whole pipeline on the golden feeds."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from tests import golden
from tillstar.operators import cleansing, marts, reports

D = _dt.date


@pytest.fixture(scope="module")
def gold(spark):
    conformed = cleansing.conformed_from_raw(golden.web_feed(spark), golden.pos_feed(spark), golden.AS_OF).cache()
    fact = marts.fact_sales(conformed).cache()
    return {
        "conformed": conformed,
        "fact": fact,
        "customers": marts.dim_customers(conformed),
        "products": marts.dim_products(conformed),
        "mart": marts.daily_channel_performance(fact).cache(),
    }


def test_conformed_rows(gold):
    rows = {
        r["order_id"]: (r["customer_id"], r["country"], r["quantity"], r["unit_price"], r["total_amount"])
        for r in gold["conformed"].collect()
    }
    assert rows == {
        "WEB-1": ("CUST-1", "US", 2, Decimal("10.00"), Decimal("20.00")),
        "WEB-2": ("CUST-1", "US", 1, Decimal("10.01"), Decimal("10.01")),
        "WEB-4": ("CUST-GUEST", "XX", 3, Decimal("1.12"), Decimal("3.35")),
        "WEB-9": ("CUST-3", "UNKNOWN", 1, Decimal("7.00"), Decimal("7.00")),
        "POS-1": ("MEM-1", "US", 1, Decimal("12.00"), Decimal("12.00")),
        "POS-2": ("WALK-IN", "UK", 2, Decimal("4.00"), Decimal("8.00")),
        "POS-7": ("CUST-3", "FR", 1, Decimal("9.00"), Decimal("9.00")),
    }


def test_standardised_details(gold):
    by_id = {r["order_id"]: r for r in gold["conformed"].collect()}
    assert by_id["WEB-1"]["customer_name"] == "Ann"
    assert by_id["POS-1"]["payment_method"] == "Credit Card"
    assert by_id["POS-1"]["customer_name"] == "In-Store Customer"
    assert by_id["POS-2"]["order_date"] == D(2024, 6, 30)
    assert by_id["WEB-4"]["transaction_timestamp"] == _dt.datetime(2024, 6, 30)
    assert all(r["_transformed_at"] == golden.AS_OF for r in by_id.values())


def test_sales_keys(gold):
    keys = {r["order_id"]: r["sales_key"] for r in gold["fact"].collect()}
    assert keys["WEB-1"] == "5a5a92af98e31093aff3843aac51ae3b"
    assert keys["POS-1"] == "fd683a01b8ca4a3fc24e7ad2682acd81"


def test_dim_customers(gold):
    got = {
        r["customer_id"]: (
            r["customer_name"], r["first_order_date"], r["total_orders"], r["total_units_purchased"],
            r["lifetime_spend"], r["avg_order_value"], r["preferred_channel"], r["customer_tier"],
        )
        for r in gold["customers"].collect()
    }
    assert got == {
        "CUST-1": ("Bea", D(2024, 6, 2), 2, 3, Decimal("30.01"), Decimal("15.01"), "WEB", "Repeat Customer"),
        "CUST-3": ("In-Store Customer", D(2024, 6, 3), 2, 2, Decimal("16.00"), Decimal("8.00"), "WEB", "Repeat Customer"),
        "CUST-GUEST": ("Guest Web Shopper", D(2024, 6, 30), 1, 3, Decimal("3.35"), Decimal("3.35"), "WEB", "Anonymous"),
        "MEM-1": ("In-Store Customer", D(2024, 6, 2), 1, 1, Decimal("12.00"), Decimal("12.00"), "POS", "One-Time Customer"),
        "WALK-IN": ("Anonymous Walk-in", D(2024, 6, 30), 1, 2, Decimal("8.00"), Decimal("8.00"), "POS", "Anonymous"),
    }


def test_dim_products(gold):
    got = {
        r["product_id"]: (
            r["category"], r["min_unit_price"], r["max_unit_price"], r["avg_unit_price"],
            r["total_units_sold"], r["total_revenue"], r["total_orders"],
        )
        for r in gold["products"].collect()
    }
    assert got == {
        "PROD-001": ("Electronics", Decimal("10.00"), Decimal("12.00"), Decimal("10.67"), 4, Decimal("42.01"), 3),
        "PROD-002": ("Clothing", Decimal("7.00"), Decimal("9.00"), Decimal("8.00"), 2, Decimal("16.00"), 2),
        "PROD-003": ("Home & Living", Decimal("1.12"), Decimal("4.00"), Decimal("2.56"), 5, Decimal("11.35"), 2),
    }


def test_daily_mart_in_published_order(gold):
    rows = [tuple(r) for r in reports.daily_mart_sorted(gold["mart"]).collect()]
    assert rows == [
        (D(2024, 6, 30), "POS", "UK", 1, 1, 2, Decimal("8.00"), Decimal("8.00")),
        (D(2024, 6, 30), "WEB", "XX", 1, 1, 3, Decimal("3.35"), Decimal("3.35")),
        (D(2024, 6, 3), "POS", "FR", 1, 1, 1, Decimal("9.00"), Decimal("9.00")),
        (D(2024, 6, 3), "WEB", "UNKNOWN", 1, 1, 1, Decimal("7.00"), Decimal("7.00")),
        (D(2024, 6, 2), "POS", "US", 1, 1, 1, Decimal("12.00"), Decimal("12.00")),
        (D(2024, 6, 2), "WEB", "US", 2, 1, 3, Decimal("30.01"), Decimal("15.01")),
    ]


def test_executive_kpis(gold):
    k = reports.executive_kpis(gold["mart"]).first()
    assert (k["total_revenue"], k["total_orders"], k["total_units"], k["aov"]) == (Decimal("69.36"), 7, 11, Decimal("9.91"))
    assert (k["revenue_text"], k["orders_text"], k["aov_text"]) == ("$69.36", "7", "$9.91")


def test_empty_slice_gives_zeros(gold):
    k = reports.executive_kpis(gold["mart"], channel="POS", country="DE").first()
    assert (k["total_revenue"], k["total_orders"], k["total_units"], k["aov"]) == (Decimal("0.00"), 0, 0, Decimal("0.00"))
    assert reports.dashboard_daily_kpis(gold["mart"], "POS", "DE").count() == 0


def test_tier_boundaries(spark):
    # Made-up conformed rows: customers with 1, 2, 4 and 5 orders, and the walk-in sentinel with 5.
    from tillstar import schemas

    def row(order, customer, channel="WEB"):
        return (order, D(2024, 6, 1), _dt.datetime(2024, 6, 1), customer, "N", "US", "PROD-001", "Cat", 1,
                Decimal("1.00"), Decimal("1.00"), "Cash", "Completed", "App", channel, golden.AS_OF)

    counts = {"C1": 1, "C2": 2, "C4": 4, "C5": 5, "WALK-IN": 5}
    rows = [row(f"{c}-{i}", c, "POS" if c == "WALK-IN" else "WEB") for c, n in counts.items() for i in range(n)]
    tiers = {r["customer_id"]: r["customer_tier"]
             for r in marts.dim_customers(spark.createDataFrame(rows, schemas.SALES)).collect()}
    assert tiers == {"C1": "One-Time Customer", "C2": "Repeat Customer", "C4": "Repeat Customer",
                     "C5": "VIP / High Frequency", "WALK-IN": "Anonymous"}
