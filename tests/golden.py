"""Small hand-built feeds with hand-derived expected results.

The rows are made up for the tests: each one exercises one cleaning rule
(newest row wins, inclusive clock, blocked country, NULL date winning, a
customer id shared across channels, half-cent rounding).
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillstar import schemas

AS_OF = _dt.datetime(2024, 6, 30, 12, 0, 0)
LANDED = _dt.datetime(2024, 7, 1, 0, 0, 0)

D = _dt.date
T = _dt.datetime


def _web_row(order_id, day, customer, name, country, product, category, qty, price, pay, status, platform):
    return (order_id, day, customer, name, country, product, category, qty,
            None if price is None else Decimal(price), pay, status, platform, LANDED)


WEB_ROWS = [
    _web_row("WEB-1", D(2024, 6, 1), "CUST-1", "Ann", "US", "PROD-001", "Electronics", 1, "10.00", "PayPal", "Completed", "Mobile App"),
    _web_row("WEB-1", D(2024, 6, 2), "CUST-1", " Ann ", " us ", "PROD-001", "Electronics", 2, "10.00", "PayPal", "Completed", "Mobile App"),
    _web_row("WEB-2", D(2024, 6, 2), "CUST-1", "Bea", "US", "PROD-001", "Electronics", 1, "10.01", "UPI", "Cancelled", "Mobile App"),
    _web_row("WEB-3", D(2024, 6, 1), "CUST-2", "Cy", "DE", "PROD-002", "Clothing", 1, "5.00", "UPI", "Completed", "Mobile Web"),
    _web_row("WEB-3", D(2024, 7, 15), "CUST-2", "Cy", "DE", "PROD-002", "Clothing", 1, "5.00", "UPI", "Completed", "Mobile Web"),
    _web_row("WEB-4", D(2024, 6, 30), None, "Dee", "XX", "PROD-003", "Home", 3, "1.115", "UPI", "Completed", "Desktop Web"),
    _web_row("WEB-5", D(2024, 6, 3), "CUST-2", "Cy", "DE", "PROD-002", "Clothing", -1, "5.00", "UPI", "Completed", "Mobile Web"),
    _web_row("WEB-6", D(2024, 6, 3), "CUST-2", "Cy", "DE", "PROD-002", "Clothing", 1, "-5.00", "UPI", "Completed", "Mobile Web"),
    _web_row("WEB-7", D(2024, 6, 3), "CUST-2", "Cy", "UNKNOWN", "PROD-002", "Clothing", 1, "5.00", "UPI", "Completed", "Mobile Web"),
    _web_row("WEB-8", D(2024, 6, 3), "CUST-2", "Cy", None, "PROD-002", "Clothing", 1, "5.00", "UPI", "Completed", "Mobile Web"),
    _web_row("WEB-9", D(2024, 6, 3), "CUST-3", "Eve", "unknown", "PROD-002", "Clothing", 1, "7.00", "UPI", "Returned", "Mobile Web"),
    _web_row("WEB-10", D(2024, 6, 3), "CUST-2", "Cy", "DE", "PROD-002", "Clothing", 1, "5.00", "UPI", "Completed", "Mobile Web"),
    _web_row("WEB-10", None, "CUST-2", "Cy", "DE", "PROD-002", "Clothing", 1, "5.00", "UPI", "Completed", "Mobile Web"),
]


def _pos_row(receipt, when, card, store, country, item, dept, qty, price, tender, register, cashier):
    return (receipt, when, card, store, country, item, dept, qty, Decimal(price), tender, register, cashier, LANDED)


POS_ROWS = [
    _pos_row("POS-1", T(2024, 6, 2, 8), "MEM-1", "New York - 5th Ave", "US", "PROD-001", "Consumer Electronics", 4, "12.00", "Cash", "REG-01", "EMP-101"),
    _pos_row("POS-1", T(2024, 6, 2, 9), "MEM-1", "New York - 5th Ave", "US", "PROD-001", "Consumer Electronics", 1, "12.00", "Card", "REG-01", "EMP-101"),
    _pos_row("POS-2", T(2024, 6, 30, 12), None, "London - Oxford St", "UK", "PROD-003", "Home & Living", 2, "4.00", "Cash", "REG-02", "EMP-102"),
    _pos_row("POS-3", T(2024, 6, 30, 12, 0, 1), None, "London - Oxford St", "UK", "PROD-003", "Home & Living", 2, "4.00", "Cash", "REG-02", "EMP-102"),
    _pos_row("POS-4", T(2024, 6, 3, 10), None, "London - Oxford St", "UK", "PROD-003", "Home & Living", 1, "0.00", "Cash", "REG-02", "EMP-102"),
    _pos_row("POS-5", T(2024, 6, 3, 10), None, "London - Oxford St", "UK", "PROD-003", "Home & Living", -1, "4.00", "Cash", "REG-02", "EMP-102"),
    _pos_row("POS-6", T(2024, 6, 3, 10), None, "London - Oxford St", "XX", "PROD-003", "Home & Living", 1, "4.00", "Cash", "REG-02", "EMP-102"),
    _pos_row("POS-7", T(2024, 6, 3, 8), "CUST-3", "Paris - Champs-Elysees", "FR", "PROD-002", "Apparel & Fashion", 1, "9.00", "Contactless", "REG-03", "EMP-103"),
]


def web_feed(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(WEB_ROWS if rows is None else rows, schemas.WEB_FEED)


def pos_feed(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(POS_ROWS if rows is None else rows, schemas.POS_FEED)
