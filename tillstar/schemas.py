"""Declared schemas of the raw feeds, the catalogue and the published relations.

Feeds are never schema-inferred: every reader passes one of these types, so a
file whose columns drift fails loudly instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DATE = T.DateType()
TS = T.TimestampNTZType()
RAW_PRICE = T.DecimalType(18, 6)
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(18, 2)
BOOL = T.BooleanType()

WEB_FEED = _schema(
    ("order_id", STR),
    ("order_date", DATE),
    ("customer_id", STR),
    ("customer_name", STR),
    ("country", STR),
    ("product_id", STR),
    ("category", STR),
    ("quantity", INT),
    ("unit_price", RAW_PRICE),
    ("payment_method", STR),
    ("order_status", STR),
    ("platform", STR),
    ("landed_at", TS),
)

POS_FEED = _schema(
    ("receipt_no", STR),
    ("sale_datetime", TS),
    ("loyalty_card_no", STR),
    ("store_location", STR),
    ("country", STR),
    ("item_code", STR),
    ("department", STR),
    ("qty", INT),
    ("item_price", RAW_PRICE),
    ("tender_type", STR),
    ("register_no", STR),
    ("cashier_id", STR),
    ("landed_at", TS),
)

CATALOG = _schema(
    ("product_id", STR),
    ("product_name", STR),
    ("web_category", STR),
    ("pos_department", STR),
    ("base_price_min", MONEY),
    ("base_price_max", MONEY),
)

# The shared sales shape of both silver tables and of conformed sales.
SALES = _schema(
    ("order_id", STR),
    ("order_date", DATE),
    ("transaction_timestamp", TS),
    ("customer_id", STR),
    ("customer_name", STR),
    ("country", STR),
    ("product_id", STR),
    ("category", STR),
    ("quantity", INT),
    ("unit_price", MONEY),
    ("total_amount", MONEY),
    ("payment_method", STR),
    ("order_status", STR),
    ("platform", STR),
    ("sales_channel", STR),
    ("_transformed_at", TS),
)
SALES_COLUMNS = [f.name for f in SALES.fields]

# Store-only columns kept by silver POS, dropped by the union.
POS_ONLY_COLUMNS = ["store_location", "register_no", "cashier_id"]

POS_SILVER_COLUMNS = [
    "order_id", "transaction_timestamp", "order_date", "customer_id", "customer_name",
    "country", "product_id", "category", "quantity", "unit_price", "total_amount",
    "payment_method", "order_status", "platform", "store_location", "register_no",
    "cashier_id", "sales_channel", "_transformed_at",
]

FACT_COLUMNS = [
    "sales_key", "order_id", "sales_channel", "order_date", "transaction_timestamp",
    "customer_id", "product_id", "category", "country", "quantity", "unit_price",
    "total_amount", "payment_method", "order_status", "platform",
]

DAILY_MART = _schema(
    ("order_date", DATE),
    ("sales_channel", STR),
    ("country", STR),
    ("total_orders", LONG),
    ("total_unique_customers", LONG),
    ("total_units_sold", LONG),
    ("total_revenue", MONEY_SUM),
    ("avg_order_value", MONEY),
)
DAILY_MART_COLUMNS = [f.name for f in DAILY_MART.fields]

DIM_CUSTOMERS = _schema(
    ("customer_id", STR),
    ("customer_name", STR),
    ("first_order_date", DATE),
    ("last_order_date", DATE),
    ("total_orders", LONG),
    ("total_units_purchased", LONG),
    ("lifetime_spend", MONEY_SUM),
    ("avg_order_value", MONEY),
    ("preferred_channel", STR),
    ("customer_tier", STR),
)
DIM_CUSTOMERS_COLUMNS = [f.name for f in DIM_CUSTOMERS.fields]

DIM_PRODUCTS = _schema(
    ("product_id", STR),
    ("category", STR),
    ("min_unit_price", MONEY),
    ("max_unit_price", MONEY),
    ("avg_unit_price", MONEY),
    ("total_units_sold", LONG),
    ("total_revenue", MONEY_SUM),
    ("total_orders", LONG),
)
DIM_PRODUCTS_COLUMNS = [f.name for f in DIM_PRODUCTS.fields]
