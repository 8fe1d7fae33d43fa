"""Gold layer: the sales fact, the customer and product dimensions, daily marts.

Every aggregate is one ``groupBy``: Spark aggregates partially inside each
map task before shuffling, so hot keys (the walk-in and guest customers, a
best-selling product) are collapsed before they reach a single reducer.

Distinct order counts: silver keeps one row per order id *within a channel*,
so wherever the channel is a grouping key, counting non-NULL ids is already
the distinct count and no extra distinct-aggregation shuffle is needed.
Where channels mix (a customer or product buying through both), the exact
``count(DISTINCT order_id)`` is the default; Spark plans it as a first shuffle
on (key, order_id), which also spreads a hot key over many tasks. Over stored
sales, :func:`distinct_orders` gives the same count without that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import config, schemas
from tillstar.functions import mean_money, ratio_to_cents, sum_money, surrogate_key


def fact_sales(conformed: DataFrame) -> DataFrame:
    """One fact row per conformed sale with an MD5 surrogate key.

    ``sales_key`` hashes ``order_id _ product_id _ sales_channel``; a NULL
    part is empty text and both separators stay.
    """
    return conformed.select(
        surrogate_key("order_id", "product_id", "sales_channel").alias("sales_key"),
        *[c for c in schemas.FACT_COLUMNS if c != "sales_key"],
    )


def distinct_orders(sales: DataFrame, most: int = 1000) -> Column:
    """Aggregate that counts the distinct order ids of any group of ``sales``.

    Ids on one sale only are counted as rows, so groups collapse inside each
    task. The ids on several sales (one id in both channels) are looked up
    here, which reads the ids of ``sales`` once; if there are more than
    ``most``, all ids are counted as distinct values.
    """
    repeated = sales.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ids = [r["order_id"] for r in repeated.select("order_id").limit(most + 1).collect()]
    if not ids:
        return F.count("order_id")
    if len(ids) > most:
        return F.count_distinct("order_id")
    again = F.col("order_id").isin(*ids)
    return F.count_if(~again) + F.size(F.collect_set(F.when(again, F.col("order_id"))))


def customer_tier(total_orders, customer_id):
    """Tier of a customer by distinct order count; sentinel ids are anonymous."""
    return (
        F.when(customer_id.isin(*config.SENTINEL_CUSTOMERS), F.lit(config.TIER_ANONYMOUS))
        .when(total_orders >= config.VIP_MIN_ORDERS, F.lit(config.TIER_VIP))
        .when(total_orders >= config.REPEAT_MIN_ORDERS, F.lit(config.TIER_REPEAT))
        .otherwise(F.lit(config.TIER_ONE_TIME))
    )


def customer_lifetime(total_orders: Column | None = None) -> list[Column]:
    """Aggregates of a customer's lifetime: first/last date, orders, units, spend, mean sale.

    ``_spend`` and ``_rows`` are kept for the mean, which is rounded once
    from the exact sum.
    """
    return [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        (F.count_distinct("order_id") if total_orders is None else total_orders).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_purchased"),
        F.sum("total_amount").alias("_spend"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def display_name(customer_id: Column, greatest_name: Column) -> Column:
    """Fixed names for the sentinel customers, else the greatest name seen."""
    return (
        F.when(customer_id == config.GUEST_CUSTOMER, F.lit(config.GUEST_DISPLAY_NAME))
        .when(customer_id == config.WALK_IN_CUSTOMER, F.lit(config.WALK_IN_DISPLAY_NAME))
        .otherwise(greatest_name)
    )


def channel_row_counts() -> list[Column]:
    """Aggregates counting a customer's web and store rows."""
    return [
        F.count_if(F.col("sales_channel") == config.WEB).alias("_web_rows"),
        F.count_if(F.col("sales_channel") == config.POS).alias("_pos_rows"),
    ]


def preferred_channel(web_rows: Column, pos_rows: Column) -> Column:
    """WEB when web rows are at least the store rows (ties go to WEB), else POS."""
    return F.when(web_rows >= pos_rows, F.lit(config.WEB)).otherwise(F.lit(config.POS))


def dim_customers(conformed: DataFrame, total_orders: Column | None = None) -> DataFrame:
    """Customer dimension: lifetime measures, display name, channel and tier.

    One ``groupBy`` computes every measure. The display name is the greatest
    name in code-point order, except for the two sentinel ids.
    ``avg_order_value`` is spend over the customer's rows, rounded once.
    ``total_orders`` may pass the aggregate of :func:`distinct_orders`.
    """
    cid = F.col("customer_id")
    agg = conformed.groupBy("customer_id").agg(
        F.max("customer_name").alias("_max_name"), *customer_lifetime(total_orders), *channel_row_counts()
    )
    return agg.select(
        cid,
        display_name(cid, F.col("_max_name")).alias("customer_name"),
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_units_purchased",
        F.col("_spend").cast("decimal(18,2)").alias("lifetime_spend"),
        ratio_to_cents(F.col("_spend"), F.col("_rows")).cast("decimal(10,2)").alias("avg_order_value"),
        preferred_channel(F.col("_web_rows"), F.col("_pos_rows")).alias("preferred_channel"),
        customer_tier(F.col("total_orders"), cid).alias("customer_tier"),
    )


def dim_products(conformed: DataFrame, total_orders: Column | None = None) -> DataFrame:
    """Product dimension: label, price range, unweighted mean price, units, revenue, orders.

    The label is the greatest category text, so web and store labels compete.
    ``total_orders`` is as in :func:`dim_customers`.
    """
    return conformed.groupBy("product_id").agg(
        F.max("category").alias("category"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        mean_money("unit_price").alias("avg_unit_price"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        sum_money("total_amount").alias("total_revenue"),
        (F.count_distinct("order_id") if total_orders is None else total_orders).alias("total_orders"),
    )


def daily_channel_performance(fact: DataFrame) -> DataFrame:
    """Daily mart per (order_date, sales_channel, country) with sales.

    Orders are unique per channel in the fact, so ``count(order_id)`` is the
    distinct order count; customers are counted distinct, each sentinel once.
    """
    return fact.groupBy("order_date", "sales_channel", "country").agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        sum_money("total_amount").alias("total_revenue"),
        mean_money("total_amount").alias("avg_order_value"),
    )


def daily_channel_performance_exact(fact: DataFrame) -> DataFrame:
    """The daily mart for a fact whose order ids may repeat within a channel.

    Same columns as :func:`daily_channel_performance`, counting orders with
    ``count(DISTINCT order_id)``; used for inputs that did not pass silver.
    """
    return fact.groupBy("order_date", "sales_channel", "country").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        sum_money("total_amount").alias("total_revenue"),
        mean_money("total_amount").alias("avg_order_value"),
    )


def store_daily_sales(silver_pos: DataFrame) -> DataFrame:
    """Daily sales per store from clean receipts, with the walk-in receipt count."""
    return silver_pos.groupBy("order_date", "store_location").agg(
        F.count("order_id").alias("total_orders"),
        F.count_if(F.col("customer_id") == config.WALK_IN_CUSTOMER).alias("walk_in_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        sum_money("total_amount").alias("total_revenue"),
    )


def order_status_revenue(fact: DataFrame) -> DataFrame:
    """Rows, units and revenue per (sales_channel, order_status), cancelled included."""
    return fact.groupBy("sales_channel", "order_status").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        sum_money("total_amount").alias("total_revenue"),
    )


def approx_daily_unique_customers(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per mart group, from a mergeable HLL sketch.

    Spark's DataSketches HLL keeps small groups as an exact list of hashed
    ids and switches to 2^k registers only when a group grows, so small
    groups are counted exactly and large ones within about
    ``1.04 / sqrt(2^k)`` relative standard error (0.8% at k=14). Sketches
    merge, and each group's state is bounded (a few kilobytes) however many
    customers it has. A sketch that never merged estimates from the order it
    saw its rows in; merging it with itself first leaves an estimate that
    depends on the customers alone.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return fact.groupBy("order_date", "sales_channel", "country").agg(
        F.hll_sketch_estimate(F.hll_union(sketch, sketch))
        .cast("double")
        .alias("approx_unique_customers"),
    )


def daily_customer_sketches(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per mart group: the day's figures plus a mergeable sketch of its customers.

    Storing the sketch next to the daily mart lets any coarser period be
    rolled up from the small daily rows, without re-reading the fact.
    """
    return fact.groupBy("order_date", "sales_channel", "country").agg(
        F.count("order_id").alias("orders"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").cast("bigint").alias("units"),
        sum_money("total_amount").alias("revenue"),
        F.hll_sketch_agg("customer_id", lg_config_k).alias("customers_sketch"),
    )


def monthly_channel_performance(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (month, channel, country): orders, units, revenue, mean sale and unique customers.

    Orders, units and revenue are exact sums of the daily rows. Unique
    customers cannot be summed over days (a customer buying on two days would
    count twice), so the daily HLL sketches are merged with ``hll_union_agg``
    and estimated: exact for small groups, about 0.8% relative standard
    error at k=14 for large ones.
    """
    daily, merged = daily_customer_sketches(fact, lg_config_k), F.hll_union_agg("customers_sketch")
    monthly = daily.groupBy(
        F.trunc("order_date", "month").alias("month_start"), "sales_channel", "country"
    ).agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("units").cast("bigint").alias("total_units_sold"),
        sum_money("revenue").alias("total_revenue"),
        F.sum("rows").alias("_rows"),
        F.hll_sketch_estimate(F.hll_union(merged, merged)).cast("double").alias("approx_unique_customers"),
    )
    return monthly.select(
        "month_start",
        "sales_channel",
        "country",
        "total_orders",
        "approx_unique_customers",
        "total_units_sold",
        "total_revenue",
        ratio_to_cents(F.col("total_revenue"), F.col("_rows")).cast("decimal(10,2)").alias("avg_order_value"),
    )
