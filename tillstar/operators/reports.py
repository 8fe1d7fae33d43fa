"""Dashboard and static-report queries over the mart and the dimensions.

Reports read the small gold relations, never the fact: the daily mart has
one row per (date, channel, country) and the dimensions one row per customer
or product, so each report is a single cheap aggregate. Ordered outputs use
``orderBy`` (a range-partitioned sort) with a total order, so the order is
the same however the input is partitioned; the top-k report uses
``limit`` after the sort, which Spark runs as a per-task top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar import config, schemas
from tillstar.functions import count_text, money_text, ratio_to_cents, safe_ratio, sum_money


def slice_daily(mart: DataFrame, channel: str | None = None, country: str | None = None) -> DataFrame:
    """Mart rows of one dashboard slice; ``None`` or ``All`` means no filter.

    Equality filters on plain columns, so they reach the Parquet scan when the
    mart is read from storage.
    """
    out = mart
    if channel is not None and channel != config.ALL:
        out = out.where(F.col("sales_channel") == F.lit(channel))
    if country is not None and country != config.ALL:
        out = out.where(F.col("country") == F.lit(country))
    return out


def daily_mart_sorted(mart: DataFrame) -> DataFrame:
    """The mart in published order: newest date first, then channel and country."""
    return mart.select(*schemas.DAILY_MART_COLUMNS).orderBy(
        F.col("order_date").desc(), F.col("sales_channel").asc(), F.col("country").asc()
    )


def dashboard_daily_kpis(mart: DataFrame, channel: str | None = None, country: str | None = None) -> DataFrame:
    """Trend rows of a dashboard slice, oldest date first."""
    return slice_daily(mart, channel, country).select(*schemas.DAILY_MART_COLUMNS).orderBy(
        "order_date", "sales_channel", "country"
    )


def executive_kpis(mart: DataFrame, channel: str | None = None, country: str | None = None) -> DataFrame:
    """One row of headline KPIs for a slice, as numbers and as display text.

    Average order value is total revenue over total orders (not a mean of
    daily values); an empty slice gives zeros.
    """
    totals = slice_daily(mart, channel, country).agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("total_units_sold"), F.lit(0)).cast("bigint").alias("total_units"),
    )
    return kpi_text(totals)


def kpi_text(totals: DataFrame) -> DataFrame:
    """Add the average order value and the display texts to revenue/order/unit totals."""
    with_aov = totals.withColumn(
        "aov", safe_ratio("total_revenue", "total_orders").cast("decimal(18,2)")
    )
    return with_aov.select(
        "total_revenue",
        "total_orders",
        "total_units",
        "aov",
        money_text("total_revenue").alias("revenue_text"),
        count_text("total_orders").alias("orders_text"),
        count_text("total_units").alias("units_text"),
        money_text("aov").alias("aov_text"),
    )


def tier_channel_summary(customers: DataFrame) -> DataFrame:
    """Customers, total and mean lifetime spend per (tier, preferred channel)."""
    agg = customers.groupBy("customer_tier", "preferred_channel").agg(
        F.count(F.lit(1)).alias("customer_count"),
        sum_money("lifetime_spend").alias("total_spend"),
    )
    return agg.withColumn(
        "avg_spend", ratio_to_cents(F.col("total_spend"), F.col("customer_count")).cast("decimal(18,2)")
    )


def product_performance(products: DataFrame) -> DataFrame:
    """Product table of the dashboard, highest revenue first, ties by product id."""
    return products.select(
        "product_id", "category", "avg_unit_price", "total_units_sold", "total_revenue", "total_orders"
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def top_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue (ties settled by product id)."""
    return product_performance(products).limit(k)


def _category_totals(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        sum_money("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").cast("bigint").alias("total_units_sold"),
    )


def category_summary(products: DataFrame) -> DataFrame:
    """Revenue and units per product-dimension category, highest revenue first."""
    return _category_totals(products).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()
    )


def tier_distribution(customers: DataFrame) -> DataFrame:
    """Number of customers per tier."""
    return customers.groupBy("customer_tier").agg(F.count(F.lit(1)).alias("customer_count"))


def tier_share(customers: DataFrame) -> DataFrame:
    """Each tier's share of all customers, in percent to one decimal.

    The grand total is a window over the (at most four) tier rows.
    """
    counts = tier_distribution(customers)
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select(
        "customer_tier",
        "customer_count",
        F.round(
            F.col("customer_count").cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)"), 1
        )
        .cast("decimal(4,1)")
        .alias("share_pct"),
    )


def _country_totals(mart: DataFrame) -> DataFrame:
    return mart.groupBy("country").agg(sum_money("total_revenue").alias("total_revenue"))


def country_revenue(mart: DataFrame) -> DataFrame:
    """Revenue per country from the mart, highest first."""
    return _country_totals(mart).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last()
    )


def filter_options(mart: DataFrame) -> DataFrame:
    """Values offered by the channel and country filters, as (dimension, value) rows."""
    channels = mart.select(F.lit("sales_channel").alias("dimension"), F.col("sales_channel").alias("value"))
    countries = mart.select(F.lit("country").alias("dimension"), F.col("country").alias("value"))
    return channels.unionByName(countries).where(F.col("value").isNotNull()).distinct()


def _daily_revenue(mart: DataFrame) -> DataFrame:
    return mart.groupBy("order_date", "sales_channel").agg(sum_money("total_revenue").alias("daily_revenue"))


def daily_revenue_trend(mart: DataFrame) -> DataFrame:
    """Revenue per (date, channel), countries summed, oldest date first."""
    return _daily_revenue(mart).orderBy("order_date", "sales_channel")


def static_report(mart: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The four panels of the static report as one long (panel, label, series, value) table.

    Panels carry no order; each one's values equal its report query.
    """
    value = "decimal(18,2)"
    daily = _daily_revenue(mart).select(
        F.lit("daily_revenue").alias("panel"),
        F.date_format("order_date", "yyyy-MM-dd").alias("label"),
        F.col("sales_channel").alias("series"),
        F.col("daily_revenue").cast(value).alias("value"),
    )
    category = _category_totals(products).select(
        F.lit("category_revenue").alias("panel"),
        F.col("category").alias("label"),
        F.lit(None).cast("string").alias("series"),
        F.col("total_revenue").cast(value).alias("value"),
    )
    tiers = tier_distribution(customers).select(
        F.lit("tier_customers").alias("panel"),
        F.col("customer_tier").alias("label"),
        F.lit(None).cast("string").alias("series"),
        F.col("customer_count").cast(value).alias("value"),
    )
    countries = _country_totals(mart).select(
        F.lit("country_revenue").alias("panel"),
        F.col("country").alias("label"),
        F.lit(None).cast("string").alias("series"),
        F.col("total_revenue").cast(value).alias("value"),
    )
    return daily.unionByName(category).unionByName(tiers).unionByName(countries)


def filter_kpis(mart: DataFrame) -> DataFrame:
    """Headline KPIs of every pair of dashboard filter choices, pairs without sales included.

    One pass over the mart answers all filters; the choices themselves are a few values each.
    """
    choices = mart.agg(*(F.array_union(F.array(F.lit(config.ALL)), F.collect_set(c)).alias(c) for c in ("sales_channel", "country")))
    pairs = choices.select(F.explode("sales_channel").alias("sales_channel"), "country").select("sales_channel", F.explode("country").alias("country"))
    every = lambda c: F.when(F.grouping(c) == 1, F.lit(config.ALL)).otherwise(F.col(c)).alias(f"_{c}")
    totals = mart.cube("sales_channel", "country").agg(
        every("sales_channel"), every("country"), sum_money("total_revenue").alias("revenue"),
        F.sum("total_orders").alias("orders"), F.sum("total_units_sold").alias("units"),
    ).drop("sales_channel", "country")
    joined = pairs.join(totals, (pairs["sales_channel"] == totals["_sales_channel"]) & (pairs["country"] == totals["_country"]), "left")
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind)
    filled = joined.select("sales_channel", "country", zero("revenue", "decimal(18,2)").alias("total_revenue"),
                           zero("orders", "bigint").alias("total_orders"), zero("units", "bigint").alias("total_units"))
    return filled.withColumn("aov", safe_ratio("total_revenue", "total_orders").cast("decimal(18,2)"))


USUAL_DAYS = [7 * k for k in range(1, 9)]


def unusual_revenue_days(trend: DataFrame) -> DataFrame:
    """Each channel's revenue of every day beside the median of the same weekday in the eight weeks before.

    ``trend`` is :func:`daily_revenue_trend`. Days without sales count as 0. A day is ``high`` above twice the usual
    revenue and ``low`` below half of it; with fewer than four days to compare there is no verdict.
    """
    spans = trend.groupBy("sales_channel").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    latest = F.max("last").over(Window.partitionBy())  # over one row for each channel
    calendar = spans.withColumn("latest", latest).select("sales_channel", F.explode(F.sequence("first", "latest")).alias("order_date"))
    revenue = F.coalesce("daily_revenue", F.lit(0)).cast("decimal(18,2)").alias("daily_revenue")
    days = calendar.join(trend, ["sales_channel", "order_date"], "left").select("order_date", "sales_channel", revenue)
    later = F.explode(F.transform(F.array(*map(F.lit, USUAL_DAYS)), lambda n: F.date_add("order_date", n))).alias("order_date")
    earlier = days.select(later, "sales_channel", "daily_revenue").groupBy("order_date", "sales_channel").agg(F.sort_array(F.collect_list("daily_revenue")).alias("r"))
    middle = F.get("r", F.floor((F.size("r") - 1) / 2).cast("int")) + F.get("r", F.floor(F.size("r") / 2).cast("int"))
    usual = F.when(F.size("r") >= 4, F.round(middle / F.lit(2).cast("decimal(1,0)"), 2)).cast("decimal(18,2)").alias("usual_revenue")
    compared = days.join(earlier, ["order_date", "sales_channel"], "left").select("order_date", "sales_channel", "daily_revenue", usual)
    day, usual = F.col("daily_revenue"), F.col("usual_revenue")
    verdict = F.when(usual.isNull(), None).when(day > 2 * usual, "high").when(2 * day < usual, "low").otherwise("normal")
    return compared.withColumn("verdict", verdict)
