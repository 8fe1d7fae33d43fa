"""Customers in the course of time: their tier at each sale, and unique customers of any period."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar import config
from tillstar.operators import timeline
from tillstar.operators.marts import customer_tier


def sale_customer_tiers(fact: DataFrame) -> DataFrame:
    """Every sale with its customer's distinct orders so far and the tier these gave at that time.

    An order counts from its first sale on. Sales at one moment count together.
    """
    firsts = fact.where(F.col("order_id").isNotNull()).groupBy("customer_id", "order_id").agg(F.min("transaction_timestamp").alias("transaction_timestamp"))
    events = firsts.select("customer_id", "transaction_timestamp", F.lit(1).alias("n")).unionByName(
        fact.select("customer_id", "transaction_timestamp", F.lit(0).alias("n")))
    moments = events.groupBy("customer_id", "transaction_timestamp").agg(F.sum("n").alias("orders_so_far"))
    so_far = timeline.running(moments, ["customer_id"], "transaction_timestamp", "orders_so_far", F.sum).drop("before")
    return fact.select("sales_key", "customer_id", "transaction_timestamp", "total_amount").join(
        so_far, ["customer_id", "transaction_timestamp"]
    ).select(
        "sales_key", "customer_id", "transaction_timestamp", "total_amount", "orders_so_far",
        customer_tier(F.col("orders_so_far"), F.col("customer_id")).alias("tier_at_sale"),
    )


def daily_customer_returns(fact: DataFrame) -> DataFrame:
    """Per filter choice and day: how many customers bought, by the day of their purchase before.

    Columns: sales_channel, country, order_date, previous_date, customers. ``All`` stands for no
    filter. In any range of days a customer counts once: at the purchase whose previous one
    lies before the range. So these small rows answer any range exactly, see :func:`unique_customers`.
    """
    days = fact.select("customer_id", "order_date", "sales_channel", "country").distinct()
    # Each choice looks back over the same rows, dealt out once by customer; copying them per choice would take four times the memory.
    days = days.repartition("customer_id")

    def purchase(*chosen: str) -> Column:
        before = F.lag("order_date").over(Window.partitionBy("customer_id", *chosen).orderBy("order_date"))
        choice = [(F.col(c) if c in chosen else F.lit(config.ALL)).alias(c) for c in ("sales_channel", "country")]
        return F.struct(*choice, "order_date", before.alias("previous_date"))

    choices = [("sales_channel", "country"), ("sales_channel",), ("country",), ()]
    purchases = days.select(*[purchase(*c).alias(f"p{i}") for i, c in enumerate(choices)])
    purchases = purchases.select(F.explode(F.array(*purchases.columns)).alias("p")).select("p.*")
    # Further purchases of a day look back to that day itself.
    first_of_day = F.coalesce(F.col("previous_date") != F.col("order_date"), F.lit(True))
    return purchases.where(first_of_day).groupBy("sales_channel", "country", "order_date", "previous_date").agg(
        F.count("*").alias("customers"))


def unique_customers(returns: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(sales_channel, country, unique_customers) from ``first`` to ``last``, from :func:`daily_customer_returns`."""
    inside = F.col("order_date").between(F.lit(first), F.lit(last))
    new = F.coalesce(F.col("previous_date") < F.lit(first), F.lit(True))
    return returns.where(inside & new).groupBy("sales_channel", "country").agg(F.sum("customers").alias("unique_customers"))


def unique_customers_by_range(returns: DataFrame) -> DataFrame:
    """Unique customers of every filter choice and range of months, from :func:`daily_customer_returns`."""
    month, before = F.trunc("order_date", "month"), F.trunc("previous_date", "month")
    months = [r[0] for r in returns.select(month).distinct().collect()]  # as many as the calendar has
    every = F.array(*(F.lit(m) for m in months)).cast("array<date>")
    monthly = returns.groupBy("sales_channel", "country", month.alias("month"), before.alias("before")).agg(F.sum("customers").alias("customers"))
    starts = F.filter(every, lambda m: (m <= F.col("month")) & F.coalesce(m > F.col("before"), F.lit(True)))
    ends = F.filter(every, lambda m: m >= F.col("month"))
    return (
        monthly.select("sales_channel", "country", "month", "customers", F.explode(starts).alias("from_month"))
        .groupBy("sales_channel", "country", "month", "from_month").agg(F.sum("customers").alias("customers"))
        .select("*", F.explode(ends).alias("to_month"))
        .groupBy("from_month", "to_month", "sales_channel", "country").agg(F.sum("customers").alias("unique_customers"))
    )
