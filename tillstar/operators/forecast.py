"""How many units of each product will sell next."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import new_run_folder


def product_demand_forecast(known: DataFrame, fact: DataFrame, start: _dt.date, days: int = 28) -> DataFrame:
    """Units expected of each product in the ``days`` from ``start`` on, beside those that sold before and then.

    ``known`` is the sales fact as it stood at ``start``. What all products sell together follows
    the season, which the last ``days`` show best; a single product's share of it is steadier over all
    of its history than over a few weeks. So the forecast is the recent total times that share. ``fact`` only measures it.
    """
    first, last = start - _dt.timedelta(days=days), start + _dt.timedelta(days=days)
    units = lambda inside: F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0)).cast("bigint")
    day = F.col("order_date")
    sold = known.where((day < F.lit(start)) & F.col("product_id").isNotNull()).groupBy("product_id").agg(
        units(day >= F.lit(first)).alias("recent_units"), F.sum("quantity").alias("units"))
    folder = new_run_folder(known.sparkSession, "units-sold")  # one row a product; stored, so that the sales are cleaned once
    sold.write.parquet(folder)
    sold = known.sparkSession.read.parquet(folder)
    totals = sold.agg(F.sum("recent_units").alias("recent"), F.sum("units").alias("all")).first()
    rate = (totals["recent"] or 0) / (totals["all"] or 1)
    actual = fact.where((day >= F.lit(start)) & (day < F.lit(last))).groupBy("product_id").agg(F.sum("quantity").alias("actual_units"))
    return sold.join(actual, "product_id", "left").select(
        "product_id", "recent_units", (F.col("units") * F.lit(rate)).cast("double").alias("forecast_units"),
        F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units"),
    )
