"""Sales that were sent again under a new order id."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALIKE = ["sales_channel", "customer_id", "customer_name", "product_id", "total_amount", "store_location", "register_no"]


def resent_orders(silver_web: DataFrame, silver_pos: DataFrame, gap: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Sales at most ``gap`` after the sale before them that is alike, with the order they repeat.

    Alike sales are ordered by time and order id inside each day, so a customer id that stands for
    everybody is cut by date. Only a chain of repeats that crosses midnight brings its last sale
    and its original along into the next day.
    """
    columns = [*ALIKE, "order_id", "transaction_timestamp"]
    sales = silver_web.select(*columns[:5], F.lit(None).cast("string").alias("store_location"), F.lit(None).cast("string").alias("register_no"), *columns[7:])
    sales = sales.unionByName(silver_pos.select(*columns)).where(F.col("order_id").isNotNull())
    time, gap = F.col("transaction_timestamp"), F.lit(gap)
    sales = sales.withColumns({"day": F.to_date(time), "brought": F.lit(False)})
    in_day = Window.partitionBy(*ALIKE, "day").orderBy(F.desc("brought"), "transaction_timestamp", "order_id")
    place = F.struct(time.alias("time"), F.col("order_id").alias("id"))

    days = sales.withColumn("apart", time - F.lag(time).over(in_day) > gap).groupBy(*ALIKE, "day").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.max(F.when(F.col("apart"), place)).alias("original"))
    by_day = Window.partitionBy(*ALIKE).orderBy("day")
    goes_on = F.coalesce(F.col("first.time") - F.lag("last.time").over(by_day) <= gap, F.lit(False))
    days = days.withColumns({"goes_on": goes_on, "before": F.lag("last.time").over(by_day)})
    original = F.coalesce("original.id", F.when(~F.col("goes_on"), F.col("first.id")))
    brought = days.withColumn("id", F.last(original, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))).where("goes_on").select(
        *ALIKE, F.col("id").alias("order_id"), F.col("before").alias("transaction_timestamp"), "day", F.lit(True).alias("brought"))

    repeat = F.coalesce(time - F.lag(time).over(in_day) <= gap, F.lit(False))
    return (
        sales.unionByName(brought)
        .withColumn("repeat", repeat)
        .withColumn("original_order_id", F.last(F.when(~F.col("repeat"), F.col("order_id")), ignorenulls=True).over(
            in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("repeat")
        .select("sales_channel", "order_id", "original_order_id", "transaction_timestamp", "total_amount")
    )
