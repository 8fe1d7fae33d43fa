"""Which products share their buyers.

Shared buyers are counted from what each customer bought, so only products that somebody bought
together ever meet. A customer with very many products is cut into baskets of about ``BASKET``
products, and each two of these meet in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar import config
from tillstar.operators.joins import broadcast_if_small

BASKET = 256


def _pairs(one: str, other: str) -> Column:
    """Both products of every pair between two lists of products, each pair in order."""
    return F.explode(F.flatten(F.transform(one, lambda x: F.transform(other, lambda y: F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))))))


def shared_buyers(purchases: DataFrame) -> DataFrame:
    """(a, b, shared_customers) for products a < b, from distinct (customer_id, product_id)."""
    baskets = F.ceil(F.count("*") / BASKET).cast("int").alias("baskets")
    sizes = purchases.groupBy("customer_id").agg(baskets)
    dealt = purchases.join(sizes, "customer_id").withColumn("basket", F.pmod(F.xxhash64("product_id"), "baskets").cast("int"))
    lists = dealt.groupBy("customer_id", "baskets", "basket").agg(F.collect_list("product_id").alias("one"))
    within = lists.select(_pairs("one", "one").alias("pair"))
    # Each basket goes to its meetings with the customer's other baskets.
    other = F.explode(F.sequence(F.lit(0), F.col("baskets") - 1)).alias("other")
    sent = lists.where("baskets > 1").select("customer_id", "basket", "one", other).where("basket != other")
    meetings = sent.groupBy("customer_id", F.least("basket", "other").alias("low"), F.greatest("basket", "other").alias("high")).agg(
        F.max(F.when(F.col("basket") < F.col("other"), F.col("one"))).alias("one"), F.max(F.when(F.col("basket") > F.col("other"), F.col("one"))).alias("two"))
    across = meetings.select(_pairs("one", "two").alias("pair"))
    # Inside one basket every pair comes up twice, and so does each product with itself.
    counted = within.where("pair.a < pair.b").select("pair.*", F.lit(1).alias("n")).unionByName(across.select("pair.*", F.lit(2).alias("n")))
    return counted.groupBy("a", "b").agg((F.sum("n") / 2).cast("bigint").alias("shared_customers"))


def product_recommendations(fact: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` products whose buyers overlap most with its own.

    Similarity is shared buyers over buyers of either product; the sentinel ids are no buyers.
    """
    known = ~F.col("customer_id").isin(*config.SENTINEL_CUSTOMERS) & F.col("product_id").isNotNull()
    purchases = fact.where(known).select("customer_id", "product_id").distinct()
    buyers = broadcast_if_small(purchases.groupBy("product_id").agg(F.count("*").alias("buyers")))
    pairs = (
        shared_buyers(purchases)
        .join(buyers.select(F.col("product_id").alias("a"), F.col("buyers").alias("a_buyers")), "a")
        .join(buyers.select(F.col("product_id").alias("b"), F.col("buyers").alias("b_buyers")), "b")
        .withColumn("similarity", F.col("shared_customers") / (F.col("a_buyers") + F.col("b_buyers") - F.col("shared_customers")))
    )
    both = F.explode(F.array(*(F.struct(F.col(x).alias("product_id"), F.col(y).alias("related_product_id")) for x, y in (("a", "b"), ("b", "a"))))).alias("p")
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    return (
        pairs.select(both, "shared_customers", "similarity")
        .select("p.*", "shared_customers", "similarity")
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("product_id", "position", "related_product_id", "shared_customers", "similarity")
    )
