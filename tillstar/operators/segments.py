"""Recency, frequency and monetary (RFM) segmentation of customers.

The customer tiers of the dimension use order count alone; this job scores
all three RFM measures. Each measure is scored 1–5 against its quintile cut
points, computed with ``percentile_approx`` in one global aggregate (the
result is twelve numbers, whatever the number of customers), so scoring
needs no global sort and no single-partition window. The two sentinel ids
are not customers and are labelled ``Anonymous`` without scores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import config
from tillstar.functions import as_of_date, ratio_to_cents

AsOf = _dt.datetime | str | None

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment names by score pattern, checked in this order.
SEGMENT_RULES = (
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 4)),
    ("Big Spenders", lambda r, f, m: (m >= 5) & (r >= 3)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("Potential Loyalists", lambda r, f, m: (r >= 3) & (f >= 2)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Hibernating", lambda r, f, m: (r <= 2) & (f <= 2)),
)
OTHER_SEGMENT = "Needs Attention"


def _score(value: Column, cuts: list, higher_is_better: bool = True) -> Column:
    """1 + number of cut points the value exceeds (reversed when lower is better)."""
    above = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    score = F.lit(1) + above
    return score if higher_is_better else F.lit(len(cuts) + 2) - score


def customer_rfm_segments(customers: DataFrame, as_of: AsOf = None, accuracy: int = 10_000) -> DataFrame:
    """Per customer: recency in days, frequency, monetary value, three scores and a segment."""
    measures = customers.select(
        "customer_id",
        F.date_diff(as_of_date(as_of), F.col("last_order_date")).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("lifetime_spend").alias("monetary"),
    )
    known = ~F.col("customer_id").isin(*config.SENTINEL_CUSTOMERS)
    cuts = (
        measures.where(known)
        .agg(
            F.percentile_approx("recency_days", QUINTILES, accuracy).alias("r"),
            F.percentile_approx("frequency", QUINTILES, accuracy).alias("f"),
            F.percentile_approx(F.col("monetary").cast("double"), QUINTILES, accuracy).alias("m"),
        )
        .first()
    )
    r_cuts, f_cuts, m_cuts = (list(cuts[k] or []) for k in ("r", "f", "m"))
    r = _score(F.col("recency_days"), r_cuts, higher_is_better=False)
    f = _score(F.col("frequency"), f_cuts)
    m = _score(F.col("monetary").cast("double"), m_cuts)
    scored = measures.select(
        "*",
        F.when(known, r).alias("r_score"),
        F.when(known, f).alias("f_score"),
        F.when(known, m).alias("m_score"),
    )
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = F.when(~known, F.lit(config.TIER_ANONYMOUS))
    for name, rule in SEGMENT_RULES:
        segment = segment.when(rule(rs, fs, ms), F.lit(name))
    return scored.withColumn("rfm_segment", segment.otherwise(F.lit(OTHER_SEGMENT)))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: active customers, their share of the cohort and revenue.

    Sales are summed per customer and month before anything else, so a busy
    customer is a few rows from there on. The sentinel ids are not customers.
    """
    months = (
        fact.where(~F.col("customer_id").isin(*config.SENTINEL_CUSTOMERS))
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    active = (
        months.join(first, "customer_id")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"))
    )
    share = ratio_to_cents(100 * F.col("active_customers"), F.col("cohort_customers"), 1)
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "cohort_customers", "active_customers",
        share.cast("decimal(4,1)").alias("retention_pct"), "total_revenue",
    )
