"""RFM segmentation against a brute-force computation in plain Python."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

from tillstar.operators import segments

AS_OF = _dt.datetime(2025, 1, 1)


def _cuts(values):
    ordered = sorted(values)
    return [ordered[max(0, math.ceil(q * len(ordered)) - 1)] for q in segments.QUINTILES]


def _score(value, cuts, higher_is_better=True):
    s = 1 + sum(1 for c in cuts if value > c)
    return s if higher_is_better else len(cuts) + 2 - s


def test_scores_and_segments_match_brute_force(spark):
    # Made-up customers with varied recency, order counts and spend, plus both sentinels.
    rows = []
    for i in range(40):
        rows.append((f"CUST-{i}", _dt.date(2024, 1, 1) + _dt.timedelta(days=(i * 37) % 360),
                     1 + (i * 7) % 11, Decimal(f"{(i * 131) % 997}.{i % 100:02d}")))
    rows += [("CUST-GUEST", _dt.date(2024, 12, 31), 500, Decimal("99999.00")),
             ("WALK-IN", _dt.date(2024, 12, 30), 900, Decimal("88888.00"))]
    customers = spark.createDataFrame(
        rows, "customer_id string, last_order_date date, total_orders bigint, lifetime_spend decimal(18,2)"
    )
    got = {r["customer_id"]: r for r in segments.customer_rfm_segments(customers, AS_OF).collect()}

    known = [r for r in rows if r[0].startswith("CUST-") and r[0] != "CUST-GUEST"]
    recency = {r[0]: (AS_OF.date() - r[1]).days for r in known}
    r_cuts = _cuts(list(recency.values()))
    f_cuts = _cuts([r[2] for r in known])
    m_cuts = _cuts([float(r[3]) for r in known])
    for cid, _, freq, spend in known:
        row = got[cid]
        assert row["recency_days"] == recency[cid]
        expected = (_score(recency[cid], r_cuts, False), _score(freq, f_cuts), _score(float(spend), m_cuts))
        assert (row["r_score"], row["f_score"], row["m_score"]) == expected
        name = next((n for n, rule in _python_rules() if rule(*expected)), segments.OTHER_SEGMENT)
        assert row["rfm_segment"] == name
    for sentinel in ("CUST-GUEST", "WALK-IN"):
        assert got[sentinel]["rfm_segment"] == "Anonymous" and got[sentinel]["r_score"] is None


def _python_rules():
    return [
        ("Champions", lambda r, f, m: r >= 4 and f >= 4 and m >= 4),
        ("Loyal Customers", lambda r, f, m: r >= 3 and f >= 4),
        ("Big Spenders", lambda r, f, m: m >= 5 and r >= 3),
        ("New Customers", lambda r, f, m: r >= 4 and f <= 2),
        ("Potential Loyalists", lambda r, f, m: r >= 3 and f >= 2),
        ("At Risk", lambda r, f, m: r <= 2 and f >= 3),
        ("Hibernating", lambda r, f, m: r <= 2 and f <= 2),
    ]


def test_retention_is_rounded_once(spark):
    # 75 of 150,001 customers are 0.04999... percent, which is 0.0 and not 0.1.
    first, later = _dt.date(2025, 1, 5), _dt.date(2025, 2, 5)
    ids = spark.range(150_001).selectExpr("concat('C', id) AS customer_id", "id")
    sales = ids.selectExpr("customer_id", f"DATE'{first}' AS order_date").unionByName(ids.where("id < 75").selectExpr("customer_id", f"DATE'{later}' AS order_date"))
    got = segments.customer_cohort_retention(sales.selectExpr("*", "1.00BD AS total_amount")).where("months_since_first = 1").first()
    assert (got.cohort_customers, got.active_customers, got.retention_pct) == (150_001, 75, Decimal("0.0"))
