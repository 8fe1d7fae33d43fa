"""Plain-SQL statements of what the warehouse queries return.

Each ``.sql`` file beside a query's code states one relation over the raw
tables (``web_order_feed``, ``pos_receipt_feed``, ``product_catalog``) or over
other named relations. :func:`statement` inlines the upstream relations as
common table expressions, so the result is one self-contained statement that
any SQL engine with views of the raw tables (DuckDB in the tests) can run to
cross-check the Spark jobs.
"""

from __future__ import annotations

import datetime as _dt
import re
from importlib import resources

from tillstar import config

# relation -> (package holding its .sql file, relations it reads)
RELATIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "silver_web_sales": ("tillstar.operators", ()),
    "silver_pos_sales": ("tillstar.operators", ()),
    "conformed_sales": ("tillstar.operators", ("silver_web_sales", "silver_pos_sales")),
    "fact_sales": ("tillstar.operators", ("conformed_sales",)),
    "dim_customers": ("tillstar.operators", ("conformed_sales",)),
    "dim_products": ("tillstar.operators", ("conformed_sales",)),
    "daily_channel_performance": ("tillstar.operators", ("fact_sales",)),
    "bronze_web": ("tillstar.operators", ()),
    "bronze_pos": ("tillstar.operators", ()),
    "daily_mart_sorted": ("tillstar.operators", ("daily_channel_performance",)),
    "dashboard_daily_kpis": ("tillstar.operators", ("daily_channel_performance",)),
    "executive_kpis": ("tillstar.operators", ("daily_channel_performance",)),
    "tier_channel_summary": ("tillstar.operators", ("dim_customers",)),
    "product_performance": ("tillstar.operators", ("dim_products",)),
    "top_products": ("tillstar.operators", ("dim_products",)),
    "category_summary": ("tillstar.operators", ("dim_products",)),
    "tier_distribution": ("tillstar.operators", ("dim_customers",)),
    "tier_share": ("tillstar.operators", ("dim_customers",)),
    "country_revenue": ("tillstar.operators", ("daily_channel_performance",)),
    "filter_options": ("tillstar.operators", ("daily_channel_performance",)),
    "daily_revenue_trend": ("tillstar.operators", ("daily_channel_performance",)),
    "static_report": ("tillstar.operators", ("daily_channel_performance", "dim_products", "dim_customers")),
    "customer_cohort_retention": ("tillstar.operators", ("fact_sales",)),
    "product_recommendations": ("tillstar.operators", ("fact_sales",)),
    "sale_customer_tiers": ("tillstar.operators", ("fact_sales",)),
    "unique_customers_by_range": ("tillstar.operators", ("fact_sales",)),
    "resent_orders": ("tillstar.operators", ("silver_web_sales", "silver_pos_sales")),
    "unusual_revenue_days": ("tillstar.operators", ("daily_revenue_trend",)),
    "dashboard_refresh": ("tillstar.plans", ("daily_channel_performance",)),
    "store_daily_sales": ("tillstar.operators", ("silver_pos_sales",)),
    "order_status_revenue": ("tillstar.operators", ("fact_sales",)),
    "nonpositive_amount_sales": ("tillstar.operators", ("fact_sales",)),
    "catalog_orphan_sales": ("tillstar.operators", ("fact_sales",)),
    "harmonized_category_revenue": ("tillstar.operators", ("fact_sales",)),
    "price_band_outliers": ("tillstar.operators", ("fact_sales",)),
    "revenue_reconciliation": (
        "tillstar.operators", ("fact_sales", "dim_customers", "dim_products", "daily_channel_performance")
    ),
    "approx_daily_unique_customers_exact": ("tillstar.operators", ("fact_sales",)),
    "raw_feed_profile": ("tillstar.operators", ()),
    "duplicate_order_ids": ("tillstar.operators", ()),
    "country_value_violations": ("tillstar.operators", ()),
    "rejected_sales": ("tillstar.operators", ()),
    "quality_report": (
        "tillstar.operators",
        ("silver_web_sales", "silver_pos_sales", "conformed_sales", "fact_sales", "dim_customers",
         "dim_products", "daily_channel_performance"),
    ),
    "web_csv_roundtrip": ("tillstar.plans", ()),
    "pos_csv_roundtrip": ("tillstar.plans", ()),
    "customer_data_erasure": ("tillstar.plans", ("conformed_sales",)),
    "mart_date_backfill": ("tillstar.plans", ("daily_channel_performance",)),
    "gold_jdbc_export": (
        "tillstar.plans", ("fact_sales", "dim_customers", "dim_products", "daily_channel_performance")
    ),
}


# Relations that are another relation's statement over renamed inputs:
# name -> (base relation, {input table: replacement relation}).
VARIANTS: dict[str, tuple[str, dict[str, str]]] = {
    "daily_channel_performance_landed_by_cutoff": (
        "daily_channel_performance",
        {"web_order_feed": "web_landed_by_cutoff", "pos_receipt_feed": "pos_landed_by_cutoff"},
    ),
}
RELATIONS.update(
    {
        "web_landed_by_cutoff": ("tillstar.operators", ()),
        "pos_landed_by_cutoff": ("tillstar.operators", ()),
        "late_row_restatements": (
            "tillstar.operators",
            ("web_landed_by_cutoff", "pos_landed_by_cutoff", "daily_channel_performance_landed_by_cutoff",
             "daily_channel_performance"),
        ),
    }
)


def register(name: str, package: str, reads: tuple[str, ...]) -> None:
    """Declare another relation whose statement lives in ``package/<name>.sql``."""
    RELATIONS[name] = (package, reads)


def sql_text(name: str) -> str:
    """The body of one relation's ``.sql`` file."""
    package, _ = RELATIONS[name]
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def _reads(name: str) -> tuple[str, ...]:
    if name in VARIANTS:
        return ()
    return RELATIONS[name][1]


def _upstream(name: str, seen: list[str]) -> None:
    for dep in _reads(name):
        if dep not in seen:
            _upstream(dep, seen)
            seen.append(dep)


def _rename(text: str, names: dict[str, str]) -> str:
    for old, new in names.items():
        text = re.sub(rf"\b{re.escape(old)}\b", new, text)
    return text


def statement(name: str, as_of: _dt.datetime | None = None, params: dict[str, str] | None = None) -> str:
    """One self-contained statement computing relation ``name``."""
    as_of = as_of or config.DEFAULT_AS_OF
    values = {"as_of": f"'{as_of.strftime('%Y-%m-%d %H:%M:%S')}'"}
    values.update(params or {})
    deps: list[str] = []
    _upstream(name, deps)

    def body(rel: str) -> str:
        text = "\n".join(line for line in sql_text(rel).splitlines() if not line.startswith("--"))
        for key, value in values.items():
            text = text.replace(f":{key}", value)
        return text.strip().rstrip(";")

    def ctes_of(rel: str) -> list[str]:
        if rel not in VARIANTS:
            return [f"{rel} AS (\n{body(rel)}\n)"]
        base, inputs = VARIANTS[rel]
        chain: list[str] = []
        _upstream(base, chain)
        chain.append(base)
        suffix = "__" + rel
        names = {**inputs, **{r: r + suffix for r in chain}}
        out = [f"{r + suffix} AS (\n{_rename(body(r), names)}\n)" for r in chain]
        out.append(f"{rel} AS (SELECT * FROM {base + suffix})")
        return out

    if not deps:
        return body(name)
    ctes = ",\n".join(c for dep in deps for c in ctes_of(dep))
    own = body(name)
    if own.startswith("WITH"):  # a statement has one list of named relations
        own = f"SELECT * FROM (\n{own}\n)"
    return f"WITH {ctes}\n{own}"
