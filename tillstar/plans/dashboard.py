"""Refreshes everything the dashboard shows from one version of the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.operators import reports
from tillstar.plans import warehouse
from tillstar.sources.tables import TableStore

KPIS = "dashboard_kpis"
CATEGORIES = "dashboard_categories"
TIERS = "dashboard_tiers"
COUNTRIES = "dashboard_countries"
TOP_PRODUCTS = "dashboard_top_products"


def refresh_dashboard(store: TableStore) -> DataFrame:
    """Write the KPIs of every filter choice and the four panels without filters; returns the KPIs.

    The mart and both dimensions are read at one version, and all results become visible together.
    """
    mart, customers, products = store.read_many([warehouse.DAILY_MART, warehouse.DIM_CUSTOMERS, warehouse.DIM_PRODUCTS]).values()
    store.publish({
        KPIS: reports.filter_kpis(mart),
        CATEGORIES: reports.category_summary(products),
        TIERS: reports.tier_distribution(customers),
        COUNTRIES: reports.country_revenue(mart),
        TOP_PRODUCTS: reports.top_products(products),
    })
    return store.read(KPIS)
