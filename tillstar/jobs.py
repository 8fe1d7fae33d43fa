"""Runnable warehouse jobs over a folder of raw tables.

Each job takes a session and the folder holding ``web_order_feed``,
``pos_receipt_feed`` and ``product_catalog`` (one Parquet table each), runs
one warehouse query end to end, and returns its result as a DataFrame. Jobs
whose query publishes a table write it to a table store (by default a fresh
store under the cluster's shared work folder) and return the stored rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import (
    catalog, cleansing, customers_over_time, forecast, history, marts, profiling, quality, recommendations, reconcile, reports, resends, segments,
)
from tillstar.plans import check_history, dashboard, erasure, exports, incremental, warehouse
from tillstar.session import new_run_folder
from tillstar.sources import feeds
from tillstar.sources.tables import TableStore, publish_view, scan_table

AsOf = _dt.datetime | None

# Landing-time cut-off of the late-data report when none is given: rows that
# land in the last month of the year are treated as late.
DEFAULT_RESTATEMENT_CUTOFF = _dt.datetime(2025, 12, 1, 0, 0, 0)

# First day of the demand forecast when none is given: four whole weeks before the year ends.
DEFAULT_FORECAST_START = _dt.date(2025, 12, 4)


def _store(spark: SparkSession, store_root: str | None) -> TableStore:
    return TableStore(spark, store_root or new_run_folder(spark, "warehouse"))


def _conformed(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    web, pos = feeds.read_feeds(spark, folder)
    return cleansing.conformed_from_raw(web, pos, as_of)


def bronze_web(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The raw web feed stamped with the load time, published as view ``br_ecommerce_raw``."""
    web = feeds.read_web_feed(spark, feeds.table_path(folder, feeds.WEB_FEED_TABLE))
    return publish_view(cleansing.bronze_web(web, as_of), "br_ecommerce_raw")


def bronze_pos(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The raw receipt feed stamped with the load time, published as view ``br_pos_raw``."""
    pos = feeds.read_pos_feed(spark, feeds.table_path(folder, feeds.POS_FEED_TABLE))
    return publish_view(cleansing.bronze_pos(pos, as_of), "br_pos_raw")


def silver_web_sales(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Clean web sales, written to table ``slv_ecommerce_sales``."""
    df = cleansing.silver_web(bronze_web(spark, folder, as_of), as_of)
    return _store(spark, store_root).publish_table(df, "slv_ecommerce_sales")


def silver_pos_sales(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Clean store sales, written to table ``slv_pos_sales``."""
    df = cleansing.silver_pos(bronze_pos(spark, folder, as_of), as_of)
    return _store(spark, store_root).publish_table(df, "slv_pos_sales")


def conformed_sales(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Both clean channels stacked, written to table ``slv_conformed_sales``."""
    return _store(spark, store_root).publish_table(_conformed(spark, folder, as_of), "slv_conformed_sales")


def fact_sales(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """The sales fact, written to table ``fct_sales``."""
    df = marts.fact_sales(_conformed(spark, folder, as_of))
    return _store(spark, store_root).publish_table(df, "fct_sales")


def dim_customers(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """The customer dimension, written to table ``dim_customers``."""
    df = marts.dim_customers(_conformed(spark, folder, as_of))
    return _store(spark, store_root).publish_table(df, "dim_customers")


def dim_products(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """The product dimension, written to table ``dim_products``."""
    df = marts.dim_products(_conformed(spark, folder, as_of))
    return _store(spark, store_root).publish_table(df, "dim_products")


def daily_channel_performance(
    spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None
) -> DataFrame:
    """The daily mart, written to table ``gold_daily_channel_performance``."""
    df = marts.daily_channel_performance(marts.fact_sales(_conformed(spark, folder, as_of)))
    return _store(spark, store_root).publish_table(df, "gold_daily_channel_performance")


# -- gold relations from raw ----------------------------------------------------
def _gold(spark: SparkSession, folder: str, as_of: AsOf) -> dict[str, DataFrame]:
    conformed = _conformed(spark, folder, as_of)
    fact = marts.fact_sales(conformed)
    return {
        "conformed": conformed,
        "fact": fact,
        "customers": marts.dim_customers(conformed),
        "products": marts.dim_products(conformed),
        "mart": marts.daily_channel_performance(fact),
    }


def _fact(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    return marts.fact_sales(_conformed(spark, folder, as_of))


def _mart(spark: SparkSession, folder: str, as_of: AsOf, store_root: str | None = None) -> DataFrame:
    if store_root:
        return scan_table(spark, store_root, "gold_daily_channel_performance")
    return marts.daily_channel_performance(_fact(spark, folder, as_of))


def _customers(spark: SparkSession, folder: str, as_of: AsOf, store_root: str | None = None) -> DataFrame:
    if store_root:
        return scan_table(spark, store_root, "dim_customers")
    return marts.dim_customers(_conformed(spark, folder, as_of))


def _products(spark: SparkSession, folder: str, as_of: AsOf, store_root: str | None = None) -> DataFrame:
    if store_root:
        return scan_table(spark, store_root, "dim_products")
    return marts.dim_products(_conformed(spark, folder, as_of))


# -- full build and checks -----------------------------------------------------
def build_warehouse(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Full refresh of every warehouse table, then the 39 checks; returns the check report."""
    web, pos = feeds.read_feeds(spark, folder)
    return warehouse.build_warehouse(spark, web, pos, _store(spark, store_root), as_of)


def customer_data_erasure(
    spark: SparkSession, folder: str, as_of: AsOf = None, keep_days: int = 180, store_root: str | None = None
) -> DataFrame:
    """Clean sales after the data of customers inactive for ``keep_days`` days left the whole stored warehouse.

    A store without raw rows or tables is first filled from the feeds.
    """
    store = _store(spark, store_root)
    if not store.exists(erasure.RAW_WEB):
        web, pos = feeds.read_feeds(spark, folder)
        store.publish({erasure.RAW_WEB: web, erasure.RAW_POS: pos})
    if not store.exists(warehouse.CONFORMED):
        warehouse.build_warehouse(spark, store.read(erasure.RAW_WEB), store.read(erasure.RAW_POS), store, as_of)
    left = erasure.erase_inactive_customers(store, as_of, keep_days)
    if left:
        raise RuntimeError(f"erased, but table versions of earlier runs may still hold the data; delete them: {left}")
    return store.read(warehouse.CONFORMED)


def quality_report(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """The 39 checks evaluated over freshly built silver and gold tables.

    The build evaluates them over the new tables before committing and stores
    the report with them; this returns that stored report.
    """
    store = _store(spark, store_root)
    build_warehouse(spark, folder, as_of, store.root)
    return store.read(warehouse.QUALITY)


def nonpositive_amount_sales(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Fact rows whose amount is zero or negative (the custom amount check)."""
    return quality.check_positive_amount(_fact(spark, folder, as_of))


# -- catalogue, profiling and reconciliation -------------------------------------
def catalog_orphan_sales(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Fact rows whose product id is missing from the product master."""
    return catalog.catalog_orphan_sales(_fact(spark, folder, as_of), feeds.read_catalog_in(spark, folder))


def harmonized_category_revenue(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Revenue per catalogue web category, both channels under one label."""
    return catalog.harmonized_category_revenue(_fact(spark, folder, as_of), feeds.read_catalog_in(spark, folder))


def price_band_outliers(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Sales priced outside the catalogue band of their product."""
    return catalog.price_band_outliers(_fact(spark, folder, as_of), feeds.read_catalog_in(spark, folder))


def raw_feed_profile(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Volumes, ids, repeats and fault counts of the raw feeds."""
    web, pos = feeds.read_feeds(spark, folder)
    return profiling.raw_feed_profile(web, pos, as_of)


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ids on more than one feed row, with row and version counts."""
    web, pos = feeds.read_feeds(spark, folder)
    return profiling.duplicate_order_ids(web, pos)


def country_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country values outside the accepted codes, per channel."""
    web, pos = feeds.read_feeds(spark, folder)
    return profiling.country_value_violations(web, pos)


def rejected_sales(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Raw rows that never reach silver, with the reason; written to table ``rejected_sales``."""
    web, pos = feeds.read_feeds(spark, folder)
    df = profiling.rejected_sales(feeds.with_row_identity(web), feeds.with_row_identity(pos), as_of)
    return _store(spark, store_root).publish_table(df, "rejected_sales")


def revenue_reconciliation(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Revenue and units of the fact, both dimensions and the mart, from a fresh build."""
    store = _store(spark, store_root)
    build_warehouse(spark, folder, as_of, store.root)
    gold = store.read_many([warehouse.FACT, warehouse.DIM_CUSTOMERS, warehouse.DIM_PRODUCTS, warehouse.DAILY_MART])
    return reconcile.revenue_reconciliation(*gold.values())


def late_row_restatements(
    spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_RESTATEMENT_CUTOFF, as_of: AsOf = None
) -> DataFrame:
    """Mart groups that change once rows landed after ``cutoff`` are counted."""
    web, pos = feeds.read_feeds(spark, folder)
    return reconcile.late_row_restatements(web, pos, cutoff, as_of)


# -- other marts -------------------------------------------------------------
def store_daily_sales(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Daily sales per store from clean receipts."""
    pos = feeds.read_pos_feed(spark, feeds.table_path(folder, feeds.POS_FEED_TABLE))
    return marts.store_daily_sales(cleansing.silver_pos(cleansing.bronze_pos(pos, as_of), as_of))


def order_status_revenue(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Sales per channel and order status, cancelled and returned included."""
    return marts.order_status_revenue(_fact(spark, folder, as_of))


def monthly_channel_performance(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Monthly rollup of the daily mart, unique customers merged from daily sketches."""
    return marts.monthly_channel_performance(_fact(spark, folder, as_of))


def approx_daily_unique_customers(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Sketch-estimated distinct customers per mart group."""
    return marts.approx_daily_unique_customers(_fact(spark, folder, as_of))


def customer_rfm_segments(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Recency, frequency and monetary scores and segment per customer."""
    return segments.customer_rfm_segments(_customers(spark, folder, as_of), as_of)


def customer_cohort_retention(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """How many customers first seen in a month buy again in later months, and what they spend."""
    return segments.customer_cohort_retention(_fact(spark, folder, as_of))


def product_recommendations(spark: SparkSession, folder: str, k: int = 10, as_of: AsOf = None) -> DataFrame:
    """For each product the ``k`` products whose buyers overlap most with its own."""
    return recommendations.product_recommendations(_fact(spark, folder, as_of), k)


def sale_customer_tiers(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Every sale with the tier its customer had at that time.

    Clean sales are stored first, as the tiers read them three times.
    """
    return customers_over_time.sale_customer_tiers(marts.fact_sales(conformed_sales(spark, folder, as_of)))


def unique_customers_by_range(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Exact unique customers of every range of months and filter choice.

    They come from table ``daily_customer_returns``, which answers any range of days without the sales.
    """
    returns = customers_over_time.daily_customer_returns(_fact(spark, folder, as_of))
    return customers_over_time.unique_customers_by_range(_store(spark, store_root).publish_table(returns, "daily_customer_returns"))


def resent_orders(spark: SparkSession, folder: str, gap: _dt.timedelta = _dt.timedelta(hours=1), as_of: AsOf = None) -> DataFrame:
    """Sales sent again under a new order id within ``gap``, with the order they repeat."""
    web, pos = feeds.read_feeds(spark, folder)
    return resends.resent_orders(cleansing.silver_web(web, as_of), cleansing.silver_pos(pos, as_of), gap)


def product_demand_forecast(spark: SparkSession, folder: str, start: _dt.date = DEFAULT_FORECAST_START, as_of: AsOf = None) -> DataFrame:
    """Units of each product expected in the four weeks from ``start``, from rows landed before it."""
    landed = [feed.where(F.col("landed_at") < F.lit(start).cast("timestamp_ntz")) for feed in feeds.read_feeds(spark, folder)]
    known = marts.fact_sales(cleansing.conformed_from_raw(*landed, as_of))
    return forecast.product_demand_forecast(known, _fact(spark, folder, as_of), start)


def conformed_sales_history(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """What conformed sales held at any past moment, written to table ``conformed_sales_history``."""
    web, pos = feeds.read_feeds(spark, folder)
    return _store(spark, store_root).publish_table(history.conformed_sales_history(web, pos, as_of), "conformed_sales_history")


def quality_check_history(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """The 39 checks as they stood at the end of each month of landing, written to table ``quality_check_history``."""
    store = _store(spark, store_root)
    spans = conformed_sales_history(spark, folder, as_of, store.root)
    return check_history.quality_check_history(store, *feeds.read_feeds(spark, folder), spans)


# -- dashboard and static report ---------------------------------------------
# With ``store_root`` these read the tables of a built warehouse there and leave the raw feeds alone.
def daily_mart_sorted(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """The daily mart, newest date first."""
    return reports.daily_mart_sorted(_mart(spark, folder, as_of, store_root))


def dashboard_daily_kpis(
    spark: SparkSession,
    folder: str,
    channel: str | None = None,
    country: str | None = None,
    as_of: AsOf = None,
    store_root: str | None = None,
) -> DataFrame:
    """Trend rows of a dashboard slice, oldest date first."""
    return reports.dashboard_daily_kpis(_mart(spark, folder, as_of, store_root), channel, country)


def executive_kpis(
    spark: SparkSession,
    folder: str,
    channel: str | None = None,
    country: str | None = None,
    as_of: AsOf = None,
    store_root: str | None = None,
) -> DataFrame:
    """Headline KPIs of a dashboard slice."""
    return reports.executive_kpis(_mart(spark, folder, as_of, store_root), channel, country)


def tier_channel_summary(
    spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None
) -> DataFrame:
    """Customers and lifetime spend per tier and preferred channel."""
    return reports.tier_channel_summary(_customers(spark, folder, as_of, store_root))


def product_performance(
    spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None
) -> DataFrame:
    """Products by revenue, highest first."""
    return reports.product_performance(_products(spark, folder, as_of, store_root))


def top_products(
    spark: SparkSession, folder: str, k: int = 10, as_of: AsOf = None, store_root: str | None = None
) -> DataFrame:
    """The ``k`` best-selling products by revenue."""
    return reports.top_products(_products(spark, folder, as_of, store_root), k)


def category_summary(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Revenue and units per product-dimension category."""
    return reports.category_summary(_products(spark, folder, as_of, store_root))


def tier_distribution(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Customers per tier."""
    return reports.tier_distribution(_customers(spark, folder, as_of, store_root))


def tier_share(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Each tier's percentage of all customers."""
    return reports.tier_share(_customers(spark, folder, as_of, store_root))


def country_revenue(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Revenue per country, highest first."""
    return reports.country_revenue(_mart(spark, folder, as_of, store_root))


def filter_options(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Channel and country values offered by the dashboard filters."""
    return reports.filter_options(_mart(spark, folder, as_of, store_root))


def daily_revenue_trend(
    spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None
) -> DataFrame:
    """Revenue per date and channel, oldest first."""
    return reports.daily_revenue_trend(_mart(spark, folder, as_of, store_root))


def unusual_revenue_days(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """Daily revenue per channel against what is usual for the weekday."""
    return reports.unusual_revenue_days(reports.daily_revenue_trend(_mart(spark, folder, as_of, store_root)))


def dashboard_refresh(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """KPIs of every dashboard filter choice, written with the other panels from the stored warehouse.

    With ``store_root`` the warehouse built there is taken as it stands; else one is built first.
    """
    store = _store(spark, store_root)
    if not store_root:
        build_warehouse(spark, folder, as_of, store.root)
    return dashboard.refresh_dashboard(store)


def static_report(spark: SparkSession, folder: str, as_of: AsOf = None, store_root: str | None = None) -> DataFrame:
    """The four panels of the static report as one long table."""
    if store_root:
        tables = (relation(spark, folder, as_of, store_root) for relation in (_mart, _products, _customers))
        return reports.static_report(*tables)
    gold = _gold(spark, folder, as_of)
    return reports.static_report(gold["mart"], gold["products"], gold["customers"])


# -- incremental, exports ------------------------------------------------------
def incremental_sales_upsert(
    spark: SparkSession,
    folder: str,
    boundaries: list[_dt.datetime] | None = None,
    as_of: AsOf = None,
    store_root: str | None = None,
    months_per_batch: int = 3,
) -> DataFrame:
    """Merge the feeds into stored clean sales batch by batch (quarterly by default).

    Batches already committed in the store are skipped, so rerunning after a
    stop resumes where the last committed batch ended.
    """
    web, pos = feeds.read_feeds(spark, folder)
    if boundaries is None:
        boundaries = landing_boundaries(web, pos, months_per_batch)
    store = incremental.SalesMergeStore(spark, store_root or new_run_folder(spark, "upsert"), as_of)
    return incremental.incremental_sales_upsert(store, web, pos, boundaries)


def landing_boundaries(web: DataFrame, pos: DataFrame, months: int = 1) -> list[_dt.datetime]:
    """Month starts, every ``months`` months, after the first landing, and last the latest landing itself.

    Ending there leaves rows that land later to the next run.
    Only the earliest and latest landing times reach the driver.
    """
    span = (
        web.select("landed_at")
        .unionByName(pos.select("landed_at"))
        .agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
        .first()
    )
    if span["lo"] is None:
        return [_dt.datetime(1970, 1, 1)]
    cuts = []
    year, month = span["lo"].year, span["lo"].month
    while True:
        month += months
        while month > 12:
            year, month = year + 1, month - 12
        cut = _dt.datetime(year, month, 1)
        cuts.append(min(cut, span["hi"]))
        if cut >= span["hi"]:
            return cuts


def web_csv_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the web feed as headered CSV and read it back with the declared schema."""
    web = feeds.read_web_feed(spark, feeds.table_path(folder, feeds.WEB_FEED_TABLE))
    return exports.web_csv_roundtrip(spark, web, target or new_run_folder(spark, "csv"))


def pos_csv_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the receipt feed as headered CSV and read it back with the declared schema."""
    pos = feeds.read_pos_feed(spark, feeds.table_path(folder, feeds.POS_FEED_TABLE))
    return exports.pos_csv_roundtrip(spark, pos, target or new_run_folder(spark, "csv"))


def gold_jdbc_export(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    options: dict[str, str] | None = None,
    as_of: AsOf = None,
    store_root: str | None = None,
) -> DataFrame:
    """Publish the fact, both dimensions and the mart to a database and verify them.

    Without a ``url`` the tables go to a private in-memory Derby database
    embedded in this process (no server), which is enough to verify the round
    trip; pass a real database URL and driver options to publish.
    """
    store = _store(spark, store_root)
    build_warehouse(spark, folder, as_of, store.root)
    if url is None:
        url = f"jdbc:derby:memory:tillstar_{uuid.uuid4().hex};create=true"
        options = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(options or {})}
    tables = store.read_many([warehouse.FACT, warehouse.DIM_CUSTOMERS, warehouse.DIM_PRODUCTS, warehouse.DAILY_MART])
    return exports.gold_jdbc_export(spark, tables, url, options)
