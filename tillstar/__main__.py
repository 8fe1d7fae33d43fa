"""Command line: run one warehouse job over a folder of raw tables.

    python -m tillstar build_warehouse /data/retail --store /warehouse/retail
    python -m tillstar executive_kpis /data/retail --store /warehouse/retail --channel WEB --country US
    python -m tillstar daily_mart_sorted /data/retail --output /exports/mart

Under ``spark-submit`` the session comes from the submitted configuration;
run alone it starts a local session. ``--output`` writes the result as
Parquet (failing if the folder exists); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect

from pyspark.sql import SparkSession

from tillstar import jobs
from tillstar.session import build_session


def available_jobs() -> dict:
    """Every public job in :mod:`tillstar.jobs` taking (spark, folder, ...)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tillstar", description="Run a retail warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding web_order_feed, pos_receipt_feed and product_catalog")
    parser.add_argument("--store", help="table-store root that jobs publish to and reports read from")
    parser.add_argument("--channel", help="sales channel of a dashboard slice (default: all)")
    parser.add_argument("--country", help="country of a dashboard slice (default: all)")
    parser.add_argument("--as-of", help="run clock, 'YYYY-MM-DD HH:MM:SS' (default 2026-01-01 00:00:00)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    given = {"store_root": args.store, "channel": args.channel, "country": args.country}
    kwargs = {name: value for name, value in given.items() if value and name in params}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = _dt.datetime.fromisoformat(args.as_of)
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
