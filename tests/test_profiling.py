"""Raw-feed profiles and the quarantine of rejected rows."""

from __future__ import annotations

import os
from collections import Counter

from tests import golden
from tillstar.operators import cleansing, profiling
from tillstar.sources import feeds


def _with_ids(spark, df, folder):
    df.write.parquet(folder)
    return feeds.with_row_identity(spark.read.schema(df.schema).parquet(folder))


def test_rejected_rows_balance_raw_rows(spark, scratch):
    # Made-up exact copy of the newest WEB-1 row: one copy is kept, the other superseded.
    rows = golden.WEB_ROWS + [golden.WEB_ROWS[1]]
    web = _with_ids(spark, golden.web_feed(spark, rows), os.path.join(scratch, "web"))
    pos = _with_ids(spark, golden.pos_feed(spark), os.path.join(scratch, "pos"))
    rejected = profiling.rejected_sales(web, pos, golden.AS_OF)
    reasons = Counter((r["order_id"], r["reason"]) for r in rejected.collect())
    assert reasons == Counter({
        ("WEB-1", "superseded"): 2, ("WEB-3", "superseded"): 1, ("WEB-3", "bad_date"): 1,
        ("WEB-5", "bad_quantity"): 1, ("WEB-6", "bad_price"): 1, ("WEB-7", "bad_country"): 1,
        ("WEB-8", "bad_country"): 1, ("WEB-10", "superseded"): 1, ("WEB-10", "bad_date"): 1,
        ("POS-1", "superseded"): 1, ("POS-3", "bad_date"): 1, ("POS-4", "bad_price"): 1,
        ("POS-5", "bad_quantity"): 1, ("POS-6", "bad_country"): 1,
    })
    silver_web = cleansing.silver_web(cleansing.bronze_web(golden.web_feed(spark, rows), golden.AS_OF), golden.AS_OF)
    assert silver_web.count() + sum(n for (i, _), n in reasons.items() if i.startswith("WEB")) == len(rows)


def test_duplicate_ids_count_versions(spark):
    rows = golden.WEB_ROWS + [golden.WEB_ROWS[1]]
    dup = {r["order_id"]: (r["row_count"], r["distinct_rows"])
           for r in profiling.duplicate_order_ids(golden.web_feed(spark, rows), golden.pos_feed(spark)).collect()}
    assert dup == {"WEB-1": (3, 2), "WEB-3": (2, 2), "WEB-10": (2, 2), "POS-1": (2, 2)}


def test_profile_measures(spark):
    prof = {(r["sales_channel"], r["measure"]): r["value"]
            for r in profiling.raw_feed_profile(golden.web_feed(spark), golden.pos_feed(spark), golden.AS_OF).collect()}
    assert prof[("WEB", "raw_rows")] == 13 and prof[("WEB", "distinct_ids")] == 10
    assert prof[("WEB", "future_rows")] == 1 and prof[("WEB", "null_times")] == 1
    assert prof[("WEB", "blocked_country")] == 1 and prof[("WEB", "repeated_rows")] == 0
    assert prof[("POS", "future_rows")] == 1 and prof[("POS", "null_customers")] == 5
