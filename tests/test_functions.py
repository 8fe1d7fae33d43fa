"""Column expressions: rounding, trimming, keys and display text."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar import functions as fx


def one(spark, col, schema="x string", value=(None,)):
    return spark.createDataFrame([value], schema).select(col.alias("v")).first()["v"]


def test_trim_keeps_tabs(spark):
    assert one(spark, fx.trim_spaces("x"), value=("  \tAnn  ",)) == "\tAnn"


def test_normalize_country(spark):
    assert one(spark, fx.normalize_country("x"), value=(" us ",)) == "US"
    assert one(spark, fx.normalize_country("x"), value=(None,)) is None


def test_line_amount_rounds_after_multiplying(spark):
    v = one(spark, fx.line_amount("q", "p"), "q int, p decimal(18,6)", (3, Decimal("1.115")))
    assert v == Decimal("3.35")
    v = one(spark, fx.line_amount("q", "p"), "q int, p decimal(18,6)", (1, Decimal("0.004")))
    assert v == Decimal("0.00")
    v = one(spark, fx.line_amount("q", "p"), "q int, p decimal(18,6)", (-1, Decimal("0.005")))
    assert v == Decimal("-0.01")


def test_mean_is_rounded_once(spark):
    rows = [(Decimal("1.01"),)] * 5000 + [(Decimal("1.00"),)] * 5001
    df = spark.createDataFrame(rows, "x decimal(10,2)")
    assert df.agg(fx.mean_money("x")).first()[0] == Decimal("1.00")


def test_wide_sum(spark):
    df = spark.createDataFrame([(Decimal("60000000.00"),)] * 2, "x decimal(10,2)")
    assert df.agg(fx.sum_money("x")).first()[0] == Decimal("120000000.00")


def test_surrogate_key_keeps_separators_for_null(spark):
    df = spark.createDataFrame([("WEB-9", None, "WEB")], "a string, b string, c string")
    assert df.select(fx.surrogate_key("a", "b", "c")).first()[0] == "df4d7b34b2c411ff50ea7c58274b5db6"


def test_map_tender(spark):
    df = spark.createDataFrame([("Card",), ("Cash",), (None,)], "t string")
    assert [r[0] for r in df.select(fx.map_tender("t")).collect()] == ["Credit Card", "Cash", None]


def test_display_text(spark):
    df = spark.createDataFrame([(Decimal("1234.56"), 12345)], "m decimal(18,2), n bigint")
    r = df.select(fx.money_text("m"), fx.count_text("n")).first()
    assert tuple(r) == ("$1,234.56", "12,345")


def test_safe_ratio(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 0), (Decimal("10.00"), 3)], "a decimal(18,2), b bigint")
    assert [r[0] for r in df.select(fx.safe_ratio("a", "b").cast("decimal(18,2)")).collect()] == [
        Decimal("0.00"),
        Decimal("3.33"),
    ]


def test_as_of_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        v = spark.range(1).select(fx.as_of_timestamp("2026-01-01 00:00:00").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v == "2026-01-01 00:00:00"


def test_no_python_in_expressions(spark):
    df = spark.createDataFrame([("x", 1, Decimal("1.00"))], "s string, q int, p decimal(18,6)")
    plan = df.select(fx.line_amount("q", "p"), fx.normalize_country("s"), F.col("s"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain()
    assert "Python" not in out.getvalue()
