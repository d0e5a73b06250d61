"""Scalar column expressions on hand-picked values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfstream.functions import (
    calendar_columns,
    coverage_percentage,
    image_url,
    list_price,
    list_price_bound,
    local_date,
    pay_ratio,
    rating_slot,
    scale_price,
    surrogate_key,
    week_start,
)


def one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("v")).first()["v"]


def test_scale_price(spark):
    assert one(spark, scale_price("p"), "p bigint", 19900000000) == 199000.0
    assert one(spark, scale_price("p"), "p bigint", None) is None


def test_list_price_uses_current_price_when_zero_or_null(spark):
    schema = "b bigint, p bigint"
    assert one(spark, list_price("b", "p"), schema, 0, 500000) == 5.0
    assert one(spark, list_price("b", "p"), schema, None, 500000) == 5.0
    assert one(spark, list_price("b", "p"), schema, 900000, 500000) == 9.0


def test_list_price_bound(spark):
    schema = "b bigint, p bigint"
    assert one(spark, list_price_bound("b", "p"), schema, -1, 700000) == 7.0
    assert one(spark, list_price_bound("b", "p"), schema, 0, 700000) == 0.0
    assert one(spark, list_price_bound("b", "p"), schema, None, 700000) is None


def test_pay_ratio(spark):
    schema = "d bigint"
    assert one(spark, pay_ratio("d"), schema, 0) == Decimal("1.00")
    assert one(spark, pay_ratio("d"), schema, 33) == Decimal("0.67")
    assert one(spark, pay_ratio("d"), schema, 100) == Decimal("0.00")
    assert one(spark, pay_ratio("d"), schema, None) is None


def test_local_date_is_shop_local(spark):
    assert one(spark, local_date("c", 0), "c bigint", 1626165776) == dt.date(2021, 7, 13)
    assert one(spark, local_date("c", 0), "c bigint", 1626195600) == dt.date(2021, 7, 13)
    assert one(spark, local_date("c", 7), "c bigint", 1626195600) == dt.date(2021, 7, 14)


def test_rating_slots_and_short_arrays(spark):
    schema = "r array<bigint>"
    assert one(spark, rating_slot("r", 0), schema, [15, 1, 2, 3, 4, 5]) == 15
    assert one(spark, rating_slot("r", 5), schema, [15, 1, 2, 3, 4, 5]) == 5
    assert one(spark, rating_slot("r", 5), schema, [3, 1, 2]) is None
    assert one(spark, rating_slot("r", 1), schema, None) is None


def test_image_url(spark):
    assert one(spark, image_url("i"), "i string", "abc").endswith("/file/abc")
    assert one(spark, image_url("i"), "i string", None) is None


def test_calendar_pairs_iso_week_with_calendar_year(spark):
    cal = calendar_columns(F.col("d"))
    row = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date").select(*[v.alias(k) for k, v in cal.items()]).first()
    assert row.asDict() == {"date": "2024-12-30", "day": 30, "week": 1, "month": 12, "quarter": 4, "year": 2024}
    assert one(spark, week_start("d"), "d date", dt.date(2025, 1, 1)) == dt.date(2024, 12, 30)


def test_coverage_percentage_text(spark):
    schema = "n bigint, t bigint"
    assert one(spark, coverage_percentage("n", "t"), schema, 100, 100) == "100.0%"
    assert one(spark, coverage_percentage("n", "t"), schema, 5, -1) == "-500.0%"
    assert one(spark, coverage_percentage("n", "t"), schema, 100, 101) == f"{100 * 100 / 101}%"
    assert one(spark, coverage_percentage("n", "t"), schema, 1, 200000) == "0.0005%"
    assert one(spark, coverage_percentage("n", "t"), schema, 0, 0) is None


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, None)], "a bigint, b bigint")
    keys = [r["k"] for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert keys[0] == keys[2]
    assert keys[0] != keys[1]
