"""Small tables built in the tests (made-up listings, shops and totals)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfstream.schemas import CRAWL_TOTAL, LISTING_SNAPSHOT

SHOP = 7001
SHOP_NAME = "testshop.7001"


def listing(day: dt.date, itemid: int, sold: int | None, price: int | None, **over) -> tuple:
    """One staged row; ``price`` is in whole currency units."""
    base = {
        "snapshot_date": day,
        "itemid": itemid,
        "shopid": SHOP,
        "shop_name": SHOP_NAME,
        "name": f"item {itemid}",
        "stock": 50,
        "historical_sold": sold,
        "price": None if price is None else price * 100000,
        "price_min": None if price is None else price * 100000,
        "price_max": None if price is None else price * 100000,
        "price_before_discount": 0,
        "price_min_before_discount": -1,
        "price_max_before_discount": -1,
        "raw_discount": 0,
        "ctime": 1600000000,
        "item_rating": {"rating_star": 4.5, "rating_count": [2, 0, 0, 0, 1, 1]},
        "liked_count": 3,
        "cmt_count": 1,
        "shop_rating": 4.8,
        "image": f"img{itemid}",
        "staged_at": dt.datetime(day.year, day.month, day.day, 2, 0, 0),
    }
    base.update(over)
    return tuple(base[f.name] for f in LISTING_SNAPSHOT.fields)


def snapshots(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LISTING_SNAPSHOT)


def registry(spark: SparkSession, shops=((SHOP, SHOP_NAME),)) -> DataFrame:
    return spark.createDataFrame([(s, n, dt.date(2020, 1, 1)) for s, n in shops], "shop_id bigint, name string, registered_on date")


def totals_matching(spark: SparkSession, rows: list[tuple], shop=SHOP, name=SHOP_NAME) -> DataFrame:
    days = {}
    for r in rows:
        days[r[0]] = days.get(r[0], 0) + 1
    return spark.createDataFrame([(d, shop, name, n) for d, n in sorted(days.items())], CRAWL_TOTAL)
