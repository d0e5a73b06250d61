"""Declared schemas of the raw listing rows, the listing history and the mart tables."""

from __future__ import annotations

from pyspark.sql import types as T

ITEM_RATING = T.StructType(
    [
        T.StructField("rating_star", T.DoubleType()),
        T.StructField("rating_count", T.ArrayType(T.LongType())),
    ]
)

# Fields of one raw listing as the marketplace API returns it (unknown fields are ignored).
RAW_ITEM_FIELDS = [
    T.StructField("itemid", T.LongType()),
    T.StructField("shopid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("stock", T.LongType()),
    T.StructField("historical_sold", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("price_min", T.LongType()),
    T.StructField("price_max", T.LongType()),
    T.StructField("price_before_discount", T.LongType()),
    T.StructField("price_min_before_discount", T.LongType()),
    T.StructField("price_max_before_discount", T.LongType()),
    T.StructField("raw_discount", T.LongType()),
    T.StructField("ctime", T.LongType()),
    T.StructField("item_rating", ITEM_RATING),
    T.StructField("liked_count", T.LongType()),
    T.StructField("cmt_count", T.LongType()),
    T.StructField("shop_rating", T.DoubleType()),
    T.StructField("image", T.StringType()),
]
RAW_ITEM = T.StructType(RAW_ITEM_FIELDS)

# A staged file row: the raw item plus the shop name the collector stamps on it.
STAGED_ITEM = T.StructType(RAW_ITEM_FIELDS[:2] + [T.StructField("shop_name", T.StringType())] + RAW_ITEM_FIELDS[2:])

# A staged listing row as the snapshot table holds it.
LISTING_SNAPSHOT = T.StructType(
    [T.StructField("snapshot_date", T.DateType())]
    + list(STAGED_ITEM.fields)
    + [T.StructField("staged_at", T.TimestampType())]
)
CRAWL_TOTAL = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("total_items", T.LongType()),
    ]
)

# Raw snapshot row columns, in table order (without staged_at).
RAW_COLUMNS = ["snapshot_date", "itemid", "shopid", "shop_name"] + [f.name for f in RAW_ITEM_FIELDS[2:]]
SNAPSHOT_COLUMNS = RAW_COLUMNS + ["staged_at"]

# A captured API response body for a listing page.
PAGE_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("total", T.LongType()),
                    T.StructField("items", T.ArrayType(RAW_ITEM)),
                ]
            ),
        ),
    ]
)

# The 25 tracked listing attributes, in history order.
TRACKED = [
    "itemid",
    "shopid",
    "shop_name",
    "name",
    "stock",
    "historical_sold",
    "current_price",
    "current_price_min",
    "current_price_max",
    "price_before_discount",
    "price_min_before_discount",
    "price_max_before_discount",
    "discount",
    "create_time",
    "rating_star",
    "total_vote",
    "five_stars",
    "four_stars",
    "three_stars",
    "two_stars",
    "one_star",
    "liked_count",
    "cmt_count",
    "shop_rating",
    "images_url",
]
VALIDITY = ["current_flag", "start_date", "expiration_date"]
HISTORY_COLUMNS = TRACKED + VALIDITY

CURRENT = "Current"
EXPIRED = "Expired"
OPEN_END = "2999-12-31"

# Dimension tuples (the columns each dimension is distinct on), in their published order.
PRODUCT_TUPLE = ["itemid", "name", "stock", "historical_sold", "price_before_discount", "images_url", "create_time"]
RATING_TUPLE = [
    "rating_star",
    "total_vote",
    "five_stars",
    "four_stars",
    "three_stars",
    "two_stars",
    "one_star",
    "liked_count",
    "cmt_count",
]
DISCOUNT_TUPLE = ["discount_rate"]
SHOP_TUPLE = ["shopid", "shop_name", "shop_rating"]
TIME_TUPLE = ["date", "day", "week", "month", "quarter", "year"]

FACT_COLUMNS = [
    "sale_date",
    "itemid",
    "shopid",
    "rule",
    "quantity",
    "price_unit",
    "revenue",
    "product_detail_id",
    "rating_id",
    "discount_id",
    "shop_info_id",
    "time_id",
]

REPORT_COLUMNS = [
    "snapshot_date",
    "shop_id",
    "status",
    "shop_name",
    "total_items",
    "crawled_items",
    "distinct_items",
    "percentage",
]
