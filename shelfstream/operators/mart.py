"""Star-schema dimensions over the listing history, and the denormalised sales view.

Each dimension is the distinct set of one attribute tuple over history versions, keyed by a
string derived only from the tuple (:func:`shelfstream.functions.surrogate_key`), so facts
compute their keys in place and never look them up.  The product and rating dimensions grow
with the history and are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions import calendar_columns, sale_date, surrogate_key
from shelfstream.schemas import DISCOUNT_TUPLE, PRODUCT_TUPLE, RATING_TUPLE, SHOP_TUPLE, TIME_TUPLE

DIMENSIONS = {
    "product_dim": ("product_detail_id", PRODUCT_TUPLE),
    "rating_dim": ("rating_id", RATING_TUPLE),
    "discount_dim": ("discount_id", DISCOUNT_TUPLE),
    "shop_dim": ("shop_info_id", SHOP_TUPLE),
}
TIME_DIM = ("time_id", TIME_TUPLE)
MART_TABLES = ["product_dim", "rating_dim", "discount_dim", "shop_dim", "time_dim", "daily_sale_fact"]


def dimension_tuples(versions: DataFrame, name: str) -> DataFrame:
    """The (non-distinct) attribute tuples of one dimension, one per version."""
    _, cols = DIMENSIONS[name]
    if name == "discount_dim":
        return versions.select(F.col("discount").alias("discount_rate"))
    return versions.select(*cols)


def with_key(tuples: DataFrame, name: str) -> DataFrame:
    key, cols = DIMENSIONS[name] if name in DIMENSIONS else TIME_DIM
    return tuples.select(surrogate_key(*cols).alias(key), *cols)


def dimension(versions: DataFrame, name: str) -> DataFrame:
    """One row per distinct tuple (nulls equal) with its key."""
    return with_key(dimension_tuples(versions, name).distinct(), name)


def product_dim(versions: DataFrame) -> DataFrame:
    return dimension(versions, "product_dim")


def rating_dim(versions: DataFrame) -> DataFrame:
    return dimension(versions, "rating_dim")


def discount_dim(versions: DataFrame) -> DataFrame:
    return dimension(versions, "discount_dim")


def shop_dim(versions: DataFrame) -> DataFrame:
    return dimension(versions, "shop_dim")


def time_dim(days: DataFrame, lag_days: int = 1) -> DataFrame:
    """One row per processed snapshot day, for its reporting day, with calendar attributes."""
    cal = calendar_columns(sale_date("snapshot_date", lag_days))
    tuples = days.select(*[cal[c].alias(c) for c in TIME_TUPLE]).distinct()
    return tuples.select(surrogate_key(*TIME_TUPLE).alias("time_id"), *TIME_TUPLE)


def sales_view(
    facts: DataFrame,
    product: DataFrame,
    rating: DataFrame,
    discount: DataFrame,
    shop: DataFrame,
    time: DataFrame,
) -> DataFrame:
    """Every fact once, joined to its five dimension rows by key.

    The product and rating dimensions are joined by shuffle (they grow like the facts); the
    discount, shop and time dimensions are broadcast behind a size check.
    """
    return (
        facts.join(product.select("product_detail_id", "name"), "product_detail_id", "left")
        .join(rating.select("rating_id", "rating_star"), "rating_id", "left")
        .join(discount.select("discount_id", "discount_rate"), "discount_id", "left")
        .join(shop.select("shop_info_id", "shop_name", "shop_rating"), "shop_info_id", "left")
        .join(time.select("time_id", "date", "week", "month", "year"), "time_id", "left")
        .select(
            "sale_date",
            "itemid",
            "shopid",
            "shop_name",
            "shop_rating",
            "name",
            "discount_rate",
            "rating_star",
            "date",
            "week",
            "month",
            "year",
            "quantity",
            "price_unit",
            "revenue",
        )
    )


def missing_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with any key absent from its dimension (an integrity check; expected empty)."""
    bad = None
    for name, (key, _) in list(DIMENSIONS.items()) + [("time_dim", TIME_DIM)]:
        miss = facts.select("sale_date", "itemid", key).join(dims[name].select(key), key, "left_anti")
        miss = miss.select("sale_date", "itemid")
        bad = miss if bad is None else bad.unionByName(miss)
    return bad.distinct()
