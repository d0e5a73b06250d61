"""Raw listing rows -> the 25 tracked listing attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions import (
    IMAGE_PREFIX,
    PRICE_SCALE,
    SHOP_UTC_OFFSET_HOURS,
    image_url,
    list_price,
    list_price_bound,
    local_date,
    pay_ratio,
    rating_slot,
    scale_price,
)
from shelfstream.schemas import TRACKED


def normalize_listings(
    raw: DataFrame,
    utc_offset_hours: float = SHOP_UTC_OFFSET_HOURS,
    image_prefix: str = IMAGE_PREFIX,
    price_scale: int = PRICE_SCALE,
    keep: tuple[str, ...] = ("snapshot_date",),
) -> DataFrame:
    """One ``select``: scaled prices, list prices, paid share, creation date, rating slots, image URL.

    Columns named in ``keep`` (when present) lead the output; text columns are copied untouched.
    """
    counts = F.col("item_rating.rating_count")
    exprs = {
        "itemid": F.col("itemid"),
        "shopid": F.col("shopid"),
        "shop_name": F.col("shop_name"),
        "name": F.col("name"),
        "stock": F.col("stock"),
        "historical_sold": F.col("historical_sold"),
        "current_price": scale_price("price", price_scale),
        "current_price_min": scale_price("price_min", price_scale),
        "current_price_max": scale_price("price_max", price_scale),
        "price_before_discount": list_price("price_before_discount", "price", price_scale),
        "price_min_before_discount": list_price_bound("price_min_before_discount", "price_min", price_scale),
        "price_max_before_discount": list_price_bound("price_max_before_discount", "price_max", price_scale),
        "discount": pay_ratio("raw_discount"),
        "create_time": local_date("ctime", utc_offset_hours),
        "rating_star": F.col("item_rating.rating_star"),
        "total_vote": rating_slot(counts, 0),
        "five_stars": rating_slot(counts, 5),
        "four_stars": rating_slot(counts, 4),
        "three_stars": rating_slot(counts, 3),
        "two_stars": rating_slot(counts, 2),
        "one_star": rating_slot(counts, 1),
        "liked_count": F.col("liked_count"),
        "cmt_count": F.col("cmt_count"),
        "shop_rating": F.col("shop_rating"),
        "images_url": image_url("image", image_prefix),
    }
    lead = [F.col(c) for c in keep if c in raw.columns]
    return raw.select(*lead, *[exprs[c].alias(c) for c in TRACKED])
