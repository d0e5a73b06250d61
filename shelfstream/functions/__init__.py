"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from shelfstream.functions.columns import (
    PRICE_SCALE,
    IMAGE_PREFIX,
    SHOP_UTC_OFFSET_HOURS,
    calendar_columns,
    coverage_percentage,
    image_url,
    list_price,
    list_price_bound,
    local_date,
    pay_ratio,
    plain_decimal_text,
    rating_slot,
    revenue,
    sale_date,
    scale_price,
    surrogate_key,
    week_start,
)

__all__ = [
    "PRICE_SCALE",
    "IMAGE_PREFIX",
    "SHOP_UTC_OFFSET_HOURS",
    "calendar_columns",
    "coverage_percentage",
    "image_url",
    "list_price",
    "list_price_bound",
    "local_date",
    "pay_ratio",
    "plain_decimal_text",
    "rating_slot",
    "revenue",
    "sale_date",
    "scale_price",
    "surrogate_key",
    "week_start",
]
