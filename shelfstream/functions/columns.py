"""Scalar column expressions.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so that it stays
inside whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw prices are whole currency units times this factor.
PRICE_SCALE = 100000
# Image ids are published under this prefix.
IMAGE_PREFIX = "https://img.example.invalid/file/"
# Shops operate in UTC+7; creation dates and staging days are calendar days there.
SHOP_UTC_OFFSET_HOURS = 7

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_price(c, scale: int = PRICE_SCALE) -> Column:
    """A raw price divided by the price scale, as a double; null stays null."""
    return _col(c) / F.lit(scale)


def list_price(before, price, scale: int = PRICE_SCALE) -> Column:
    """The list price: ``before`` when it is set and non-zero, else the current price."""
    b = _col(before)
    return scale_price(F.when(b.isNotNull() & (b != 0), b).otherwise(_col(price)), scale)


def list_price_bound(before, bound, scale: int = PRICE_SCALE) -> Column:
    """A list price bound: the current ``bound`` when ``before`` is -1 (no discount); null stays null."""
    b = _col(before)
    return scale_price(F.when(b == -1, _col(bound)).otherwise(b), scale)


def pay_ratio(raw_discount) -> Column:
    """The share of the list price paid, as decimal(5,2): 33 percent off gives 0.67.

    Computed in decimal arithmetic so the value is exact; out-of-range input gives null.
    """
    paid = (F.lit(100) - _col(raw_discount)).cast("decimal(20,0)") / F.lit(100).cast("decimal(20,0)")
    return paid.try_cast("decimal(5,2)")


def local_date(epoch_seconds, utc_offset_hours: float = SHOP_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an epoch-seconds instant at a fixed UTC offset.

    Pure arithmetic on the epoch value, so the result does not depend on the session time zone.
    """
    shifted = _col(epoch_seconds) + F.lit(int(round(utc_offset_hours * 3600)))
    return F.date_from_unix_date(F.floor(shifted / F.lit(SECONDS_PER_DAY)).cast("int"))


def rating_slot(rating_counts, slot: int) -> Column:
    """One slot of the rating count array (0 = total votes, 1..5 = one to five stars); null when missing."""
    return F.get(_col(rating_counts), slot)


def image_url(image, prefix: str = IMAGE_PREFIX) -> Column:
    """The published image URL of an image id; null stays null."""
    return F.concat(F.lit(prefix), _col(image))


def surrogate_key(*cols: str) -> Column:
    """A string id derived only from a tuple of named columns.

    Equal tuples (nulls included) get equal ids and different tuples different ids: the
    tuple is rendered as JSON with its field names (a null field is omitted, so
    ``(1, null)`` and ``(null, 1)`` render differently) and hashed with SHA-256.
    Facts and dimensions must use the same column names and types.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"}), 256)


def sale_date(snapshot_date, lag_days: int = 1) -> Column:
    """The reporting day of a snapshot: sales seen on day D happened on D - lag."""
    return F.date_sub(_col(snapshot_date), lag_days)


def revenue(quantity, price_unit) -> Column:
    return _col(quantity) * _col(price_unit)


def week_start(date) -> Column:
    """The Monday of the ISO week containing ``date``."""
    return F.date_trunc("week", _col(date)).cast("date")


def calendar_columns(date) -> dict[str, Column]:
    """Calendar attributes of a reporting day: text date, day of month, ISO week, month, quarter, calendar year.

    The ISO week is paired with the calendar year (not the ISO week-year), so 2024-12-30 is
    week 1 of 2024; group weeks by :func:`week_start` instead of (year, week).
    """
    d = _col(date)
    return {
        "date": F.date_format(d, "yyyy-MM-dd"),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    }


def plain_decimal_text(x) -> Column:
    """Shortest round-trip text of a double in plain (non-scientific) notation, with at least one fractional digit."""
    s = _col(x).cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, exponent = F.regexp_extract(s, pattern, 1), F.regexp_extract(s, pattern, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(s, pattern, 2), F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", ""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), F.lit("0"))
    large = F.concat(sign, F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    plain = F.when(exponent < 0, small).otherwise(large)
    return F.when(s.contains("E"), plain).otherwise(s)


def coverage_percentage(crawled, total) -> Column:
    """``crawled * 100 / total`` as text plus '%', e.g. '100.0%' or '-500.0%'; null when total is 0 or null."""
    ratio = F.try_divide((_col(crawled) * F.lit(100)).cast("double"), _col(total).cast("double"))
    return F.when((_col(total) == 0) | _col(total).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(plain_decimal_text(ratio), F.lit("%"))
    )
