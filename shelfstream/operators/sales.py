"""Sales inferred from the movement of each listing's cumulative sold counter.

For each version V opened on day D (the first matching rule wins):

=============  ==============================================  ===========  ============  ==================
rule           condition                                       quantity     unit price    dimension keys
=============  ==============================================  ===========  ============  ==================
changed        a version of the listing expired on D           V - old      old price     old version
baseline       D is the first accepted day                     no fact
relisted       a version of the listing expired before D       V - latest   V's price     V
preexisting    V was created before the first accepted day     no fact
launched       otherwise                                       V's counter  V's price     V
=============  ==============================================  ===========  ============  ==================

A fact is dated D - 1 and kept when its revenue (quantity x unit price) is non-null and
non-zero; falling counters give negative facts, which are kept.

Versions never overlap, so "the version that expired on D" and "the latest version that
expired before D" are both the listing's preceding version; one ``lag`` over versions
ordered by ``start_date`` replaces the per-version lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions import calendar_columns, revenue, sale_date, surrogate_key
from shelfstream.schemas import DISCOUNT_TUPLE, FACT_COLUMNS, PRODUCT_TUPLE, RATING_TUPLE, SHOP_TUPLE, TIME_TUPLE

CHANGED = "changed"
BASELINE = "baseline"
RELISTED = "relisted"
PREEXISTING = "preexisting"
LAUNCHED = "launched"
NO_FACT_RULES = (BASELINE, PREEXISTING)


def _by_item(within: tuple[str, ...] = ()):
    return Window.partitionBy(*within, "itemid").orderBy("start_date")


def dimension_keys(versions: DataFrame) -> DataFrame:
    """Adds the product, rating, discount and shop keys each version's attributes map to."""
    return versions.withColumn("discount_rate", F.col("discount")).select(
        "*",
        surrogate_key(*PRODUCT_TUPLE).alias("product_detail_id"),
        surrogate_key(*RATING_TUPLE).alias("rating_id"),
        surrogate_key(*DISCOUNT_TUPLE).alias("discount_id"),
        surrogate_key(*SHOP_TUPLE).alias("shop_info_id"),
    ).drop("discount_rate")


def time_key(date_col) -> F.Column:
    """The time dimension key of a reporting day (same derivation as the time dimension's)."""
    cal = calendar_columns(date_col)
    return F.sha2(F.to_json(F.struct(*[cal[c].alias(c) for c in TIME_TUPLE])), 256)


def link_previous(history: DataFrame, extra: tuple[str, ...] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """Each version with its preceding version's columns (``prev_*``), null for a listing's first version."""
    cols = ["start_date", "expiration_date", "historical_sold", "current_price", *extra]
    return history.select("*", *[F.lag(c).over(_by_item(within)).alias(f"prev_{c}") for c in cols])


def classify_sales(history: DataFrame, baseline_date, with_keys: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """Every version with its sales ``rule``, ``quantity`` and ``price_unit`` (null for no-fact rules).

    For a history built ``within`` the values of some columns, ``baseline_date`` is a column with the first day of each.

    With ``with_keys`` the result also carries ``key_*`` columns: the dimension keys of the
    version that prices the sale (the old version for 'changed').
    """
    b = F.lit(baseline_date).cast("date")
    keyed = dimension_keys(history) if with_keys else history
    key_cols = ("product_detail_id", "rating_id", "discount_id", "shop_info_id") if with_keys else ()
    linked = link_previous(keyed, key_cols + (("discount",) if with_keys else ()), within)
    has_prev = F.col("prev_start_date").isNotNull()
    is_changed = has_prev & (F.col("prev_expiration_date") == F.col("start_date"))
    is_relisted = has_prev & (F.col("prev_expiration_date") < F.col("start_date"))
    rule = (
        F.when(is_changed, F.lit(CHANGED))
        .when(F.col("start_date") == b, F.lit(BASELINE))
        .when(is_relisted, F.lit(RELISTED))
        .when(F.col("create_time") < b, F.lit(PREEXISTING))
        .otherwise(F.lit(LAUNCHED))
    )
    out = linked.withColumn("rule", rule)
    r = F.col("rule")
    quantity = (
        F.when(r.isin(CHANGED, RELISTED), F.col("historical_sold") - F.col("prev_historical_sold"))
        .when(r == LAUNCHED, F.col("historical_sold"))
    )
    price_unit = F.when(r == CHANGED, F.col("prev_current_price")).when(
        r.isin(RELISTED, LAUNCHED), F.col("current_price")
    )
    out = out.withColumn("quantity", quantity.cast("bigint")).withColumn("price_unit", price_unit.cast("double"))
    if with_keys:
        for k in key_cols:
            out = out.withColumn(f"key_{k}", F.when(r == CHANGED, F.col(f"prev_{k}")).otherwise(F.col(k)))
    return out


def sale_rows(history: DataFrame, baseline_date, lag_days: int = 1, within: tuple[str, ...] = ()) -> DataFrame:
    """The fact rows with extra context: the opening version's ``create_time``, the end of the version
    before it, the pricing version's ``discount`` (the old version's for 'changed') and the columns ``within``."""
    keyed = classify_sales(history, baseline_date, with_keys=True, within=within)
    rev = revenue("quantity", "price_unit")
    facts = keyed.where(F.col("rule").isin(CHANGED, RELISTED, LAUNCHED)).withColumn("revenue", rev)
    facts = facts.where(F.col("revenue").isNotNull() & (F.col("revenue") != 0))
    sd = sale_date("start_date", lag_days)
    return facts.select(
        sd.alias("sale_date"),
        "itemid",
        "shopid",
        "rule",
        "quantity",
        "price_unit",
        "revenue",
        F.col("key_product_detail_id").alias("product_detail_id"),
        F.col("key_rating_id").alias("rating_id"),
        F.col("key_discount_id").alias("discount_id"),
        F.col("key_shop_info_id").alias("shop_info_id"),
        time_key(sd).alias("time_id"),
        "create_time",
        "prev_expiration_date",
        *[c for c in within if c not in FACT_COLUMNS],
        F.when(F.col("rule") == CHANGED, F.col("prev_discount")).otherwise(F.col("discount")).alias("discount"),
    )


def daily_sales(history: DataFrame, baseline_date, lag_days: int = 1) -> DataFrame:
    """The sales fact: one row per version with a non-null, non-zero revenue, with its five keys."""
    return sale_rows(history, baseline_date, lag_days).select(*FACT_COLUMNS)


def revised_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facts that appeared, vanished or changed in quantity or revenue from one state of the fact table to another."""
    figures = F.struct("shopid", "quantity", "revenue")
    keys = ["sale_date", "itemid"]
    both = before.select(*keys, figures.alias("_old")).join(after.select(*keys, figures.alias("_new")), keys, "full")
    same = F.col("_old.quantity").eqNullSafe(F.col("_new.quantity")) & F.col("_old.revenue").eqNullSafe(F.col("_new.revenue"))
    return both.where(~same).select(
        *keys,
        F.coalesce("_new.shopid", "_old.shopid").alias("shopid"),
        *[F.col(f"_{state}.{c}").alias(f"{state}_{c}") for c in ("quantity", "revenue") for state in ("old", "new")],
    )


def dropped_sales(history: DataFrame, baseline_date) -> DataFrame:
    """Count of sale rows whose revenue is null (a null counter or price), which the fact drops."""
    classified = classify_sales(history, baseline_date)
    return classified.where(
        F.col("rule").isin(CHANGED, RELISTED, LAUNCHED) & revenue("quantity", "price_unit").isNull()
    ).agg(F.count(F.lit(1)).alias("null_revenue_rows"))


def previous_version(history: DataFrame) -> DataFrame:
    """For each version, the listing's version that expired exactly when it started (nulls when none)."""
    linked = link_previous(history)
    touches = F.col("prev_expiration_date") == F.col("start_date")
    return linked.select(
        "itemid",
        "start_date",
        F.when(touches, F.col("prev_start_date")).alias("prev_start_date"),
        F.when(touches, F.col("prev_historical_sold")).alias("prev_historical_sold"),
        F.when(touches, F.col("prev_current_price")).alias("prev_current_price"),
    )


def last_closed_version(history: DataFrame) -> DataFrame:
    """As-of lookup: for each version, the listing's latest version that had expired by its start."""
    linked = link_previous(history)
    closed = F.col("prev_expiration_date") <= F.col("start_date")
    return linked.select(
        "itemid",
        "start_date",
        F.when(closed, F.col("prev_start_date")).alias("closed_start_date"),
        F.when(closed, F.col("prev_expiration_date")).alias("closed_expiration_date"),
        F.when(closed, F.col("prev_historical_sold")).alias("closed_historical_sold"),
    )


def first_seen(history: DataFrame, baseline_date) -> DataFrame:
    """Each listing's first version: shop, creation date, first day, and whether it launched during tracking."""
    first = history.groupBy("itemid").agg(
        F.min_by(F.struct("shopid", "create_time"), F.col("start_date")).alias("_f"),
        F.min("start_date").alias("first_date"),
    )
    return first.select(
        "itemid",
        F.col("_f.shopid").alias("shopid"),
        F.col("_f.create_time").alias("create_time"),
        "first_date",
        (F.col("_f.create_time") >= F.lit(baseline_date).cast("date")).alias("launched"),
    )


def counter_delta(history: DataFrame) -> DataFrame:
    """Movement of the sold counter from each version to the next; ``gap`` marks an absence in between."""
    linked = link_previous(history)
    return linked.select(
        "itemid",
        "start_date",
        "historical_sold",
        "prev_historical_sold",
        (F.col("historical_sold") - F.col("prev_historical_sold")).alias("delta"),
        F.when(F.col("prev_start_date").isNotNull(), F.col("prev_expiration_date") < F.col("start_date"))
        .otherwise(F.lit(False))
        .alias("gap"),
    )
