"""Reports over the sales fact, the listing history and the cleaned snapshots.

Windows are partitioned by listing (bounded by the number of days), by shop (bounded by
the number of days) or by reporting day over per-shop rows that are already aggregated
(bounded by the number of shops).  Aggregations are partial before their shuffle, so a
very large shop does not load one task with its raw rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.functions import week_start
from shelfstream.functions.columns import PRICE_SCALE
from shelfstream.operators.cleaning import registry_names
from shelfstream.operators.history import backfill_history
from shelfstream.operators.sales import LAUNCHED
from shelfstream.schemas import CURRENT, EXPIRED


def _item_by_start():
    return Window.partitionBy("itemid").orderBy("start_date")


def _sales_aggs():
    return [
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").alias("revenue"),
    ]


def daily_shop_report(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per reporting day and shop with facts: listings sold, units and revenue (negative facts subtract)."""
    per_shop = facts.groupBy("sale_date", "shopid").agg(*_sales_aggs())
    names = registry_names(registry)
    return per_shop.join(names, "shopid", "left").select(
        "sale_date", "shopid", F.col("registry_name").alias("shop_name"), "items_sold", "quantity", "revenue"
    )


def weekly_shop_sales(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per shop and ISO week keyed by its Monday (year-end weeks stay whole)."""
    per_week = facts.withColumn("week_start", week_start("sale_date")).groupBy("week_start", "shopid").agg(*_sales_aggs())
    names = registry_names(registry)
    return per_week.join(names, "shopid", "left").select(
        "week_start", "shopid", F.col("registry_name").alias("shop_name"), "items_sold", "quantity", "revenue"
    )


def monthly_shop_sales(facts: DataFrame) -> DataFrame:
    """Per calendar month and shop, plus an all-shops row per month (``shopid`` null), via a rollup."""
    rolled = (
        facts.withColumn("year", F.year("sale_date"))
        .withColumn("month", F.month("sale_date"))
        .rollup("year", "month", "shopid")
        .agg(*_sales_aggs(), F.grouping_id().alias("_level"))
    )
    return rolled.where(F.col("_level") <= 1).select("year", "month", "shopid", "items_sold", "quantity", "revenue")


def top_items_by_revenue(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue listings per shop and day (ties by itemid).

    ``row_number() <= k`` lets Spark limit each group before the shuffle, so only ``k`` rows
    per group and map task are exchanged, however large the shop.
    """
    w = Window.partitionBy("sale_date", "shopid").orderBy(F.desc("revenue"), F.asc("itemid"))
    ranked = facts.select("sale_date", "shopid", "itemid", "quantity", "revenue").withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select("sale_date", "shopid", F.col("rank").cast("int"), "itemid", "quantity", "revenue")


def shop_revenue_rank(report: DataFrame) -> DataFrame:
    """Rank of each shop's revenue per day: 1 + shops with strictly higher revenue."""
    w = Window.partitionBy("sale_date").orderBy(F.desc("revenue"))
    return report.select("sale_date", "shopid", "revenue", F.rank().over(w).cast("int").alias("rank"))


def running_shop_revenue(report: DataFrame) -> DataFrame:
    """Cumulative units and revenue per shop over its report days."""
    w = Window.partitionBy("shopid").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select(
        "sale_date",
        "shopid",
        F.sum("quantity").over(w).cast("bigint").alias("cum_quantity"),
        F.sum("revenue").over(w).alias("cum_revenue"),
    )


def shop_share_of_revenue(report: DataFrame) -> DataFrame:
    """Each shop's share of the day's revenue (null when the day's total is 0)."""
    per_day = report.groupBy("sale_date").agg(F.sum("revenue").alias("_day_revenue"))
    return report.join(F.broadcast(per_day), "sale_date").select(
        "sale_date",
        "shopid",
        "revenue",
        F.when(F.col("_day_revenue") != 0, F.col("revenue") / F.col("_day_revenue")).alias("share"),
    )


def reporting_day_counts(reporting_days: DataFrame, window_days: int = 7) -> DataFrame:
    """For each reporting day R, the number of reporting days in ``[R - window_days + 1, R]`` (small table)."""
    n = F.col("_n")
    w = Window.orderBy(n).rangeBetween(-(window_days - 1), 0)
    return (
        reporting_days.select("sale_date")
        .distinct()
        .withColumn("_n", F.unix_date("sale_date"))
        .select("sale_date", F.count(F.lit(1)).over(w).alias("_days_in_window"))
    )


def moving_average_sales(facts: DataFrame, reporting_days: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` average of daily units and revenue per shop over reporting days.

    Each shop-day total is spread to the reporting days whose window contains it (at most
    ``window_days`` rows each, joined to the small day table), then summed per shop and day and
    divided by the number of reporting days in the window.  Days that are not reporting days
    count neither as zero nor in the divisor.
    """
    per_day = facts.groupBy("shopid", "sale_date").agg(
        F.sum("quantity").alias("q"), F.sum("revenue").alias("r")
    )
    spread = per_day.select(
        "shopid",
        "q",
        "r",
        F.explode(F.sequence(F.col("sale_date"), F.date_add("sale_date", window_days - 1))).alias("report_day"),
    )
    days = F.broadcast(reporting_day_counts(reporting_days, window_days).withColumnRenamed("sale_date", "report_day"))
    sums = spread.join(days, "report_day").groupBy("report_day", "shopid", "_days_in_window").agg(
        F.sum("q").alias("q"), F.sum("r").alias("r")
    )
    return sums.select(
        F.col("report_day").alias("sale_date"),
        "shopid",
        (F.col("q") / F.col("_days_in_window")).alias("avg_quantity_7d"),
        (F.col("r") / F.col("_days_in_window")).alias("avg_revenue_7d"),
    )


def price_change_events(history: DataFrame) -> DataFrame:
    """Price changes between a version and the version that expired the day it started."""
    linked = history.select(
        "itemid",
        "shopid",
        "start_date",
        "current_price",
        F.lag("expiration_date").over(_item_by_start()).alias("_prev_exp"),
        F.lag("current_price").over(_item_by_start()).alias("old_price"),
    )
    changed = linked.where(
        (F.col("_prev_exp") == F.col("start_date")) & ~F.col("old_price").eqNullSafe(F.col("current_price"))
    )
    return changed.select(
        "itemid",
        "shopid",
        F.col("start_date").alias("change_date"),
        "old_price",
        F.col("current_price").alias("new_price"),
        F.when(F.col("old_price") != 0, F.col("current_price") / F.col("old_price") - 1).alias("change_ratio"),
    )


def discount_band_sales(facts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Units and revenue by the paid-share rate of the version that priced each sale (null is one band)."""
    rates = discounts.select("discount_id", "discount_rate")
    return facts.join(rates, "discount_id", "left").groupBy("sale_date", "discount_rate").agg(*_sales_aggs())


def stockout_items(history: DataFrame) -> DataFrame:
    """Per listing that hit zero stock: its first zero-stock version's start, and the next restock."""
    per_item = Window.partitionBy("itemid")
    marked = history.select(
        "itemid",
        "shopid",
        "start_date",
        "stock",
        F.min(F.when(F.col("stock") == 0, F.col("start_date"))).over(per_item).alias("_out"),
    ).where(F.col("_out").isNotNull())
    return marked.groupBy("itemid").agg(
        F.min_by("shopid", F.when(F.col("stock") == 0, F.col("start_date"))).alias("shopid"),
        F.first("_out").alias("stockout_date"),
        F.min(F.when((F.col("stock") > 0) & (F.col("start_date") > F.col("_out")), F.col("start_date"))).alias(
            "restock_date"
        ),
    )


def delisted_items(history: DataFrame) -> DataFrame:
    """Expired versions not followed by a version on their expiry day, and when the listing came back."""
    linked = history.select(
        "itemid",
        "shopid",
        "current_flag",
        "expiration_date",
        F.lead("start_date").over(_item_by_start()).alias("_next_start"),
    )
    gone = linked.where(
        (F.col("current_flag") == EXPIRED) & ~F.col("_next_start").eqNullSafe(F.col("expiration_date"))
    )
    return gone.select(
        "itemid", "shopid", F.col("expiration_date").alias("delisted_date"), F.col("_next_start").alias("returned_date")
    )


def relisted_items(history: DataFrame, days: DataFrame) -> DataFrame:
    """Versions that start after a gap, with the number of accepted days the listing was missing."""
    linked = history.select(
        "itemid", "shopid", "start_date", F.lag("expiration_date").over(_item_by_start()).alias("absent_from")
    )
    back = linked.where(F.col("absent_from") < F.col("start_date"))
    idx = F.broadcast(days.select("snapshot_date", "day_idx"))
    return (
        back.join(idx.withColumnRenamed("snapshot_date", "absent_from").withColumnRenamed("day_idx", "_a"), "absent_from", "left")
        .join(idx.withColumnRenamed("snapshot_date", "start_date").withColumnRenamed("day_idx", "_b"), "start_date", "left")
        .select(
            "itemid",
            "shopid",
            "absent_from",
            F.col("start_date").alias("back_on"),
            (F.col("_b") - F.col("_a")).cast("int").alias("missed_days"),
        )
    )


def new_launches(classified: DataFrame, lag_days: int = 1) -> DataFrame:
    """Launched versions per reporting day and shop, with their first-day units and revenue."""
    launched = classified.where(F.col("rule") == "launched")
    return launched.groupBy(F.date_sub("start_date", lag_days).alias("sale_date"), "shopid").agg(
        F.count(F.lit(1)).alias("launches"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("quantity") * F.col("price_unit")).alias("revenue"),
    )


def shop_rating_changes(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Days on which a shop's rating changed, and the versions that change forced open.

    The day's rating is the value most of the shop's rows carry (ties: the highest; null is a
    value).  It is counted per value first, so the shuffle carries one row per shop, day and
    rating, not the shop's rows.
    """
    per_value = listings.groupBy("shopid", "snapshot_date", "shop_rating").agg(F.count(F.lit(1)).alias("_n"))
    mode = per_value.groupBy("shopid", "snapshot_date").agg(
        F.max(F.struct(F.col("_n"), F.col("shop_rating"))).getField("shop_rating").alias("new_rating")
    )
    w = Window.partitionBy("shopid").orderBy("snapshot_date")
    with_prev = mode.withColumn("old_rating", F.lag("new_rating").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(True)).over(w)
    )
    changes = with_prev.where(F.col("_has_prev") & ~F.col("old_rating").eqNullSafe(F.col("new_rating")))
    opened = history.groupBy("shopid", F.col("start_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("versions_opened")
    )
    return changes.join(opened, ["shopid", "snapshot_date"], "left").select(
        "shopid",
        "snapshot_date",
        "old_rating",
        "new_rating",
        F.coalesce("versions_opened", F.lit(0)).cast("bigint").alias("versions_opened"),
    )


def launch_cohort_sales(fact_rows: DataFrame) -> DataFrame:
    """Sales by creation-month cohort of the listing version and sale month (null creation is a cohort)."""
    return fact_rows.groupBy(
        F.trunc("create_time", "month").alias("cohort"), F.trunc("sale_date", "month").alias("sale_month")
    ).agg(
        F.countDistinct("itemid").alias("listings"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").alias("revenue"),
    )


def shop_price_profile(listings: DataFrame) -> DataFrame:
    """Per day and shop: listings, and the min, max and mean current price (nulls ignored)."""
    return listings.groupBy("snapshot_date", "shopid").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.avg("current_price").alias("avg_price"),
    )


def rating_trend(listings: DataFrame) -> DataFrame:
    """Per day and shop: total votes and the vote-weighted mean rating (null when there are no votes)."""
    rated = listings.where(F.col("rating_star").isNotNull() & F.col("total_vote").isNotNull())
    agg = rated.groupBy("snapshot_date", "shopid").agg(
        F.sum("total_vote").cast("bigint").alias("votes"),
        F.sum(F.col("rating_star") * F.col("total_vote")).alias("_weighted"),
    )
    return agg.select(
        "snapshot_date",
        "shopid",
        "votes",
        F.when(F.col("votes") != 0, F.col("_weighted") / F.col("votes")).alias("avg_star"),
    )


def with_day_range(history: DataFrame, days: DataFrame) -> DataFrame:
    """Versions with the index range ``[_start_idx, _end_idx)`` of accepted days they are valid on."""
    idx = F.broadcast(days.select("snapshot_date", "day_idx"))
    n_days = days.count()
    return (
        history.join(idx.withColumnRenamed("snapshot_date", "start_date").withColumnRenamed("day_idx", "_start_idx"), "start_date")
        .join(
            idx.withColumnRenamed("snapshot_date", "expiration_date").withColumnRenamed("day_idx", "_end_idx"),
            "expiration_date",
            "left",
        )
        .withColumn("_end_idx", F.coalesce("_end_idx", F.lit(n_days + 1)))
    )


def catalogue_size_by_shop(history: DataFrame, days: DataFrame) -> DataFrame:
    """Per accepted day and shop: active versions, and listings appearing or disappearing that day.

    One pass over the history: each version is exploded into the accepted days it is valid
    on plus a start event and (when expired) an end event.  Per listing and day the events
    are folded (partial aggregation), then counted per shop and day.  A listing counts as
    appeared when a version starts and none ends that day, disappeared when one ends and none
    starts; each is attributed to the shop of its starting or ending version.
    """
    ranged = with_day_range(history, days)
    event = "struct<day_idx:int,kind:string>"
    active = F.transform(
        F.sequence("_start_idx", F.col("_end_idx") - 1),
        lambda i: F.struct(i.cast("int").alias("day_idx"), F.lit("a").alias("kind")),
    )
    start = F.array(F.struct(F.col("_start_idx").cast("int").alias("day_idx"), F.lit("s").alias("kind")))
    end = F.when(
        F.col("current_flag") == EXPIRED,
        F.array(F.struct(F.col("_end_idx").cast("int").alias("day_idx"), F.lit("e").alias("kind"))),
    ).otherwise(F.array().cast(f"array<{event}>"))
    events = ranged.select("itemid", "shopid", F.explode(F.concat(active, start, end)).alias("ev")).select(
        "itemid", "shopid", "ev.day_idx", "ev.kind"
    )
    kind = F.col("kind")
    per_listing = events.groupBy("day_idx", "itemid").agg(
        F.count_if(kind == "a").alias("_active"),
        F.max_by("shopid", (kind == "a").cast("int")).alias("_active_shop"),
        F.max((kind == "s").cast("int")).alias("_s"),
        F.max_by("shopid", (kind == "s").cast("int")).alias("_s_shop"),
        F.max((kind == "e").cast("int")).alias("_e"),
        F.max_by("shopid", (kind == "e").cast("int")).alias("_e_shop"),
    )
    measures = F.array(
        F.struct(F.col("_active_shop").alias("shopid"), F.col("_active").alias("active"), F.lit(0).alias("appeared"),
                 F.lit(0).alias("disappeared"), (F.col("_active") > 0).alias("keep")),
        F.struct(F.col("_s_shop").alias("shopid"), F.lit(0).alias("active"),
                 ((F.col("_s") == 1) & (F.col("_e") == 0)).cast("int").alias("appeared"), F.lit(0).alias("disappeared"),
                 ((F.col("_s") == 1) & (F.col("_e") == 0)).alias("keep")),
        F.struct(F.col("_e_shop").alias("shopid"), F.lit(0).alias("active"), F.lit(0).alias("appeared"),
                 ((F.col("_e") == 1) & (F.col("_s") == 0)).cast("int").alias("disappeared"),
                 (F.col("_e") == 1).alias("keep")),
    )
    per_shop = (
        per_listing.select("day_idx", F.explode(measures).alias("m"))
        .where("m.keep")
        .groupBy("day_idx", "m.shopid")
        .agg(
            F.sum("m.active").cast("bigint").alias("active"),
            F.sum("m.appeared").cast("bigint").alias("appeared"),
            F.sum("m.disappeared").cast("bigint").alias("disappeared"),
        )
    )
    idx = F.broadcast(days.select("snapshot_date", "day_idx"))
    return per_shop.join(idx, "day_idx").select("snapshot_date", "shopid", "active", "appeared", "disappeared")


def dormant_listings(history: DataFrame, facts: DataFrame, days: DataFrame) -> DataFrame:
    """Listings whose sold counter never moved and that have no sales fact, with the days they were listed."""
    ranged = with_day_range(history, days)
    per_item = ranged.groupBy("itemid").agg(
        F.min_by("historical_sold", F.col("start_date")).alias("_first_sold"),
        F.max_by("shopid", F.col("start_date")).alias("shopid"),
        F.sum(F.col("_end_idx") - F.col("_start_idx")).cast("int").alias("days_listed"),
        F.collect_set(F.coalesce(F.col("historical_sold").cast("string"), F.lit("null"))).alias("_sold_values"),
    )
    still = per_item.where(F.size("_sold_values") == 1)
    sold = facts.select("itemid").distinct()
    return still.join(sold, "itemid", "left_anti").select("itemid", "shopid", "days_listed")


def shop_stock_value(history: DataFrame, days: DataFrame) -> DataFrame:
    """Per accepted day and shop: active listings, units in stock and their value at the current price.

    Each version adds its listing, stock and value on its first accepted day and removes them
    on its expiry day, so the history is read once with two events per version instead of one
    row per listing and day.  Events are summed per shop and day (partial aggregation before
    the shuffle), carried forward with a running sum per shop (rows bounded by the number of
    days) and spread over the days up to the shop's next event.  Values are summed in exact
    units of the raw price, so removing a version leaves no rounding residue.  Unknown stock
    or price counts as zero.
    """
    ranged = with_day_range(history, days)
    exact = "decimal(38,0)"
    units = F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    value = F.coalesce(
        F.col("stock").cast(exact) * F.round(F.col("current_price") * PRICE_SCALE).cast(exact), F.lit(0).cast(exact)
    )

    def event(idx, sign):
        return F.struct(
            F.col(idx).cast("int").alias("day_idx"),
            F.lit(sign).cast("bigint").alias("listings"),
            (units * sign).alias("units"),
            (value * sign).cast(exact).alias("value"),
        )

    events = ranged.select("shopid", F.explode(F.array(event("_start_idx", 1), event("_end_idx", -1))).alias("ev"))
    deltas = events.groupBy("shopid", "ev.day_idx").agg(
        F.sum("ev.listings").alias("d_listings"), F.sum("ev.units").alias("d_units"), F.sum("ev.value").alias("d_value")
    )
    by_shop = Window.partitionBy("shopid").orderBy("day_idx")
    upto = by_shop.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(
        "shopid",
        "day_idx",
        F.sum("d_listings").over(upto).alias("listings"),
        F.sum("d_units").over(upto).alias("units"),
        F.sum("d_value").over(upto).alias("value"),
        F.lead("day_idx").over(by_shop).alias("_next"),
    ).where(F.col("listings") > 0)
    spread = levels.select(
        "shopid",
        F.explode(F.sequence("day_idx", F.coalesce(F.col("_next"), F.col("day_idx") + 1) - 1)).alias("day_idx"),
        "listings",
        "units",
        "value",
    )
    idx = F.broadcast(days.select("snapshot_date", "day_idx"))
    return spread.join(idx, "day_idx").select(
        "snapshot_date",
        "shopid",
        "listings",
        "units",
        (F.col("value").cast("double") / PRICE_SCALE).alias("stock_value"),
    )


def listing_lifetime(history: DataFrame, facts: DataFrame, days: DataFrame) -> DataFrame:
    """One row per listing over the tracked period.

    First and last accepted day listed, accepted days listed, versions, price changes (a
    version whose price differs from the version that expired the day it started) and the
    net units and revenue of its sales facts (zero without any).  History and facts are both
    grouped by listing, so the join adds no shuffle of its own beyond those aggregates.
    """
    ranged = with_day_range(history, days)
    linked = ranged.select(
        "itemid",
        "shopid",
        "start_date",
        "_start_idx",
        "_end_idx",
        (
            (F.lag("expiration_date").over(_item_by_start()) == F.col("start_date"))
            & ~F.lag("current_price").over(_item_by_start()).eqNullSafe(F.col("current_price"))
        ).alias("_changed"),
    )
    per_item = linked.groupBy("itemid").agg(
        F.max_by("shopid", F.col("start_date")).alias("shopid"),
        F.min("start_date").alias("first_listed"),
        (F.max("_end_idx") - 1).cast("int").alias("_last_idx"),
        F.sum(F.col("_end_idx") - F.col("_start_idx")).cast("int").alias("days_listed"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.coalesce(F.col("_changed"), F.lit(False))).alias("price_changes"),
    )
    sold = facts.groupBy("itemid").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), F.sum("revenue").alias("revenue")
    )
    idx = F.broadcast(days.select(F.col("snapshot_date").alias("last_listed"), F.col("day_idx").alias("_last_idx")))
    return (
        per_item.join(sold, "itemid", "left")
        .join(idx, "_last_idx")
        .select(
            "itemid",
            "shopid",
            "first_listed",
            "last_listed",
            "days_listed",
            "versions",
            "price_changes",
            F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
            F.coalesce("revenue", F.lit(0).cast("double")).alias("revenue"),
        )
    )


def item_sales_totals(facts: DataFrame) -> DataFrame:
    """Lifetime sales per listing: facts, units, revenue, first and last sale day, latest shop."""
    return facts.groupBy("itemid").agg(
        F.max_by("shopid", F.col("sale_date")).alias("shopid"),
        F.count(F.lit(1)).alias("sale_days"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def negative_sales(facts: DataFrame) -> DataFrame:
    """Facts with a falling sold counter (kept in the mart, listed for review)."""
    return facts.where(F.col("quantity") < 0).select("sale_date", "itemid", "shopid", "rule", "quantity", "revenue")


def approx_distinct_items(snapshots: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct listings per day and shop, exact for small groups.

    A HyperLogLog++ sketch (``approx_count_distinct``) estimates every group; groups whose
    estimate is under ``exact_below`` are then counted exactly from their own rows only.
    """
    est = snapshots.groupBy("snapshot_date", "shopid").agg(
        F.approx_count_distinct("itemid", rsd).alias("_est")
    )
    small = est.where(F.col("_est") < exact_below).select("snapshot_date", "shopid")
    exact = (
        snapshots.select("snapshot_date", "shopid", "itemid")
        .join(small, ["snapshot_date", "shopid"], "left_semi")
        .groupBy("snapshot_date", "shopid")
        .agg(F.countDistinct("itemid").alias("_exact"))
    )
    return est.join(exact, ["snapshot_date", "shopid"], "left").select(
        "snapshot_date", "shopid", F.coalesce("_exact", "_est").cast("double").alias("distinct_estimate")
    )


def price_quantiles_by_shop(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current prices per day and shop (rank error <= n/accuracy)."""
    priced = listings.where(F.col("current_price").isNotNull())
    agg = priced.groupBy("snapshot_date", "shopid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("current_price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("snapshot_date", "shopid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_sellers(facts: DataFrame, share: float = 0.001) -> DataFrame:
    """Listings whose total units reach ``share`` of all positive units sold.

    Volumes are summed per listing with partial aggregation (one row per listing crosses the
    shuffle); the reported volume is exact, which is within any approximation bound.
    """
    total_positive = facts.agg(F.sum(F.when(F.col("quantity") > 0, F.col("quantity")))).first()[0] or 0
    per_item = facts.groupBy("itemid").agg(
        F.max_by("shopid", F.col("sale_date")).alias("shopid"),
        F.sum("quantity").alias("_volume"),
    )
    return per_item.where(F.col("_volume") >= F.lit(share * total_positive)).select(
        "itemid", "shopid", F.col("_volume").cast("double").alias("est_quantity")
    )


def dashboard_extract(
    report: DataFrame, facts: DataFrame, reporting_days: DataFrame, completeness: DataFrame, lag_days: int = 1
) -> DataFrame:
    """The morning dashboard's table: one row per reporting day and shop with sales.

    Holds the day's figures, the shop's revenue rank and share that day, its running totals,
    its trailing seven-day averages and the completeness status of the snapshot the figures
    come from.
    """
    ranked = shop_revenue_rank(report).select("sale_date", "shopid", F.col("rank").alias("revenue_rank"))
    share = shop_share_of_revenue(report).select("sale_date", "shopid", F.col("share").alias("revenue_share"))
    running = running_shop_revenue(report)
    moving = moving_average_sales(facts, reporting_days)
    status = completeness.select(
        F.date_sub("snapshot_date", lag_days).alias("sale_date"),
        F.col("shop_id").alias("shopid"),
        F.col("status").alias("collection_status"),
        F.col("percentage").alias("collection_percentage"),
    )
    keys = ["sale_date", "shopid"]
    return (
        report.join(ranked, keys, "left")
        .join(share, keys, "left")
        .join(running, keys, "left")
        .join(moving, keys, "left")
        .join(status, keys, "left")
        .select(
            "sale_date",
            "shopid",
            "shop_name",
            "items_sold",
            "quantity",
            "revenue",
            "revenue_rank",
            "revenue_share",
            "cum_quantity",
            "cum_revenue",
            "avg_quantity_7d",
            "avg_revenue_7d",
            "collection_status",
            "collection_percentage",
        )
    )


def price_period_sales(listings: DataFrame, days: DataFrame, facts: DataFrame, last_day) -> DataFrame:
    """Sales per day in every period of constant price, next to the period before.

    A period covers successive accepted ``days`` on which a listing has the same price.  Periods and
    facts of a listing are put in one order by date, and each fact belongs to the period that began last,
    if that has not ended; so no range join is needed.  An open period is counted up to ``last_day``.
    """
    found = backfill_history(listings, days, ["itemid", "current_price"], first=("shopid",))
    ended = F.when(F.col("current_flag") != CURRENT, F.col("expiration_date"))
    periods = found.select("itemid", F.col("start_date").alias("at"), F.struct("shopid", F.col("current_price").alias("price"), F.col("start_date").alias("from_date"), ended.alias("to_date")).alias("period"))
    events = periods.unionByName(facts.select("itemid", F.col("sale_date").alias("at"), "quantity", "revenue"), allowMissingColumns=True)
    so_far = Window.partitionBy("itemid").orderBy("at", F.col("period").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("period", F.last("period", ignorenulls=True).over(so_far)).where("period is not null")
    inside = F.col("period.to_date").isNull() | (F.col("at") < F.col("period.to_date"))
    sums = placed.groupBy("itemid", "period.from_date").agg(
        F.first("period").alias("p"),
        F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(inside, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
    )
    length = F.date_diff(F.coalesce("to_date", F.lit(last_day).cast("date")), "from_date")
    rows = sums.select("itemid", "from_date", "p.to_date", "p.shopid", "p.price", "units", "revenue").withColumn("days", length)
    rows = rows.withColumn("units_per_day", F.when(F.col("days") > 0, F.col("units") / F.col("days")))
    by_item = Window.partitionBy("itemid").orderBy("from_date")
    before = F.lag(F.struct("to_date", "price", "units_per_day")).over(by_item)
    touching = F.col("before.to_date") == F.col("from_date")
    return rows.withColumn("before", before).select(
        "itemid", "from_date", "to_date", "shopid", "price", "days", "units", "revenue", "units_per_day",
        F.when(touching, F.col("before.price")).alias("previous_price"),
        F.when(touching, F.col("before.units_per_day")).alias("previous_units_per_day"),
    )


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, which Spark has no function for."""
    return texts.str.normalize("NFC")


def title_words(title) -> F.Column:
    """The distinct words of a title in code point order, joined by spaces; a word begins with a letter or digit, case and encoding of accents don't matter."""
    words = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"), F.lit(0))
    return F.array_join(F.array_sort(F.array_distinct(F.split(composed(F.lower(F.array_join(words, " "))), " "))), " ")


def rival_offers(listings: DataFrame) -> DataFrame:
    """Products that several shops offer under the same title words, with the cheapest offer and the distance to the dearest."""
    offers = listings.where("name is not null and current_price is not null").withColumn("title_words", title_words(F.col("name")))
    found = offers.where("title_words != ''").groupBy("title_words").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("shopid").alias("shops"),
        F.min(F.struct("current_price", "itemid", "shopid")).alias("best"),
        F.max("current_price").alias("max_price"),
    )
    return found.where("shops >= 2").select(
        "title_words", "offers", "shops", F.col("best.current_price").alias("min_price"), "max_price",
        F.col("best.itemid").alias("cheapest_itemid"), F.col("best.shopid").alias("cheapest_shopid"),
        F.when(F.col("best.current_price") != 0, F.col("max_price") / F.col("best.current_price") - 1).alias("price_gap"),
    )


def calendar_day_sales(fact_rows: DataFrame, days: DataFrame, lag_days: int = 1) -> DataFrame:
    """Quantity and revenue per shop and calendar day, each sale spread evenly over the days since its counter was last read.

    That is the last accepted day on which the listing was seen before, or for a launched one the day it
    was created.  Sales of equal span are summed per shop before they are spread, so the rows that are
    multiplied do not grow with the listings.  Days without sales have zeros.
    """
    following = days.select((F.col("day_idx") - 1).alias("day_idx"), F.col("snapshot_date").alias("prev_expiration_date"))
    last_read = F.broadcast(days.join(following, "day_idx").select("prev_expiration_date", F.col("snapshot_date").alias("_read")))
    since = F.when(F.col("rule") == LAUNCHED, F.col("create_time")).otherwise(F.col("_read"))
    first = F.least(F.coalesce(since, "sale_date"), F.col("sale_date"))
    spans = fact_rows.join(last_read, "prev_expiration_date", "left").groupBy("shopid", first.alias("_first"), "sale_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    n_days = F.datediff("sale_date", "_first") + 1
    shares = spans.select("shopid", F.explode(F.sequence("_first", "sale_date")).alias("calendar_date"), (F.col("quantity") / n_days).alias("quantity"), (F.col("revenue") / n_days).alias("revenue"))
    period = days.agg(F.min("snapshot_date").alias("_from"), F.date_sub(F.max("snapshot_date"), 1).alias("_to")).where("_from <= _to")
    calendar = period.select(F.sequence("_from", "_to").alias("_dates"))
    zero = F.lit(0.0)
    # The calendar is a single row, so this join only adds a column.
    quiet = spans.select("shopid").distinct().join(F.broadcast(calendar)).select("shopid", F.explode("_dates").alias("calendar_date"), zero.alias("quantity"), zero.alias("revenue"))
    reporting = F.broadcast(days.select(F.date_sub("snapshot_date", lag_days).alias("calendar_date"), F.lit(True).alias("_loaded")))
    per_day = shares.union(quiet).groupBy("calendar_date", "shopid").agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    return per_day.join(reporting, "calendar_date", "left").select(
        "calendar_date", "shopid", "quantity", "revenue", F.coalesce("_loaded", F.lit(False)).alias("loaded")
    )


def category_sales(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Listings sold, units, revenue and share of the category's revenue per category and shop.

    Listings without a category form one group of their own.  The window for the shares runs over one
    row per shop.
    """
    per_listing = facts.groupBy("itemid", "shopid").agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    per_shop = per_listing.join(categories, "itemid", "left").groupBy("catid", "shopid").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("catid"))
    return per_shop.withColumn("revenue_share", F.when(total != 0, F.col("revenue") / total))
