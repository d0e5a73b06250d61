"""Named read-only queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the folder's tables and returns a lazy
DataFrame.  Queries that take a day use, unless given one, the latest accepted snapshot
day (the day a daily run would process); ``history_as_of`` defaults to the middle accepted
day so that its answer mixes open and expired versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import cleaning, fields, history as hist, known, mart, quality, repair, reports, sales
from shelfstream.operators.integrity import integrity_checks
from shelfstream.operators.normalize import normalize_listings as project_listings
from shelfstream.plans.jobs import pending_days
from shelfstream.plans import warehouse
from shelfstream.plans.store import SalesStore
from shelfstream.schemas import PRODUCT_TUPLE
from shelfstream.session import new_workspace
from shelfstream.sources import tables
from shelfstream.sources.quarantine import quarantine
from shelfstream.plans.catalog import Catalog
from shelfstream.schemas import TRACKED


def _latest_accepted(cat: Catalog):
    """The latest accepted day, or None when no day passed the gate (queries then return no rows)."""
    return cat.accepted_dates[-1] if cat.accepted_dates else None


def _middle_accepted(cat: Catalog):
    days = cat.accepted_dates
    return days[(len(days) - 1) // 2] if days else None


def _on_day(d):
    """A literal date; null when there is no such day, so comparisons with it select nothing."""
    return F.lit(d).cast("date")


# ---- staging and completeness -----------------------------------------------------------

def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered shops only, registry names, one row per listing and day."""
    return Catalog(spark, data_dir).cleaned


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row projected to the 25 tracked attributes (duplicates kept)."""
    cat = Catalog(spark, data_dir)
    return project_listings(cat.snapshots, cat.utc_offset_hours)


def tag_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered rows stamped with the registry's shop name."""
    cat = Catalog(spark, data_dir)
    rows = cat.snapshots.select("snapshot_date", "itemid", "shopid", "shop_name", "historical_sold", "stock", "staged_at")
    return cleaning.tag_shop(rows, cat.registry)


def union_shops(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The day's rows of registered shops, names as printed, duplicates kept (default: latest accepted day)."""
    cat = Catalog(spark, data_dir)
    d = day or _latest_accepted(cat)
    rows = cat.snapshots.where(F.col("snapshot_date") == _on_day(d)).select(
        "snapshot_date", "itemid", "shopid", "shop_name", "historical_sold", "stock", "staged_at"
    )
    return cleaning.registered_only(rows, cat.registry)


def count_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected rows and distinct listings per day and shop."""
    return quality.count_by_shop(Catalog(spark, data_dir).snapshots)


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered shop's expected total next to its collected row count, per snapshot day."""
    cat = Catalog(spark, data_dir)
    return quality.pair_counts(cat.snapshots, cat.totals, cat.registry).drop("distinct_items")


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completeness report per snapshot day and registered shop."""
    return Catalog(spark, data_dir).report


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each snapshot day is complete enough to load."""
    return Catalog(spark, data_dir).gate


def shop_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose printed shop name differs from the registry's."""
    cat = Catalog(spark, data_dir)
    return quality.shop_name_mismatches(cat.snapshots, cat.registry)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical and conflicting repeats per snapshot day."""
    return quality.duplicate_rows_report(Catalog(spark, data_dir).snapshots)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the input contract, per day, listing and reason, after they were set aside with their reasons."""
    cat = Catalog(spark, data_dir)
    set_aside, _ = quarantine(cat.snapshots, cat.registry, new_workspace(spark, "quarantine"), cat.utc_offset_hours)
    return quality.bad_row_counts(set_aside)


def late_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop files staged after their snapshot day ended."""
    return quality.late_staged_files(Catalog(spark, data_dir).snapshots)


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct listing count per day and shop."""
    return reports.approx_distinct_items(Catalog(spark, data_dir).snapshots)


# ---- history ----------------------------------------------------------------------------

def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full type-2 listing history over all accepted days, built in one pass."""
    return Catalog(spark, data_dir).history


def history_as_of(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Listing versions valid on a day (default: the middle accepted day)."""
    cat = Catalog(spark, data_dir)
    return hist.history_as_of(cat.history, day or _middle_accepted(cat))


def versions_since(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Versions opened on or after a day (default: the latest accepted day)."""
    cat = Catalog(spark, data_dir)
    return hist.versions_since(cat.history, day or _latest_accepted(cat))


def snapshot_diff(spark: SparkSession, data_dir: str, day=None, null_safe: bool = True) -> DataFrame:
    """Rows on one side only between a day's snapshot and the open versions before it."""
    cat = Catalog(spark, data_dir)
    d = day or _latest_accepted(cat)
    prior = cat.history_until_before(d)
    new = cat.accepted_listings.where(F.col("snapshot_date") == F.lit(d))
    diff = hist.snapshot_diff(new, hist.current_versions(prior), TRACKED, null_safe)
    return diff.select(
        "side",
        "itemid",
        "historical_sold",
        "current_price",
        F.coalesce(F.col("old_start_date"), F.lit(d).cast("date")).alias("start_date"),
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed rows, expirations, inserts and net new listings for every accepted day after the first.

    Derived from the one-pass history: day D's expirations are the versions expiring on D
    and its inserts the versions starting on D, exactly the two sides of D's snapshot diff.
    """
    cat = Catalog(spark, data_dir)
    h = cat.history
    later = F.broadcast(cat.days.where(F.col("day_idx") > 1).select("snapshot_date"))
    opened = h.groupBy(F.col("start_date").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("updated"))
    closed = (
        h.where(F.col("current_flag") == "Expired")
        .groupBy(F.col("expiration_date").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("expired"))
    )
    out = later.join(opened, "snapshot_date", "left").join(closed, "snapshot_date", "left")
    e = F.coalesce("expired", F.lit(0)).cast("bigint")
    u = F.coalesce("updated", F.lit(0)).cast("bigint")
    return out.select("snapshot_date", (e + u).alias("total"), e.alias("expired"), u.alias("updated"), (u - e).alias("new_items"))


def previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.previous_version(Catalog(spark, data_dir).history)


def last_closed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.last_closed_version(Catalog(spark, data_dir).history)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return sales.first_seen(cat.history, cat.baseline_date)


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.counter_delta(Catalog(spark, data_dir).history)


def classify_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version with its sales rule, quantity and unit price."""
    return Catalog(spark, data_dir).classified.select("itemid", "start_date", "rule", "quantity", "price_unit")


# ---- sales and mart ---------------------------------------------------------------------

def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales fact with its five dimension keys."""
    return Catalog(spark, data_dir).facts


def daily_shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings sold, units and revenue per shop and reporting day."""
    return Catalog(spark, data_dir).shop_report


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).dimension("product_dim")


def rating_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).dimension("rating_dim")


def discount_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).dimension("discount_dim")


def shop_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).dimension("shop_dim")


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).dimension("time_dim")


def attach_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inferred sale with the keys of its product, rating, discount, shop and time rows."""
    cat = Catalog(spark, data_dir)
    f = cat.facts
    return f.select(
        "itemid",
        F.date_add("sale_date", cat.lag_days).alias("start_date"),
        "product_detail_id",
        "rating_id",
        "discount_id",
        "shop_info_id",
        "time_id",
    )


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact joined to its dimension rows, registered as the temporary view ``sales_view``."""
    cat = Catalog(spark, data_dir).with_stored_history()
    view = mart.sales_view(
        cat.facts,
        cat.dimension("product_dim"),
        cat.dimension("rating_dim"),
        cat.dimension("discount_dim"),
        cat.dimension("shop_dim"),
        cat.dimension("time_dim"),
    )
    view.createOrReplaceTempView("sales_view")
    return view


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted day: versions opened and the rows each mart table gains."""
    cat = Catalog(spark, data_dir).with_stored_history()
    h = cat.history
    out = cat.days.select("snapshot_date")
    opened = h.groupBy(F.col("start_date").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("versions_opened"))
    out = out.join(opened, "snapshot_date", "left")
    src = h.withColumn("discount_rate", F.col("discount"))
    for name, col in [
        ("product_dim", "product_rows"),
        ("rating_dim", "rating_rows"),
        ("discount_dim", "discount_rows"),
        ("shop_dim", "shop_rows"),
    ]:
        # A tuple is inserted on the first day a version carrying it opens.
        key_cols = mart.DIMENSIONS[name][1]
        first = src.groupBy(*key_cols).agg(F.min("start_date").alias("snapshot_date"))
        counts = first.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias(col))
        out = out.join(counts, "snapshot_date", "left")
    facts = cat.facts.groupBy(F.date_add("sale_date", cat.lag_days).alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    out = out.join(facts, "snapshot_date", "left")
    cols = ["versions_opened", "product_rows", "rating_rows", "discount_rows", "shop_rows"]
    return out.select(
        "snapshot_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols],
        F.lit(1).cast("bigint").alias("time_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def pending_dates(spark: SparkSession, data_dir: str, loaded_until=None) -> DataFrame:
    """Accepted days whose reporting day is missing from a time dimension loaded up to ``loaded_until``.

    Default: the mart holds the first half of the accepted days.
    """
    cat = Catalog(spark, data_dir)
    k = loaded_until or _middle_accepted(cat)
    loaded = mart.time_dim(cat.days.where(F.col("snapshot_date") <= _on_day(k)), cat.lag_days)
    return pending_days(cat.days, loaded, cat.lag_days)


# ---- reports ----------------------------------------------------------------------------

def weekly_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.weekly_shop_sales(cat.facts, cat.registry)


def monthly_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_shop_sales(Catalog(spark, data_dir).facts)


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_items_by_revenue(Catalog(spark, data_dir).facts)


def shop_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shop_revenue_rank(Catalog(spark, data_dir).shop_report)


def running_shop_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_shop_revenue(Catalog(spark, data_dir).shop_report)


def moving_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    reporting = cat.days.select(F.date_sub("snapshot_date", cat.lag_days).alias("sale_date"))
    return reports.moving_average_sales(cat.facts, reporting)


def shop_share_of_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shop_share_of_revenue(Catalog(spark, data_dir).shop_report)


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_change_events(Catalog(spark, data_dir).history)


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.discount_band_sales(cat.facts, cat.dimension("discount_dim"))


def stockout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stockout_items(Catalog(spark, data_dir).history)


def delisted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delisted_items(Catalog(spark, data_dir).history)


def relisted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.relisted_items(cat.history, cat.days)


def new_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.new_launches(cat.classified, cat.lag_days)


def shop_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.shop_rating_changes(cat.accepted_listings, cat.history)


def negative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_sales(Catalog(spark, data_dir).facts)


def launch_cohort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.launch_cohort_sales(cat.fact_rows)


def shop_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shop_price_profile(Catalog(spark, data_dir).accepted_listings)


def catalogue_size_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.catalogue_size_by_shop(cat.history, cat.days)


def dormant_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return reports.dormant_listings(cat.history, cat.facts, cat.days)


def shop_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in stock and their value at current price per shop and accepted day."""
    cat = Catalog(spark, data_dir)
    return reports.shop_stock_value(cat.history, cat.days)


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: listed span, versions, price changes and units sold over the tracked period."""
    cat = Catalog(spark, data_dir)
    return reports.listing_lifetime(cat.history, cat.facts, cat.days)


def price_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day in every period of constant price, next to the period before."""
    cat = Catalog(spark, data_dir)
    return reports.price_period_sales(cat.normalized, cat.days, cat.facts, cat.last_accepted)


def calendar_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per shop and calendar day, with units that piled up over several days spread over them."""
    cat = Catalog(spark, data_dir)
    return reports.calendar_day_sales(cat.fact_rows, cat.days, cat.lag_days)


def report_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales report as it stood on every past day, and which figures were revised since."""
    cat = Catalog(spark, data_dir)
    return known.report_as_known(cat.snapshots, cat.totals, cat.registry, cat.threshold, cat.utc_offset_hours, cat.lag_days)


def repair_missed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing history with missed listings carried through, after it was stored and its sales were rebuilt from it."""
    cat, root = Catalog(spark, data_dir), new_workspace(spark, "repaired")
    repair.repaired_history(cat.normalized, cat.days, cat.report).write.parquet(f"{root}/versions")
    repaired = spark.read.parquet(f"{root}/versions")
    SalesStore(spark, f"{root}/store", cat.lag_days).take_over(repaired.drop("missed_days"), cat.accepted_dates)
    return repaired


def rival_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that several shops offer under the same title on the latest accepted day."""
    cat = Catalog(spark, data_dir)
    return reports.rival_offers(cat.normalized.where(F.col("snapshot_date") == _on_day(cat.last_accepted)))


def item_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_sales_totals(Catalog(spark, data_dir).facts)


def price_quantiles_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_quantiles_by_shop(Catalog(spark, data_dir).accepted_listings)


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_sellers(Catalog(spark, data_dir).facts)


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_trend(Catalog(spark, data_dir).accepted_listings)


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the history and mart invariants (all expected to be 0).

    The history feeds every check, so it is written once to the checkpoint folder and read
    back by all of them instead of being recomputed per branch.  The mart is built from it and
    checked as stored.
    """
    cat = Catalog(spark, data_dir)
    wh = warehouse.Warehouse(spark, new_workspace(spark, "integrity"))
    history = cat.history.checkpoint(eager=True)
    warehouse.build_mart(wh, history, cat.days, cat.baseline_date, cat.lag_days, report_sizes=False)
    dims = {n: wh.mart_table(n) for n in mart.MART_TABLES if n != "daily_sale_fact"}
    return integrity_checks(history, cat.accepted_listings, wh.facts(), dims)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The morning dashboard extract: each shop's day with rank, share, running and 7-day figures and the day's collection status."""
    cat = Catalog(spark, data_dir).with_stored_history()
    reporting = cat.days.select(F.date_sub("snapshot_date", cat.lag_days).alias("sale_date"))
    return reports.dashboard_extract(cat.shop_report, cat.facts, reporting, cat.report, cat.lag_days)



# ---- captured pages ---------------------------------------------------------------------


# ---- audits -----------------------------------------------------------------------------


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: duplicate rows dropped by cleaning and rows of unregistered shops."""
    cat = Catalog(spark, data_dir)
    return cleaning.cleaning_counts(cat.snapshots, cat.registry)


def dropped_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows the fact drops because a null counter or price left their revenue null."""
    cat = Catalog(spark, data_dir)
    return sales.dropped_sales(cat.history, cat.baseline_date)
