"""Completeness and data-quality checks on the collected snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions import SHOP_UTC_OFFSET_HOURS, coverage_percentage, local_date
from shelfstream.operators.cleaning import registry_names
from shelfstream.schemas import REPORT_COLUMNS

SUCCESS = "Success"
CHECK = "Check"
ERROR = "Error"
CLOSED_TOTAL = -1


def count_by_shop(snapshots: DataFrame, with_distinct: bool = True) -> DataFrame:
    """Collected rows per day and shop, duplicates included, and distinct listings.

    ``with_distinct=False`` leaves ``distinct_items`` null and needs a single partially
    aggregated shuffle instead of the two a distinct count takes.
    """
    distinct = F.countDistinct("itemid") if with_distinct else F.lit(None).cast("bigint")
    return snapshots.groupBy("snapshot_date", "shopid").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct.alias("distinct_items"),
    )


def report_days(totals: DataFrame) -> list:
    """The snapshot days that have expected totals (one entry per calendar day, a small bounded list)."""
    return sorted(r[0] for r in totals.select("snapshot_date").distinct().collect())


def shop_day_grid(registry: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per registered shop and snapshot day with a total.

    The day list is bounded by the calendar; each registry row is expanded by it, so the grid
    has exactly the report's size and no join is needed to build it.
    """
    days = report_days(totals)
    day_array = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    return registry.select(
        F.explode(day_array).alias("snapshot_date"),
        F.col("shop_id"),
        F.col("name").alias("shop_name"),
    )


def pair_counts(snapshots: DataFrame, totals: DataFrame, registry: DataFrame, with_distinct: bool = True) -> DataFrame:
    """Each registered shop's expected total next to its collected row and distinct listing counts.

    ``total_items`` is null when the shop has no total row; counts are 0 when nothing was
    collected.  Totals rows repeated for a shop and day are copies, so one is kept.
    """
    counts = count_by_shop(snapshots.select("snapshot_date", "shopid", "itemid"), with_distinct)
    return pair_with_counts(counts, totals, registry)


def pair_with_counts(counts: DataFrame, totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Like :func:`pair_counts`, from counts already aggregated per ``(snapshot_date, shopid)``."""
    grid = shop_day_grid(registry, totals)
    counts = counts.select("snapshot_date", F.col("shopid").alias("shop_id"), "rows", "distinct_items")
    expected = totals.groupBy("snapshot_date", "shop_id").agg(F.max("total_items").alias("total_items"))
    return (
        grid.join(expected, ["snapshot_date", "shop_id"], "left")
        .join(counts, ["snapshot_date", "shop_id"], "left")
        .select(
            "snapshot_date",
            "shop_id",
            "shop_name",
            "total_items",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("crawled_items"),
            F.when(F.col("rows").isNull(), F.lit(0).cast("bigint"))
            .otherwise(F.col("distinct_items"))
            .cast("bigint")
            .alias("distinct_items"),
        )
    )


def classify_completeness(pairs: DataFrame, threshold: float = 0.99, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status per shop and day; the first matching rule wins.  Columns named in ``keep`` lead the output.

    * more rows than a (non-closed) total: ``Error``;
    * positive total, some rows, and rows >= round-half-even(threshold * total): ``Success``;
    * closed shop (total -1) with no rows: ``Check``, reported as -1, -1, '0%';
    * anything else: ``Error``.
    The percentage is null when the total is 0 or missing.
    """
    n, t = F.col("crawled_items"), F.col("total_items")
    required = F.bround(F.lit(threshold) * t, 0)
    is_check = (t == CLOSED_TOTAL) & (n == 0)
    status = (
        F.when((n > t) & (t != CLOSED_TOTAL), F.lit(ERROR))
        .when((t > 0) & (n != 0) & (n >= required), F.lit(SUCCESS))
        .when(is_check, F.lit(CHECK))
        .otherwise(F.lit(ERROR))
    )
    checked = pairs.withColumn("status", status)
    is_check_row = F.col("status") == CHECK
    return checked.select(
        *keep,
        "snapshot_date",
        "shop_id",
        "status",
        "shop_name",
        F.when(is_check_row, F.lit(CLOSED_TOTAL).cast("bigint")).otherwise(t).alias("total_items"),
        F.when(is_check_row, F.lit(CLOSED_TOTAL).cast("bigint")).otherwise(n).alias("crawled_items"),
        "distinct_items",
        F.when(is_check_row, F.lit("0%")).otherwise(coverage_percentage(n, t)).alias("percentage"),
    )


def reconcile_counts(
    snapshots: DataFrame, totals: DataFrame, registry: DataFrame, threshold: float = 0.99, with_distinct: bool = True
) -> DataFrame:
    """The completeness report: one row per snapshot day with totals and registered shop."""
    pairs = pair_counts(snapshots, totals, registry, with_distinct)
    return classify_completeness(pairs, threshold).select(*REPORT_COLUMNS)


def completeness_gate(report: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per snapshot day: accepted when every registered shop is ``Success`` and the day has rows of a registered shop.

    Both conditions come from the report itself (its rows are the registered shops), so the
    gate needs no second pass over the snapshots.  A ``Check`` shop reports -1 rows and fails.
    Several reports told apart by the columns ``within`` are judged one by one.
    """
    per_day = report.groupBy(*within, "snapshot_date").agg(
        F.count_if(F.col("status") != SUCCESS).alias("failed_shops"),
        F.max("crawled_items").alias("_most_rows"),
    )
    return per_day.select(
        *within,
        "snapshot_date",
        ((F.col("failed_shops") == 0) & (F.coalesce(F.col("_most_rows"), F.lit(0)) > 0)).alias("accepted"),
        F.col("failed_shops").cast("bigint").alias("failed_shops"),
    )


def shop_name_mismatches(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of registered shops whose printed shop name differs (exactly) from the registry name."""
    lookup = registry_names(registry)
    return (
        snapshots.select("snapshot_date", "shopid", "shop_name")
        .join(lookup, "shopid", "inner")
        .where(F.col("shop_name") != F.col("registry_name"))
        .groupBy("snapshot_date", "shopid", F.col("shop_name").alias("printed_name"), "registry_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_rows_report(snapshots: DataFrame) -> DataFrame:
    """Per day: rows, distinct listings, identical repeats and listings with conflicting repeats.

    Two aggregations, both partially aggregated before their shuffle: whole rows are
    grouped first (exact repeats), then the distinct rows are grouped per listing.
    """
    cols = snapshots.columns
    whole = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_listing = whole.groupBy("snapshot_date", "itemid").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
    )
    return per_listing.groupBy("snapshot_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("listings"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("variants") > 1).alias("conflicting_listings"),
    )


QUARANTINE_REASONS = [
    "unregistered_shop",
    "rating_missing",
    "rating_counts_short",
    "discount_missing",
    "image_missing",
    "created_after_snapshot",
]


def flag_bad_rows(snapshots: DataFrame, registry: DataFrame, utc_offset_hours: float = SHOP_UTC_OFFSET_HOURS) -> DataFrame:
    """Each staged row with the array of input-contract rules it breaks (empty when it passes)."""
    lookup = registry_names(registry).select("shopid", F.lit(True).alias("_registered"))
    rows = snapshots.join(lookup, "shopid", "left")
    checks = [
        ("unregistered_shop", F.col("_registered").isNull()),
        ("rating_missing", F.col("item_rating").isNull() | F.col("item_rating.rating_star").isNull()),
        # A missing array is not a short one (guarded so the result does not depend on ANSI mode).
        (
            "rating_counts_short",
            F.when(F.col("item_rating.rating_count").isNotNull(), F.size(F.col("item_rating.rating_count")) < 6),
        ),
        ("discount_missing", F.col("raw_discount").isNull()),
        ("image_missing", F.col("image").isNull()),
        ("created_after_snapshot", local_date("ctime", utc_offset_hours) > F.col("snapshot_date")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return rows.withColumn("reasons", reasons).drop("_registered")


def bad_row_counts(flagged: DataFrame) -> DataFrame:
    """Per day, listing and broken rule: the number of flagged rows (duplicates counted)."""
    return (
        flagged.select("snapshot_date", "itemid", F.explode("reasons").alias("reason"))
        .groupBy("snapshot_date", "itemid", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_staged_files(snapshots: DataFrame, utc_offset_hours: float = SHOP_UTC_OFFSET_HOURS) -> DataFrame:
    """Shop files whose latest row was staged after the snapshot day ended (in shop-local time)."""
    latest = snapshots.groupBy("snapshot_date", "shopid").agg(F.max("staged_at").alias("staged_at"))
    staged_day = local_date(F.unix_seconds(F.col("staged_at")), utc_offset_hours)
    return latest.where(staged_day > F.col("snapshot_date")).select(
        "snapshot_date",
        "shopid",
        "staged_at",
        F.datediff(staged_day, F.col("snapshot_date")).alias("days_late"),
    )
