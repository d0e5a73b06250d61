"""Listings that the collector missed, told apart from delisted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.history import backfill_history
from shelfstream.schemas import HISTORY_COLUMNS, TRACKED


def next_full_day(report: DataFrame, days: DataFrame) -> DataFrame:
    """Per shop and accepted day: the number of the next accepted day on which no listing of the shop is lacking.

    Without such a day it is the number after the last one.
    """
    counted = report.join(F.broadcast(days.select("snapshot_date", "day_idx")), "snapshot_date")
    short = F.coalesce(F.col("distinct_items") < F.col("total_items"), F.lit(False))
    later = Window.partitionBy("shop_id").orderBy("day_idx").rowsBetween(1, Window.unboundedFollowing)
    following = F.coalesce(F.min(F.when(~short, F.col("day_idx"))).over(later), F.max("day_idx").over(later) + 1, F.col("day_idx") + 1)
    return counted.select(F.col("shop_id").alias("shopid"), "day_idx", following.alias("_full_idx"))


def fill_missed_listings(listings: DataFrame, days: DataFrame, report: DataFrame) -> DataFrame:
    """Listings of accepted days, with a copy of a listing's last row (``missed``) for each day on which it was missed.

    A listing was missed if it came back and its shop, that of the last row, had fewer listings than the
    marketplace reported on every accepted day in between.  Other absences stay.
    """
    numbered = F.broadcast(days.select("snapshot_date", "day_idx"))
    by_item = Window.partitionBy("itemid").orderBy("snapshot_date")
    rows = listings.join(numbered, "snapshot_date").withColumn("_next_idx", F.lead("day_idx").over(by_item))
    rows = rows.join(next_full_day(report, days), ["shopid", "day_idx"], "left")
    until = F.when(F.col("_next_idx") <= F.col("_full_idx"), F.col("_next_idx") - 1).otherwise(F.col("day_idx"))
    filled = rows.withColumn("_idx", F.explode(F.sequence("day_idx", until)))
    dates = F.broadcast(days.select(F.col("day_idx").alias("_idx"), F.col("snapshot_date").alias("_date")))
    return filled.join(dates, "_idx").select(F.col("_date").alias("snapshot_date"), *TRACKED, (F.col("_idx") > F.col("day_idx")).alias("missed"))


def repaired_history(listings: DataFrame, days: DataFrame, report: DataFrame) -> DataFrame:
    """The history over the filled snapshots; ``missed_days`` counts the accepted days of a version on which it was filled in."""
    by_item = Window.partitionBy("itemid")
    so_far, all_missed = F.count_if("missed").over(by_item.orderBy("snapshot_date")), F.count_if("missed").over(by_item)
    filled = fill_missed_listings(listings, days, report).select("*", so_far.alias("_before"), all_missed.alias("_missed"))
    # A filled day never starts a version, so the count at a version's first day is that of the days before it.
    history = backfill_history(filled, days, first=("_before", "_missed"))
    next_before = F.lead("_before").over(by_item.orderBy("start_date"))
    return history.select(*HISTORY_COLUMNS, (F.coalesce(next_before, "_missed") - F.col("_before")).alias("missed_days"))
