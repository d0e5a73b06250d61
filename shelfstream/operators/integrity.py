"""Invariant checks of the listing history and the mart; every count is expected to be 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.mart import missing_keys
from shelfstream.operators.reports import with_day_range
from shelfstream.schemas import CURRENT, TRACKED


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")


def integrity_checks(
    history: DataFrame, listings: DataFrame, facts: DataFrame, dims: dict[str, DataFrame]
) -> DataFrame:
    """One row per check: ``one_current``, ``no_overlap``, ``valid_interval``, ``matches_snapshot``, ``fact_keys_exist``.

    ``listings`` are the cleaned, normalised rows of the accepted days.  Overlaps are
    counted in pairs, each version against the expiry dates of the listing's earlier ones (at most one a day).
    """
    one_current = history.groupBy("itemid").agg(F.count_if(F.col("current_flag") == CURRENT).alias("n")).where(
        F.col("n") > 1
    )
    w = Window.partitionBy("itemid").orderBy("start_date", "expiration_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = history.select("start_date", F.collect_list("expiration_date").over(w).alias("_ends"))
    overlap = earlier.select(F.explode(F.filter("_ends", lambda end: end > F.col("start_date"))))
    invalid = history.where(~(F.col("start_date") < F.col("expiration_date")))

    days = listings.select("snapshot_date").distinct()
    numbered = days.select("snapshot_date", F.dense_rank().over(Window.orderBy("snapshot_date")).alias("day_idx"))
    attrs = F.struct(*[F.col(c) for c in TRACKED])
    # Each version is expanded to the accepted days it is valid on (an equi-join, no range join).
    valid_on = (
        with_day_range(history, numbered)
        .select("itemid", attrs.alias("_h"), F.explode(F.sequence("_start_idx", F.col("_end_idx") - 1)).alias("day_idx"))
        .join(F.broadcast(numbered), "day_idx")
        .select("snapshot_date", "itemid", "_h")
    )
    snap = listings.select("snapshot_date", "itemid", attrs.alias("_s"))
    mismatch = valid_on.join(snap, ["snapshot_date", "itemid"], "full").where(
        F.col("_h").isNull() | F.col("_s").isNull() | ~F.col("_h").eqNullSafe(F.col("_s"))
    )
    return (
        _count(one_current, "one_current")
        .unionByName(_count(overlap, "no_overlap"))
        .unionByName(_count(invalid, "valid_interval"))
        .unionByName(_count(mismatch, "matches_snapshot"))
        .unionByName(_count(missing_keys(facts, dims), "fact_keys_exist"))
    )
