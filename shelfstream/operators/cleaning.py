"""Staged listing rows -> rows fit for the listing history.

The collector's rows carry the shop name as printed in each file, may belong to shops that
are not registered, and may repeat a listing when a failed page was re-served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.schemas import SNAPSHOT_COLUMNS


def registry_names(registry: DataFrame) -> DataFrame:
    """The registry as a lookup ``(shopid, registry_name)``."""
    return registry.select(F.col("shop_id").alias("shopid"), F.col("name").alias("registry_name"))


def tag_shop(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of registered shops only, with ``shop_name`` replaced by the registry name.

    Duplicates are kept.  The registry is a per-shop table, broadcast behind a size check.
    """
    lookup = registry_names(registry)
    cols = [F.col("registry_name").alias("shop_name") if c == "shop_name" else F.col(c) for c in rows.columns]
    return rows.join(lookup, "shopid", "inner").select(*cols)


def registered_only(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows whose shopid is registered, shop name as printed, duplicates kept."""
    lookup = registry_names(registry).select("shopid")
    return rows.join(lookup, "shopid", "left_semi").select(*rows.columns)


def dedupe_listings(rows: DataFrame, keys: tuple[str, ...] = ("snapshot_date", "itemid")) -> DataFrame:
    """One row per listing and day: highest ``historical_sold``, then lowest ``stock``, then latest ``staged_at``.

    Exact copies are removed first with a hash aggregate that combines them before the
    shuffle, so a listing repeated a huge number of times never reaches one task whole.  The
    remaining rows are shuffled by ``itemid`` and sorted once by (listing, day, pick order);
    ``row_number`` keeps the first.  Rows still tied after the three rules are ordered by
    their other columns (in table order, largest value first, nulls last), so the pick never
    depends on row order.  The output stays partitioned by ``itemid`` and sorted by
    (``itemid``, ``snapshot_date``), which per-listing windows over days reuse without another
    shuffle or sort.
    """
    return pick_listings(distinct_rows(rows), keys)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows without exact copies, partitioned by listing."""
    return rows.dropDuplicates().repartition("itemid")


def pick_listings(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The row of each key that :func:`dedupe_listings` keeps, from rows that are partitioned by listing already."""
    others = [c for c in rows.columns if c not in keys]
    order = [
        F.col("historical_sold").desc_nulls_last(),
        F.col("stock").asc_nulls_last(),
        F.col("staged_at").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in others],
    ]
    w = Window.partitionBy("itemid", *[k for k in keys if k != "itemid"]).orderBy(*order)
    return rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def clean_snapshot(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered shops only, registry shop names, one row per listing and day; text unchanged."""
    cols = [c for c in SNAPSHOT_COLUMNS if c in snapshots.columns]
    return dedupe_listings(tag_shop(snapshots.select(*cols), registry))


def cleaning_counts(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Per snapshot day: rows dropped as duplicates and rows of unregistered shops."""
    lookup = registry_names(registry)
    tagged = snapshots.select("snapshot_date", "shopid", "itemid").join(lookup, "shopid", "left")
    per_listing = tagged.groupBy("snapshot_date", "itemid").agg(
        F.count_if(F.col("registry_name").isNotNull()).alias("reg_rows"),
        F.count_if(F.col("registry_name").isNull()).alias("unreg_rows"),
    )
    return per_listing.groupBy("snapshot_date").agg(
        F.sum(F.greatest(F.col("reg_rows") - 1, F.lit(0))).alias("duplicate_rows_dropped"),
        F.sum("unreg_rows").alias("unregistered_rows"),
    )
