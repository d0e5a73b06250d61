"""Named jobs that write tables, each runnable as ``(spark, data_dir)``.

Every job writes into a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``; see :func:`shelfstream.session.new_workspace`) and returns what
it wrote, read back from storage.  Jobs that continue from an earlier state (a daily load,
a replay) first build that state from the tables with the one-pass backfill, exactly as a
team would bootstrap a warehouse before switching to daily loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions import sale_date
from shelfstream.operators import pages, quality
from shelfstream.operators.cleaning import clean_snapshot
from shelfstream.operators.normalize import normalize_listings
from shelfstream.plans import warehouse as wh_mod
from shelfstream.plans.catalog import Catalog
from shelfstream.plans.shop_store import ShopStore
from shelfstream.plans.store import SalesStore
from shelfstream.plans.warehouse import Warehouse
from shelfstream.session import new_workspace
from shelfstream.sources import files, tables


def pending_days(days: DataFrame, time_dim: DataFrame, lag_days: int = 1) -> DataFrame:
    """Accepted days whose reporting day has no row in the mart's time dimension yet."""
    loaded = time_dim.select(F.to_date("date").alias("sale_date"))
    todo = days.select("snapshot_date", sale_date("snapshot_date", lag_days).alias("sale_date"))
    return todo.join(loaded, "sale_date", "left_anti").select("snapshot_date", "sale_date")


# ---- building blocks ----------------------------------------------------------------------

def seed_warehouse(cat: Catalog, root: str, until=None, with_mart: bool = True) -> Warehouse:
    """Persist the history (and mart) of all accepted days up to ``until`` built in one pass."""
    wh = Warehouse(cat.spark, root)
    days = [d for d in cat.accepted_dates if until is None or d <= until]
    if not days:
        return wh
    history = cat.history_until(days[-1])
    wh_mod.seed_history(wh, history, days)
    if with_mart:
        day_rows = cat.days.where(F.col("snapshot_date") <= F.lit(days[-1]))
        wh_mod.build_mart(wh, wh.history(days[-1]), day_rows, cat.baseline_date, cat.lag_days, report_sizes=False)
    return wh


def replay(cat: Catalog, root: str, end_day=None) -> DataFrame:
    """Load, oldest first, every accepted day up to ``end_day`` whose reporting day the mart lacks.

    Pending days are found from the mart's time dimension, so a replay stopped part way
    resumes at the first pending day.  Returns one row per day loaded by this call.
    """
    wh = Warehouse(cat.spark, root)
    td = wh.loaded_reporting_days()
    days = cat.days if end_day is None else cat.days.where(F.col("snapshot_date") <= F.lit(end_day))
    todo = days.select("snapshot_date") if td is None else pending_days(days, td, cat.lag_days)
    results = []
    for (d,) in sorted(todo.select("snapshot_date").collect()):
        facts = wh_mod.load_day(
            cat.spark, root, cat.snapshots, cat.totals, cat.registry, d, cat.threshold, cat.utc_offset_hours, cat.lag_days
        )
        agg = facts.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("revenue")).first()
        results.append((d, agg[0], agg[1] or 0, agg[2] or 0.0))
    return cat.spark.createDataFrame(results, "snapshot_date date, facts bigint, quantity bigint, revenue double")


def fold_history(cat: Catalog, root: str) -> Warehouse:
    """History built by applying accepted days one at a time; each step is persisted before the next.

    Days already recorded in the warehouse's load log are skipped, so a restart continues
    after the last persisted step.
    """
    wh = Warehouse(cat.spark, root)
    done = set(wh.loaded_days())
    for d in cat.accepted_dates:
        if d in done:
            continue
        wh_mod.apply_day(wh, cat.snapshots, cat.registry, d, cat.utc_offset_hours, cat.lag_days, with_mart=False)
    return wh


# ---- named jobs ---------------------------------------------------------------------------

def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First accepted day to a new history: one open version per listing (history replaced)."""
    cat = Catalog(spark, data_dir)
    wh = Warehouse(spark, new_workspace(spark, "initial-load"))
    for d in cat.accepted_dates[:1]:
        wh_mod.apply_day(wh, cat.snapshots, cat.registry, d, cat.utc_offset_hours, with_mart=False)
    return wh.history()


def incremental_load(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """One accepted day (default: the latest) merged into the stored history of the days before it."""
    cat = Catalog(spark, data_dir)
    d = day or cat.last_accepted
    if d is None:
        return wh_mod.empty_history(spark)
    wh = seed_warehouse(cat, new_workspace(spark, "incremental-load"), until=d - dt.timedelta(days=1), with_mart=False)
    wh_mod.apply_day(wh, cat.snapshots, cat.registry, d, cat.utc_offset_hours, with_mart=False)
    return wh.history(d)


def load_day(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The daily run for one day (default: the latest accepted) on a warehouse holding the days before it."""
    cat = Catalog(spark, data_dir)
    d = day or cat.last_accepted
    if d is None:
        return spark.createDataFrame([], wh_mod.sales_fact_schema())
    root = new_workspace(spark, "load-day")
    seed_warehouse(cat, root, until=d - dt.timedelta(days=1))
    return wh_mod.load_day(spark, root, cat.snapshots, cat.totals, cat.registry, d, cat.threshold, cat.utc_offset_hours, cat.lag_days)


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema from the full history; one row per table with its size."""
    cat = Catalog(spark, data_dir)
    wh = Warehouse(spark, new_workspace(spark, "mart"))
    return wh_mod.build_mart(wh, cat.history, cat.days, cat.baseline_date, cat.lag_days)


def replay_pending_days(spark: SparkSession, data_dir: str, loaded_until=None, end_day=None) -> DataFrame:
    """Resume a replay: the warehouse holds the first half of the accepted days; load the rest up to the end."""
    cat = Catalog(spark, data_dir)
    days = cat.accepted_dates
    root = new_workspace(spark, "replay")
    if days:
        seed_warehouse(cat, root, until=loaded_until or days[(len(days) - 1) // 2])
    return replay(cat, root, end_day or cat.last_accepted)


def daily_fold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history built day by day, each step reading the previous step's stored history."""
    cat = Catalog(spark, data_dir)
    return fold_history(cat, new_workspace(spark, "fold")).history()


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log after loading every accepted day one at a time.

    The first day is the initial load (versions opened, no change summary); every later day
    is an incremental load recording its versions opened and its change summary (changed
    rows, expirations, inserts, net new listings), as the daily load wrote them.
    """
    cat = Catalog(spark, data_dir)
    return fold_history(cat, new_workspace(spark, "load-log")).load_log()


def load_captured_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales found by loading the captured days on top of the accepted ones.

    As in a replay by hand, captured days pass no gate.  Their rows are staged as one file per shop and day
    and read back; captures that are set aside are counted next to these files.
    """
    cat, store = Catalog(spark, data_dir), SalesStore(spark, new_workspace(spark, "captured-sales"))
    captures, staged = tables.page_captures(spark, data_dir), new_workspace(spark, "captured")
    pages.capture_counts(captures).write.parquet(f"{staged}-counts")
    rows = pages.snapshot_from_captures(captures, cat.registry).where("itemid is not null")
    written = _materialise(spark, files.stage_snapshot_files(rows, cat.registry, staged), f"{staged}-files")
    days = sorted(r[0] for r in written.select("snapshot_date").distinct().collect())
    store.take_over(cat.history, cat.accepted_dates)
    for day in days:
        found = files.read_staged(spark, staged, [day]).withColumn("staged_at", F.lit(None).cast("timestamp"))
        store.load_day(day, normalize_listings(clean_snapshot(found, cat.registry), cat.utc_offset_hours))
    sold = F.col("sale_date").isin([d - dt.timedelta(days=cat.lag_days) for d in days])
    return store.table("daily_sale_fact").where(sold).select("sale_date", "itemid", "shopid", "rule", "quantity", "price_unit", "revenue")


def load_complete_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every shop from the days on which it was complete: earlier days loaded together, the latest by a daily run on what they left."""
    cat, store = Catalog(spark, data_dir), ShopStore(spark, new_workspace(spark, "shops"))
    days = quality.report_days(cat.totals)
    last = F.lit(days[-1] if len(days) > 1 else None).cast("date")
    earlier = F.coalesce(F.col("snapshot_date") < last, F.lit(True))
    store.start(cat.snapshots.where(earlier), cat.totals.where(earlier), cat.registry)
    if len(days) > 1:
        store.load_day(days[-1], cat.snapshots, cat.totals, cat.registry)
    return store.facts()


def write_report_csv(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """A day's completeness report (default: the latest snapshot day) written as CSV and read back."""
    cat = Catalog(spark, data_dir)
    d = day or max(r[0] for r in cat.totals.select("snapshot_date").distinct().collect())
    path = new_workspace(spark, "report") + f"/snapshot_date={d}"
    files.write_report_csv(cat.report.where(F.col("snapshot_date") == F.lit(d)), path)
    return files.read_report_csv(spark, path)


def stage_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered shop's daily rows staged as one JSON file per day and shop."""
    cat = Catalog(spark, data_dir)
    root = new_workspace(spark, "staged")
    written = files.stage_snapshot_files(cat.snapshots, cat.registry, root)
    return _materialise(spark, written, root + "/_manifest")


def compact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's staged rows of registered shops rewritten into one columnar partition."""
    cat = Catalog(spark, data_dir)
    out = new_workspace(spark, "compacted")
    files.compact_snapshot(cat.snapshots, cat.registry, out)
    back = spark.read.parquet(out)
    return back.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("shopid").alias("shops")
    )


def replicate_partition(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Stage the tables' files, then copy one day (default: the latest snapshot day) to a replica."""
    cat = Catalog(spark, data_dir)
    src = new_workspace(spark, "staged")
    _materialise(spark, files.stage_snapshot_files(cat.snapshots, cat.registry, src), src + "/_manifest").count()
    d = day or max(r[0] for r in cat.snapshots.select("snapshot_date").distinct().collect())
    dst = new_workspace(spark, "replica")
    _materialise(spark, files.replicate_day(spark, src, dst, d), dst + "/_manifest").count()
    back = spark.read.schema(files.STAGED_ITEM).option("mode", "FAILFAST").json(f"{dst}/{d.year}/{d.month}/{d.day}/*.json")
    shop = files.staged_shop(F.col("_metadata.file_path"))
    return back.groupBy(shop.alias("shop_name")).agg(F.count(F.lit(1)).alias("rows"))


def _materialise(spark: SparkSession, written: DataFrame, manifest: str) -> DataFrame:
    """Run a file-writing plan once and keep its per-file results as a small Parquet manifest."""
    written.write.mode("overwrite").parquet(manifest)
    return spark.read.parquet(manifest)

