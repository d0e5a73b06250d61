"""The derived tables of one data folder, built lazily and shared by the named queries.

``Catalog(spark, data_dir)`` reads ``listing_snapshots``, ``crawl_totals`` and
``shop_registry`` from ``data_dir`` (or takes them as DataFrames) and exposes the chain

    snapshots -> completeness report -> gate -> accepted days
              -> cleaned, normalised listings -> type-2 history -> sales facts -> dimensions

Only two small, bounded values are computed eagerly: the list of accepted days (one entry
per calendar day) and, from it, the baseline day.  Everything else stays a lazy plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions import SHOP_UTC_OFFSET_HOURS
from shelfstream.operators import cleaning, history, mart, normalize, quality, reports, sales
from shelfstream.session import new_workspace
from shelfstream.sources import tables


class Catalog:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        threshold: float = 0.99,
        utc_offset_hours: float = SHOP_UTC_OFFSET_HOURS,
        lag_days: int = 1,
        snapshots: DataFrame | None = None,
        totals: DataFrame | None = None,
        registry: DataFrame | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.threshold = threshold
        self.utc_offset_hours = utc_offset_hours
        self.lag_days = lag_days
        self._snapshots = snapshots
        self._totals = totals
        self._registry = registry

    # ---- inputs -------------------------------------------------------------------------
    @cached_property
    def snapshots(self) -> DataFrame:
        if self._snapshots is not None:
            return self._snapshots
        return tables.listing_snapshots(self.spark, self.data_dir)

    @cached_property
    def totals(self) -> DataFrame:
        if self._totals is not None:
            return self._totals
        return tables.crawl_totals(self.spark, self.data_dir)

    @cached_property
    def registry(self) -> DataFrame:
        if self._registry is not None:
            return self._registry
        return tables.shop_registry(self.spark, self.data_dir)

    # ---- completeness -------------------------------------------------------------------
    @cached_property
    def report(self) -> DataFrame:
        return quality.reconcile_counts(self.snapshots, self.totals, self.registry, self.threshold)

    @cached_property
    def gate(self) -> DataFrame:
        """Accepted days; built from row counts only (the gate needs no distinct counts)."""
        lean = quality.reconcile_counts(self.snapshots, self.totals, self.registry, self.threshold, with_distinct=False)
        return quality.completeness_gate(lean)

    @cached_property
    def accepted_dates(self) -> list:
        """Accepted snapshot days in order (one entry per calendar day)."""
        return sorted(r[0] for r in self.gate.where("accepted").select("snapshot_date").collect())

    @property
    def last_accepted(self):
        """The latest accepted day, or None."""
        return self.accepted_dates[-1] if self.accepted_dates else None

    @cached_property
    def days(self) -> DataFrame:
        """Accepted days numbered in date order, as a small relation built in the JVM."""
        dates = self.accepted_dates
        if not dates:
            return self.spark.range(0).select(
                F.lit(None).cast("date").alias("snapshot_date"), F.lit(None).cast("int").alias("day_idx")
            )
        exploded = self.spark.range(1).select(F.posexplode(F.array(*[F.lit(d) for d in dates])))
        return exploded.select(F.col("col").alias("snapshot_date"), (F.col("pos") + 1).cast("int").alias("day_idx"))

    @property
    def baseline_date(self):
        return self.accepted_dates[0] if self.accepted_dates else None

    # ---- listings and history -----------------------------------------------------------
    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.clean_snapshot(self.snapshots, self.registry)

    @cached_property
    def normalized(self) -> DataFrame:
        """Cleaned, normalised listings of every snapshot day (accepted or not)."""
        return normalize.normalize_listings(self.cleaned, self.utc_offset_hours)

    @cached_property
    def accepted_listings(self) -> DataFrame:
        """Cleaned, normalised listings of accepted days only."""
        return self.normalized.join(F.broadcast(self.days.select("snapshot_date")), "snapshot_date", "left_semi")

    def history_until(self, last_day=None) -> DataFrame:
        """History over accepted days up to ``last_day`` (all of them when None)."""
        days = self.days if last_day is None else self.days.where(F.col("snapshot_date") <= F.lit(last_day))
        return history.backfill_history(self.normalized, days)

    def history_until_before(self, day) -> DataFrame:
        """History over accepted days strictly before ``day``."""
        days = self.days.where(F.col("snapshot_date") < F.lit(day))
        return history.backfill_history(self.normalized, days)

    @cached_property
    def history(self) -> DataFrame:
        return self.history_until(None)

    def with_stored_history(self) -> Catalog:
        """This catalogue after writing its history once, for queries that would otherwise build it several times."""
        path = f"{new_workspace(self.spark, 'history')}/versions"
        self.history.write.parquet(path)
        self.history = self.spark.read.parquet(path)
        return self

    # ---- sales and mart -----------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        return sales.daily_sales(self.history, self.baseline_date, self.lag_days)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Facts with the opening version's ``create_time`` and the pricing version's ``discount``."""
        return sales.sale_rows(self.history, self.baseline_date, self.lag_days)

    @cached_property
    def classified(self) -> DataFrame:
        return sales.classify_sales(self.history, self.baseline_date)

    def dimension(self, name: str) -> DataFrame:
        if name == "time_dim":
            return mart.time_dim(self.days, self.lag_days)
        return mart.dimension(self.history, name)

    @cached_property
    def shop_report(self) -> DataFrame:
        return reports.daily_shop_report(self.facts, self.registry)
