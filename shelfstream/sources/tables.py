"""Readers for the project's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Reads are lazy; Catalyst prunes the
columns a query uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_SNAPSHOTS = "listing_snapshots"
CRAWL_TOTALS = "crawl_totals"
SHOP_REGISTRY = "shop_registry"
PAGE_CAPTURES = "page_captures"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan one table; ``fmt`` and ``options`` pass through to Spark's reader."""
    return spark.read.format(fmt).options(**options).load(table_path(data_dir, name))


def listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_SNAPSHOTS)


def crawl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRAWL_TOTALS)


def shop_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOP_REGISTRY)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGE_CAPTURES)
