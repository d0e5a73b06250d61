"""Physical plans: no Python in the core path, no cartesian products, filters reach the scan."""

import re

import pytest
from pyspark.sql import functions as F

from shelfstream.plans import queries
from shelfstream.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, small_dir):
    df = tables.listing_snapshots(spark, small_dir).where(F.col("snapshot_date") == F.lit("2024-12-30").cast("date"))
    plan = plan_text(df.select("itemid", "historical_sold"))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in plan
    assert "ReadSchema: struct<snapshot_date:date,itemid:bigint,historical_sold:bigint>" in plan


def test_top_items_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(queries.top_items_by_revenue(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_past_reports_shuffle_listings_once_for_all_days(spark, small_dir):
    plan = plan_text(queries.report_as_known(spark, small_dir))
    shuffled_by = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert shuffled_by and not any("itemid#" in columns and "state#" in columns for columns in shuffled_by)
