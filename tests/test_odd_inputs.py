"""Inputs that once lost rows or failed: odd shop names, late files, tiny percentages, no accepted day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfstream.functions.columns import coverage_percentage
from shelfstream.plans import jobs
from shelfstream.plans.catalog import Catalog
from shelfstream.sources import files
from shelfstream.sources.tables import crawl_totals, listing_snapshots, page_captures, shop_registry
from shelfstream.streaming.jobs import totals_stream

NAMES = ["_dd", ".hidden", "c+c", "c c", "a%2Fb", "é_ü"]


def test_staged_files_keep_rows_of_every_shop_name(spark, small_dir, tmp_path):
    registry = spark.createDataFrame([(i, n, dt.date(2024, 1, 1)) for i, n in enumerate(NAMES)], "shop_id bigint, name string, registered_on date")
    day = dt.date(2024, 12, 24)
    rows = listing_snapshots(spark, small_dir).where(F.col("snapshot_date") == F.lit(day)).limit(60).withColumn("shopid", F.pmod("itemid", F.lit(len(NAMES))))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    written = {r.shop_name: r.rows for r in files.stage_snapshot_files(rows, registry, str(tmp_path / "a")).collect()}
    read = {r.shop_name: r["count"] for r in files.read_staged(spark, str(tmp_path / "a")).groupBy("shop_name").count().collect()}
    assert read == written and sum(read.values()) == 60
    copied = files.replicate_day(spark, str(tmp_path / "a"), str(tmp_path / "b"), day).collect()
    again = files.read_staged(spark, str(tmp_path / "b")).groupBy("shop_name").count().collect()
    assert len(copied) == len(written) and {r.shop_name: r["count"] for r in again} == written


def test_streams_take_very_late_files(spark, small_dir, tmp_path):
    totals = crawl_totals(spark, small_dir).coalesce(1)
    folder = tmp_path / "in"
    for age in (0, 400):
        totals.write.mode("append").parquet(str(folder))
        for f in folder.glob("*.parquet"):
            if f.stat().st_mtime > 1e9 and age:
                os.utime(f, (f.stat().st_mtime - 86400 * age,) * 2)
                break
    seen = []
    query = totals_stream(spark, str(folder)).writeStream.foreachBatch(lambda b, _: seen.append(b.count())).trigger(availableNow=True)
    query.option("checkpointLocation", str(tmp_path / "state")).start().awaitTermination()
    assert sum(seen) == 2 * totals.count()


@pytest.mark.parametrize("crawled,total", [(1, 3_000_000), (1, 1), (2, 3), (-5, 1), (10**12, 7), (10**9, 1), (1, 10**9)])
def test_percentages_have_every_digit(spark, crawled, total):
    got = spark.range(1).select(coverage_percentage(F.lit(crawled).cast("bigint"), F.lit(total).cast("bigint")).alias("c")).first().c
    assert float(got[:-1]) == crawled * 100 / total and "E" not in got and "." in got


def test_loads_without_an_accepted_day_are_empty(spark, odd_dir):
    if Catalog(spark, odd_dir).accepted_dates:
        pytest.skip("the odd-rows tables have an accepted day")
    for job in (jobs.initial_load, jobs.incremental_load, jobs.load_day, jobs.replay_pending_days, jobs.daily_fold_history):
        assert job(spark, odd_dir).count() == 0
    assert {r.row_count for r in jobs.build_mart(spark, odd_dir).collect()} == {0}
