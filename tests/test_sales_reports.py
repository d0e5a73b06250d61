"""Hand-worked cases: price periods, rival offers, merged versions, ties between copies, deliveries, and dimension rows."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from builders import SHOP, SHOP_NAME, listing, registry, snapshots, totals_matching
from frames import spark_rows
from shelfstream.operators import cleaning, history, mart, reports
from shelfstream.operators.integrity import integrity_checks
from shelfstream.plans.catalog import Catalog
from shelfstream.schemas import HISTORY_COLUMNS
from shelfstream.session import new_workspace
from shelfstream.sources import files

D = [dt.date(2024, 5, d) for d in (1, 2, 4, 5)]


def catalog(spark, rows):
    return Catalog(spark, None, snapshots=snapshots(spark, rows), totals=totals_matching(spark, rows), registry=registry(spark))


def test_price_periods(spark):
    # Item 1 is cut from 100 to 80 on the second day; item 2 is away on the third day; item 3 never has a price.
    cells = {1: [(5, 100), (9, 80), (12, 80), (12, 80)], 2: [(1, 10), (2, 10), None, (7, 10)], 3: [(1, None)] * 4}
    rows = [listing(D[i], item, *cell) for item, days in cells.items() for i, cell in enumerate(days) if cell]
    cat = catalog(spark, rows)
    got = {(r.itemid, r.from_date): tuple(r)[2:] for r in reports.price_period_sales(cat.normalized, cat.days, cat.facts, cat.last_accepted).collect()}
    assert got == {
        (1, D[0]): (D[1], SHOP, 100.0, 1, 4, 400.0, 4.0, None, None),
        (1, D[1]): (None, SHOP, 80.0, 3, 3, 240.0, 1.0, 100.0, 4.0),
        (2, D[0]): (D[2], SHOP, 10.0, 3, 1, 10.0, 1 / 3, None, None),
        (2, D[3]): (None, SHOP, 10.0, 0, 0, 0.0, None, None, None),
        (3, D[0]): (None, SHOP, None, 4, 0, 0.0, 0.0, None, None),
    }


def test_rival_offers_match_whatever_the_encoding(spark):
    title = "Áo THUN, size 2: áo 🔥"
    rows = [
        (1, 10, title, 5.0), (2, 11, unicodedata.normalize("NFD", "thun áo 2 SIZE"), 4.0), (3, 11, "size thun 2 áo", 4.0), (4, 12, "ao thun size 2", 1.0),
        (5, 10, "🔥!", 1.0), (6, 11, "🔥!", 1.0), (7, 10, None, 1.0), (8, 10, "free", 0.0), (9, 11, "FREE", 3.0), (10, 12, title, None),
    ]
    got = {tuple(r) for r in reports.rival_offers(spark.createDataFrame(rows, "itemid long, shopid long, name string, current_price double")).collect()}
    assert got == {("2 size thun áo", 3, 2, 4.0, 5.0, 2, 11, 0.25), ("free", 2, 2, 0.0, 3.0, 8, 10, None)}


def test_merged_versions(spark):
    rows = [listing(d, 1, 5, 10, image=None) for d in D] + [listing(d, 2, 5 + i // 2, 10) for i, d in enumerate(D)] + [listing(d, 3, 1, 1) for d in (D[0], D[2])]
    cat = catalog(spark, rows)
    daily = history.backfill_history(cat.normalized.withColumn("day", F.col("snapshot_date")), cat.days, [*HISTORY_COLUMNS[:25], "day"]).drop("day")
    assert daily.count() == len(rows)
    merged = history.merge_versions(daily)
    assert spark_rows(merged, HISTORY_COLUMNS) == spark_rows(cat.history, HISTORY_COLUMNS)
    assert spark_rows(history.merge_versions(merged), HISTORY_COLUMNS) == spark_rows(merged, HISTORY_COLUMNS)


def test_ties_between_copies_go_by_column_order(spark):
    better = {"item_rating": {"rating_star": 5.0, "rating_count": [1]}, "liked_count": 1}
    rows = [listing(D[0], 1, 5, 10, liked_count=9), listing(D[0], 1, 5, 10, **better), listing(D[0], 1, 5, 10, item_rating=None, liked_count=99)]
    (kept,) = cleaning.clean_snapshot(snapshots(spark, rows), registry(spark)).collect()
    assert (kept.item_rating.rating_star, kept.liked_count) == (5.0, 1)


def test_staging_times_survive_the_files(spark):
    at = dt.datetime(2024, 5, 1, 2, 3, 4, 567891)
    rows, root = snapshots(spark, [listing(D[0], 1, 1, 1, staged_at=at)]), new_workspace(spark, "test-staged")
    files.stage_snapshot_files(rows, registry(spark), root, with_staged_at=True).count()
    back = files.read_staged(spark, root, D, with_staged_at=True)
    assert spark_rows(back, rows.columns) == spark_rows(rows) and "staged_at" not in files.read_staged(spark, root, D[:1]).columns


def test_sales_view_joins_each_fact_to_its_names(spark):
    cat = catalog(spark, [listing(D[0], 1, 5, 10, raw_discount=20), listing(D[1], 1, 8, 12, name="new name")])
    view = mart.sales_view(cat.facts, *[cat.dimension(n) for n in mart.MART_TABLES[:5]])
    (row,) = view.select("sale_date", "itemid", "shop_name", "name", "discount_rate", "rating_star", "date", "quantity", "revenue").collect()
    assert (*row[:4], float(row[4]), *row[5:]) == (D[0], 1, SHOP_NAME, "item 1", 0.8, 4.5, "2024-05-01", 3, 30.0)


def test_overlaps_are_counted_in_pairs(spark):
    cat = catalog(spark, [listing(d, 1, i, 10) for i, d in enumerate(D)])
    long = cat.history.withColumn("expiration_date", F.lit(dt.date(2024, 6, 1)))  # four versions that all overlap
    dims = {n: cat.dimension(n) for n in mart.MART_TABLES if n != "daily_sale_fact"}
    found = {r.check: r.violations for r in integrity_checks(long, cat.accepted_listings, cat.facts, dims).collect()}
    assert found["no_overlap"] == 6 and found["fact_keys_exist"] == 0
