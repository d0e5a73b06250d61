"""Reports as they stood on past days, missed listings, and sales spread over calendar days, on small made-up catalogues."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import listing, registry, snapshots
from frames import spark_rows
from shelfstream.operators import reports
from shelfstream.operators.known import report_as_known
from shelfstream.operators.repair import fill_missed_listings, repaired_history
from shelfstream.plans.catalog import Catalog
from shelfstream.schemas import CRAWL_TOTAL, HISTORY_COLUMNS

DAYS = [dt.date(2024, 5, d) for d in range(1, 8)]
SHOPS = ((1, "one"), (2, "two"))


def row(day, item, sold, shop=1, late=0, **over):
    staged = dt.datetime(day.year, day.month, day.day, 2) + dt.timedelta(days=late)
    return listing(day, item, sold, 10 * item, shopid=shop, shop_name=dict(SHOPS)[shop], staged_at=staged, **over)


def catalog(spark, rows, totals, shops=SHOPS):
    return Catalog(spark, None, snapshots=snapshots(spark, rows), totals=spark.createDataFrame([(d, s, dict(SHOPS)[s], n) for d, s, n in totals], CRAWL_TOTAL), registry=registry(spark, shops))


@pytest.mark.parametrize("seed", [2])
def test_report_as_known_equals_the_report_on_what_was_known(spark, seed):
    draw = random.Random(seed)
    #: Days by which the files of a shop and day are late.
    late = {(DAYS[1], 2): 2, (DAYS[3], 1): 1, (DAYS[4], 2): 1}
    rows, totals = [], []
    for day in DAYS:
        for shop, _ in SHOPS:
            items = [i for i in range(1, 9) if i % 2 == shop % 2 and draw.random() < 0.8] or [shop]
            totals.append((day, shop, len(items)))
            rows += [row(day, i, (day.day + i) * draw.choice([2, 2, 3]), shop, late.get((day, shop), 0), ctime=1714700000) for i in items]
    cat = catalog(spark, rows, totals)
    got = spark_rows(report_as_known(cat.snapshots, cat.totals, cat.registry))
    staged, want = F.to_date(F.col("staged_at") + F.expr("interval 7 hours")), []
    final = {tuple(r) for r in cat.shop_report.drop("shop_name").collect()}
    for day in DAYS:
        then = Catalog(spark, None, snapshots=cat.snapshots.where(staged <= F.lit(day)), totals=cat.totals.where(F.col("snapshot_date") <= F.lit(day)), registry=cat.registry)
        want += [(day.isoformat(), r[0].isoformat(), *map(float, r[1:]), tuple(r) not in final) for r in then.shop_report.drop("shop_name").collect()]
    assert got == sorted(want, key=lambda r: tuple((1, repr(x)) for x in r))
    assert {r[-1] for r in got} == {True, False}


def test_report_as_known_without_rows(spark):
    cat = catalog(spark, [], [])
    assert report_as_known(cat.snapshots, cat.totals, cat.registry).count() == 0


def test_missed_listings_are_carried_and_delisted_ones_are_not(spark):
    # 100 listings a shop, so that one may be lacking on an accepted day.  Shop 1 is short on days 2, 3 and 5, shop 2 never.
    rows = [row(d, 1000 + 100 * s + i, 5, s) for d in DAYS[:5] for s in (1, 2) for i in range(100)]
    gone = {(DAYS[1], 1100), (DAYS[2], 1100), (DAYS[2], 1200), (DAYS[4], 1101)}
    rows = [r for r in rows if (r[0], r[1]) not in gone]
    totals = [(d, s, 99 if s == 2 and d == DAYS[2] else 100) for d in DAYS[:5] for s in (1, 2)]
    cat = catalog(spark, rows, totals)
    assert cat.accepted_dates == DAYS[:5]
    filled = fill_missed_listings(cat.normalized, cat.days, cat.report)
    assert spark_rows(filled.where("missed").select("snapshot_date", "itemid")) == [("2024-05-02", 1100.0), ("2024-05-03", 1100.0)]
    history = repaired_history(cat.normalized, cat.days, cat.report)
    mine = {(r.itemid, r.start_date): (r.expiration_date, r.missed_days) for r in history.where("itemid in (1100, 1101, 1200)").collect()}
    open_end = dt.date(2999, 12, 31)
    assert mine == {
        (1100, DAYS[0]): (open_end, 2),
        (1101, DAYS[0]): (DAYS[4], 0),
        (1200, DAYS[0]): (DAYS[2], 0),
        (1200, DAYS[3]): (open_end, 0),
    }
    full = cat.report.withColumn("distinct_items", F.col("total_items"))
    assert spark_rows(repaired_history(cat.normalized, cat.days, full), HISTORY_COLUMNS) == spark_rows(cat.history, HISTORY_COLUMNS)


def test_sales_are_spread_over_the_days_since_the_counter_was_read(spark):
    # Day 3 is rejected, so item 1's sale of day 4 covers two days; item 2 is away on day 2; item 3 was created on day 4 and seen on day 6.
    created = int(dt.datetime(2024, 5, 4, 12).timestamp())
    sold = {1: {1: 10, 2: 10, 4: 14, 5: 14, 6: 14}, 2: {1: 5, 4: 11, 5: 11, 6: 10}, 3: {6: 6}}
    rows = [row(DAYS[d - 1], i, n, **({"ctime": created} if i == 3 else {})) for i, by_day in sold.items() for d, n in by_day.items()]
    totals = [(DAYS[d - 1], 1, n) for d, n in ((1, 2), (2, 1), (3, 9), (4, 2), (5, 2), (6, 3))]
    cat = catalog(spark, rows, totals, SHOPS[:1])
    got = {r.calendar_date.day: (r.quantity, r.revenue, r.loaded) for r in reports.calendar_day_sales(cat.fact_rows, cat.days).collect()}
    assert got == {
        1: (2.0, 40.0, True),
        2: (2 + 2.0, 20 + 40.0, False),
        3: (2 + 2.0, 20 + 40.0, True),
        4: (3.0, 90.0, True),
        5: (3 - 1.0, 90 - 20.0, True),
    }
    assert sum(q for q, _, _ in got.values()) == cat.facts.agg(F.sum("quantity")).first()[0]
