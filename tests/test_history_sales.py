"""The type-2 history and the sales rules on a hand-worked three-day case.

Cells are sold counter / price.  D1 is the first accepted day.  Item 4 was created on D2,
the others before D1.

item  D1        D2        D3        versions  facts
1     10/100    10/100    10/100    1         none (unchanged)
2     10/100    13/80     15/80     3         D2: 3 x 100 (old price), D3: 2 x 80
3     20/50     -         26/60     2         D3: 6 x 60 (relisted, new price)
4     -         4/70      4/70      1         D2: 4 x 70 (launched)
5     -         900/30    901/30    2         D3: 1 x 30 (preexisting, then changed)
6     8/40      7/40      -         2         D2: -1 x 40 (falling counter), then delisted
7     5/10      5/12      5/12      2         none (price change only)
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import listing, registry, snapshots, totals_matching
from shelfstream.operators import history as hist
from shelfstream.operators import sales
from shelfstream.plans.catalog import Catalog

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
D2_CTIME = 1709312400 + 3600  # 2024-03-02 01:00 in UTC+7

CELLS = {
    1: {D1: (10, 100), D2: (10, 100), D3: (10, 100)},
    2: {D1: (10, 100), D2: (13, 80), D3: (15, 80)},
    3: {D1: (20, 50), D3: (26, 60)},
    4: {D2: (4, 70), D3: (4, 70)},
    5: {D2: (900, 30), D3: (901, 30)},
    6: {D1: (8, 40), D2: (7, 40)},
    7: {D1: (5, 10), D2: (5, 12), D3: (5, 12)},
}


def rows():
    out = []
    for item, days in CELLS.items():
        for day, (sold, price) in days.items():
            extra = {"ctime": D2_CTIME} if item == 4 else {}
            out.append(listing(day, item, sold, price, **extra))
    return out


@pytest.fixture(scope="module")
def catalog(spark):
    r = rows()
    return make_catalog(spark, r)


def make_catalog(spark, r, totals_rows=None):
    return Catalog(
        spark,
        None,
        snapshots=snapshots(spark, r),
        totals=totals_matching(spark, totals_rows if totals_rows is not None else r),
        registry=registry(spark),
    )


def test_versions(catalog):
    h = catalog.history.collect()
    assert len(h) == 13
    assert sum(1 for v in h if v.current_flag == "Current") == 6
    per_item = {}
    for v in h:
        per_item[v.itemid] = per_item.get(v.itemid, 0) + 1
    assert per_item == {1: 1, 2: 3, 3: 2, 4: 1, 5: 2, 6: 2, 7: 2}


def test_facts(catalog):
    facts = {(f.itemid, f.sale_date): (f.rule, f.quantity, f.price_unit) for f in catalog.facts.collect()}
    def day(d):
        return d - dt.timedelta(days=1)

    assert facts == {
        (2, day(D2)): ("changed", 3, 100.0),
        (2, day(D3)): ("changed", 2, 80.0),
        (3, day(D3)): ("relisted", 6, 60.0),
        (4, day(D2)): ("launched", 4, 70.0),
        (5, day(D3)): ("changed", 1, 30.0),
        (6, day(D2)): ("changed", -1, 40.0),
    }
    revenue = {r[0]: r[1] for r in catalog.facts.groupBy("sale_date").agg(F.sum("revenue")).collect()}
    assert revenue == {day(D2): 540.0, day(D3): 550.0}


def test_rules_without_facts(catalog):
    rules = {(r.itemid, r.start_date): r.rule for r in catalog.classified.collect()}
    assert rules[(5, D2)] == "preexisting"
    assert rules[(1, D1)] == "baseline"
    assert rules[(7, D2)] == "changed"


def test_day_by_day_merge_equals_backfill_and_change_summary(catalog):
    listings = catalog.accepted_listings
    first = listings.where(F.col("snapshot_date") == D1).drop("snapshot_date")
    h = hist.open_versions(first, D1)
    summaries = {}
    for d in (D2, D3):
        day_rows = listings.where(F.col("snapshot_date") == d).drop("snapshot_date")
        diff = hist.snapshot_diff(day_rows, hist.current_versions(h))
        summaries[d] = tuple(hist.change_summary(diff).first())
        _, h = hist.incremental_merge(h, day_rows, d)
        h = h.cache()
    got = sorted(tuple(r) for r in h.collect())
    want = sorted(tuple(r) for r in catalog.history.collect())
    assert got == want
    assert summaries[D2] == (9, 4, 5, 1)
    assert summaries[D3] == (6, 3, 3, 0)


def test_null_attribute_is_stable_when_null_safe(spark):
    r = [listing(d, 1, 5, 10, shop_rating=None) for d in (D1, D2, D3)]
    cat = make_catalog(spark, r)
    assert cat.history.count() == 1
    prior = hist.open_versions(cat.accepted_listings.where(F.col("snapshot_date") == D1).drop("snapshot_date"), D1)
    day2 = cat.accepted_listings.where(F.col("snapshot_date") == D2).drop("snapshot_date")
    assert hist.snapshot_diff(day2, prior, null_safe=True).count() == 0
    assert hist.snapshot_diff(day2, prior, null_safe=False).count() == 2


def test_duplicate_listing_keeps_highest_counter(spark):
    r = [listing(D1, 1, 5, 10), listing(D1, 1, 6, 10), listing(D1, 1, 6, 10, stock=40), listing(D1, 2, 1, 10)]
    cat = make_catalog(spark, r, totals_rows=r[:2] + r[3:])
    kept = {x.itemid: (x.historical_sold, x.stock) for x in cat.cleaned.collect()}
    assert kept == {1: (6, 40), 2: (1, 50)}


def test_previous_and_last_closed_version(catalog):
    prev = {(r.itemid, r.start_date): r.prev_start_date for r in sales.previous_version(catalog.history).collect()}
    assert prev[(2, D2)] == D1 and prev[(3, D3)] is None
    closed = {(r.itemid, r.start_date): r.closed_expiration_date for r in sales.last_closed_version(catalog.history).collect()}
    assert closed[(3, D3)] == D2


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2023, 12, 19)), (3, dt.date(2023, 12, 17)), (2, dt.date(2023, 12, 10))], "id int, exp date"
    ).withColumn("k", F.lit(1))
    assert [r.id for r in hist.latest_per_key(df, ["k"], "exp").collect()] == [1]
