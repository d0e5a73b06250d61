"""The sales store: days loaded in any order, corrected and withdrawn, against the one-pass history and facts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import listing, registry, snapshots, totals_matching
from frames import spark_rows
from shelfstream.operators import mart
from shelfstream.plans import store as stores
from shelfstream.plans.catalog import Catalog
from shelfstream.schemas import FACT_COLUMNS, HISTORY_COLUMNS
from shelfstream.session import new_workspace

DAYS = [dt.date(2024, 5, d) for d in (1, 2, 4, 5, 6)]
#: Made-up sold counters of each listing by day; None where it is absent.
SOLD = {1: (5, 6, 6, 9, 9), 2: (3, 3, None, None, 7), 3: (None, 1, 1, 1, None), 4: (2, None, 2, None, 2), 5: (None, None, None, 4, 4), 6: (8, 8, 8, 8, 8)}


def rows(days=DAYS, raised=()):
    out = []
    for item, sold in SOLD.items():
        for day, s in zip(DAYS, sold):
            if s is not None and day in days:
                over = {"ctime": 1714953600} if item == 5 else {"image": None} if item == 6 else {}
                out.append(listing(day, item, s + (day in raised and item % 2 == 0), 100 + item, **over))
    return out


def catalog(spark, staged):
    return Catalog(spark, None, snapshots=snapshots(spark, staged), totals=totals_matching(spark, staged), registry=registry(spark))


def load(store, spark, staged, day):
    return store.load_day(day, catalog(spark, [r for r in staged if r[0] == day]).normalized)


def assert_equal(store, cat):
    assert spark_rows(store.history(), HISTORY_COLUMNS) == spark_rows(cat.history, HISTORY_COLUMNS)
    assert spark_rows(store.table("daily_sale_fact"), FACT_COLUMNS) == spark_rows(cat.facts, FACT_COLUMNS)
    assert spark_rows(store.table("time_dim")) == spark_rows(cat.dimension("time_dim"))
    dims = {n: store.table(n) for n in mart.MART_TABLES if n != "daily_sale_fact"}
    assert mart.missing_keys(store.table("daily_sale_fact"), dims).count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (3, 1, 4, 0, 2)])
def test_days_in_any_order_give_the_one_pass_history(spark, monkeypatch, order):
    monkeypatch.setattr(stores, "DAYS_BETWEEN_SUMMARIES", 2)
    store = stores.SalesStore(spark, new_workspace(spark, "test-store"))
    for i in order:
        assert load(store, spark, rows(), DAYS[i])
    assert_equal(store, catalog(spark, rows()))
    before = store.commits.read()
    assert not any(load(store, spark, rows(), d) for d in DAYS)
    assert store.commits.read() == before


def test_corrected_and_withdrawn_days(spark):
    store = stores.SalesStore(spark, new_workspace(spark, "test-store"))
    cat = catalog(spark, rows())
    store.take_over(cat.history, DAYS)
    assert_equal(store, cat)
    old = store.commits.read()
    raised = rows(raised=[DAYS[2]])
    assert load(store, spark, raised, DAYS[2]) and not load(store, spark, raised, DAYS[2])
    assert_equal(store, catalog(spark, raised))
    new = store.commits.read()
    assert {k: v for k, v in old["log"].items() if k not in ("2024-05-04", "2024-05-05")}.items() <= new["log"].items()
    assert {k: v for k, v in old["facts"].items() if k < "2024-05-03"}.items() <= new["facts"].items()
    for gone in (DAYS[2], DAYS[4], DAYS[0]):
        assert store.load_day(gone, None)
        assert_equal(store, catalog(spark, rows(days=[dt.date.fromisoformat(d) for d in store.commits.read()["days"]])))


@pytest.mark.parametrize("days", [DAYS, DAYS[:1] + DAYS[2:]])
def test_an_empty_store_is_filled_without_comparing_stored_days(spark, monkeypatch, days):
    store = stores.SalesStore(spark, new_workspace(spark, "test-store"))
    cat = catalog(spark, rows(days=days))
    with monkeypatch.context() as m:
        m.setattr(stores, "changes_by_day", lambda *_: pytest.fail("listings were read again"))
        assert store.load_days(cat.normalized, days=DAYS)  # days that are named but have no listings are not loaded
    assert_equal(store, cat)
    assert store.days() == days
    inserted = {r.table_name: r.inserted_rows for r in store.inserted_rows().collect()}
    assert inserted["listing_history"] == store._entries(store.commits.read()).count()
    assert not any(load(store, spark, rows(), d) for d in days)
    assert load(store, spark, rows(raised=[DAYS[3]]), DAYS[3]) and store.load_day(DAYS[0], None)
    assert_equal(store, catalog(spark, rows(days=[d for d in days if d != DAYS[0]], raised=[DAYS[3]])))


def test_no_listings_leave_an_empty_store_empty(spark):
    store = stores.SalesStore(spark, new_workspace(spark, "test-store"))
    assert not store.load_days(catalog(spark, rows()).normalized.limit(0), days=DAYS)
    assert store.days() == [] and store.commits.read()["commit"] == 0


def test_a_failed_run_leaves_the_store_as_it_was(spark, monkeypatch):
    store = stores.SalesStore(spark, new_workspace(spark, "test-store"))
    cat = catalog(spark, rows(days=DAYS[:3]))
    store.take_over(cat.history, DAYS[:3])
    monkeypatch.setattr(stores.SalesStore, "check_keys", lambda *_: (_ for _ in ()).throw(ValueError("stopped by the test")))
    with pytest.raises(ValueError):
        load(store, spark, rows(), DAYS[3])
    assert_equal(store, cat)


def test_facts_without_a_dimension_row_are_refused(spark):
    store = stores.SalesStore(spark, new_workspace(spark, "test-store"))
    store.take_over(catalog(spark, rows()).history, DAYS)
    record = store.commits.read()
    with pytest.raises(ValueError, match="missing from its dimension"):
        store.check_keys(record | {"dimensions": record["dimensions"] | {"shop_dim": []}}, store.table("daily_sale_fact"))


def test_runs_gate_report_and_serve_by_name(spark):
    store = stores.SalesStore(spark, new_workspace(spark, "test-store"))
    cat = catalog(spark, rows(days=DAYS[:2]))
    short = cat.totals.withColumn("total_items", F.when(F.col("snapshot_date") == DAYS[1], 99).otherwise(F.col("total_items")))
    assert store.run(DAYS[0], cat.snapshots, short, cat.registry)
    assert not store.run(DAYS[1], cat.snapshots, short, cat.registry)
    assert store.days() == DAYS[:1] and sorted(store.reports()) == DAYS[:2]
    assert store.run(DAYS[1], cat.snapshots, cat.totals, cat.registry)
    store.register("test_")
    assert spark.table("global_temp.test_listing_history").count() == cat.history.count()
    assert spark.sql("select sum(quantity) from global_temp.test_daily_sale_fact").first()[0] == cat.facts.agg(F.sum("quantity")).first()[0]
    inserted = {(r.snapshot_date, r.table_name): r.inserted_rows for r in store.inserted_rows().collect()}
    assert inserted[DAYS[1], "daily_sale_fact"] == cat.facts.count() and inserted[DAYS[0], "time_dim"] == 1
