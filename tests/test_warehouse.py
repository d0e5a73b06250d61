"""The persisted history and mart: day-by-day loads, reruns, rejected days, the mart build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import duck_connection, duck_rows, spark_rows
from shelfstream.plans import jobs, reference_sql, warehouse
from shelfstream.plans.catalog import Catalog
from shelfstream.plans.jobs import fold_history, replay, seed_warehouse
from shelfstream.schemas import FACT_COLUMNS, HISTORY_COLUMNS
from shelfstream.session import new_workspace


@pytest.fixture(scope="module")
def cat(spark, small_dir):
    return Catalog(spark, small_dir)


@pytest.fixture(scope="module")
def loaded(spark, cat):
    """Every snapshot day (accepted or not) loaded in date order through the daily job."""
    root = new_workspace(spark, "test-daily")
    days = sorted(r[0] for r in cat.totals.select("snapshot_date").distinct().collect())
    returned = {}
    for d in days:
        returned[d] = warehouse.load_day(spark, root, cat.snapshots, cat.totals, cat.registry, d).collect()
    return root, returned


def test_daily_loads_equal_backfill_and_facts(spark, cat, loaded):
    root, returned = loaded
    wh = warehouse.Warehouse(spark, root)
    assert spark_rows(wh.history(), HISTORY_COLUMNS) == spark_rows(cat.history, HISTORY_COLUMNS)
    assert spark_rows(wh.facts(), FACT_COLUMNS) == spark_rows(cat.facts, FACT_COLUMNS)
    rejected = set(r[0] for r in cat.gate.where("not accepted").collect())
    assert rejected and all(returned[d] == [] for d in rejected)
    for d in cat.accepted_dates[1:]:
        want = spark_rows(cat.facts.where(F.col("sale_date") == d - dt.timedelta(days=1)), FACT_COLUMNS)
        assert spark_rows(spark.createDataFrame(returned[d], wh.facts().schema), FACT_COLUMNS) == want


def test_reports_written_for_every_day(spark, cat, loaded):
    root, returned = loaded
    for d in returned:
        back = spark.read.option("header", True).csv(f"{root}/reports/completeness/snapshot_date={d}")
        assert back.count() == cat.registry.count()


def test_mart_keys_resolve(spark, loaded):
    root, _ = loaded
    assert warehouse.missing_fact_keys(warehouse.Warehouse(spark, root)).count() == 0


def test_rerun_replaces_the_day(spark, cat):
    root = new_workspace(spark, "test-rerun")
    d = cat.accepted_dates[-1]
    seed_warehouse(cat, root, until=cat.accepted_dates[-2])
    wh = warehouse.Warehouse(spark, root)
    first = spark_rows(warehouse.load_day(spark, root, cat.snapshots, cat.totals, cat.registry, d))
    before = spark_rows(wh.history(d))
    dims_before = {n: wh.mart_table(n).count() for n in ("product_dim", "rating_dim", "discount_dim", "shop_dim", "time_dim")}
    again = spark_rows(warehouse.load_day(spark, root, cat.snapshots, cat.totals, cat.registry, d))
    assert again == first
    assert spark_rows(wh.history(d)) == before
    assert {n: wh.mart_table(n).count() for n in dims_before} == dims_before
    fix = (F.col("snapshot_date") == d) & (F.col("itemid") % 2 == 0)
    corrected = cat.snapshots.withColumn("historical_sold", F.when(fix, F.col("historical_sold") + 1).otherwise(F.col("historical_sold")))
    warehouse.load_day(spark, root, corrected, cat.totals, cat.registry, d)
    expected = Catalog(spark, None, snapshots=corrected, totals=cat.totals, registry=cat.registry).history
    assert spark_rows(wh.history(d), HISTORY_COLUMNS) == spark_rows(expected, HISTORY_COLUMNS)
    per_day = wh.history(d).groupBy("itemid", "start_date").count().where("count > 1").count()
    assert per_day == 0


def test_fold_restarts_after_last_persisted_step(spark, cat):
    root = new_workspace(spark, "test-fold")
    part = Catalog(spark, None, snapshots=cat.snapshots.where(F.col("snapshot_date") <= cat.accepted_dates[3]),
                   totals=cat.totals, registry=cat.registry)
    fold_history(part, root)
    wh = fold_history(cat, root)
    assert spark_rows(wh.history(), HISTORY_COLUMNS) == spark_rows(cat.history, HISTORY_COLUMNS)


def test_replay_resumes_and_stops_at_end(spark, cat):
    root = new_workspace(spark, "test-replay")
    k, e = cat.accepted_dates[4], cat.accepted_dates[-2]
    seed_warehouse(cat, root, until=k)
    out = {r.snapshot_date: r.facts for r in replay(cat, root, e).collect()}
    assert sorted(out) == [d for d in cat.accepted_dates if k < d <= e]
    assert replay(cat, root, e).count() == 0
    wh = warehouse.Warehouse(spark, root)
    want = cat.facts.where(F.col("sale_date") < e)
    assert spark_rows(wh.facts(), FACT_COLUMNS) == spark_rows(want, FACT_COLUMNS)


def test_load_log_records_each_daily_load(spark, small_dir):
    """Loading day by day logs the initial load, then each day's change summary as the backfill gives it."""
    df = jobs.load_log(spark, small_dir)
    got = spark_rows(df)
    assert got == duck_rows(duck_connection(small_dir), reference_sql.LOAD_LOG, df.columns)
    modes = [r.mode for r in df.orderBy("snapshot_date").collect()]
    assert modes[:1] == ["initial"] and set(modes[1:]) <= {"incremental"}


def test_load_log_of_hand_worked_days(spark):
    from test_history_sales import D1, D2, D3, make_catalog, rows

    wh = fold_history(make_catalog(spark, rows()), new_workspace(spark, "test-load-log"))
    got = {tuple(r) for r in wh.load_log().collect()}
    assert got == {
        (D1, "initial", 5, None, None, None, None),
        (D2, "incremental", 5, 9, 4, 5, 1),
        (D3, "incremental", 3, 6, 3, 3, 0),
    }


def test_every_day_of_a_bootstrapped_history_can_be_loaded_again(spark):
    """A day is given alone, unchanged and then with one more listing; the days after it keep their own rows."""
    from builders import listing
    from test_history_sales import D1, D2, D3, make_catalog, rows

    root, known = new_workspace(spark, "test-reload"), rows()
    seed_warehouse(make_catalog(spark, known), root)
    wh = warehouse.Warehouse(spark, root)
    for day, added in ((D2, []), (D3, [listing(D3, 8, 3, 20)]), (D2, [listing(D2, 8, 3, 20)]), (D1, [listing(D1, 8, 3, 20)])):
        known = known + added
        cat = make_catalog(spark, known)
        alone = cat.snapshots.where(F.col("snapshot_date") == day)
        warehouse.load_day(spark, root, alone, cat.totals, cat.registry, day)
        assert spark_rows(wh.history(), HISTORY_COLUMNS) == spark_rows(cat.history, HISTORY_COLUMNS)
        assert spark_rows(wh.facts(), FACT_COLUMNS) == spark_rows(cat.facts, FACT_COLUMNS)


def test_integrity_check_finds_a_missing_dimension_row(spark):
    from shelfstream.operators.integrity import integrity_checks
    from test_history_sales import make_catalog, rows

    cat, wh = make_catalog(spark, rows()), warehouse.Warehouse(spark, new_workspace(spark, "test-integrity"))
    warehouse.build_mart(wh, cat.history, cat.days, cat.baseline_date)
    dims = {n: wh.mart_table(n) for n in ("product_dim", "rating_dim", "discount_dim", "shop_dim", "time_dim")}
    found = {r.check: r.violations for r in integrity_checks(cat.history, cat.accepted_listings, wh.facts(), dims).collect()}
    assert len(found) == 5 and set(found.values()) == {0}
    dims["shop_dim"] = dims["shop_dim"].limit(0)
    found = {r.check: r.violations for r in integrity_checks(cat.history, cat.accepted_listings, wh.facts(), dims).collect()}
    assert found.pop("fact_keys_exist") == 6 and set(found.values()) == {0}


def test_rebuilt_mart_drops_facts_that_are_gone(spark):
    from test_history_sales import D2, make_catalog, rows

    wh = warehouse.Warehouse(spark, new_workspace(spark, "test-rebuild"))
    known = rows()
    for part in (known, [r for r in known if r[0] != D2]):
        cat = make_catalog(spark, part)
        days = make_catalog(spark, known).days
        warehouse.build_mart(wh, cat.history, days, cat.baseline_date)
        assert spark_rows(wh.facts(), FACT_COLUMNS) == spark_rows(cat.facts, FACT_COLUMNS)
