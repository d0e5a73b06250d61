"""Completeness statuses on hand-picked expected/collected counts."""

import datetime as dt

from builders import listing, registry, snapshots, totals_matching
from shelfstream.operators.quality import classify_completeness, completeness_gate
from shelfstream.plans.catalog import Catalog
from shelfstream.session import new_workspace
from shelfstream.sources.quarantine import quarantine

CASES = [
    # total, collected, status, reported total, reported count, percentage
    (100, 100, "Success", 100, 100, "100.0%"),
    (100, 99, "Success", 100, 99, "99.0%"),
    (100, 98, "Error", 100, 98, "98.0%"),
    (100, 101, "Error", 100, 101, "101.0%"),
    (150, 148, "Success", 150, 148, f"{148 * 100 / 150}%"),
    (-1, 0, "Check", -1, -1, "0%"),
    (-1, 5, "Error", -1, 5, "-500.0%"),
    (0, 0, "Error", 0, 0, None),
    (None, 3, "Error", None, 3, None),
]


def test_statuses(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, i, f"s{i}", t, n, n) for i, (t, n, *_rest) in enumerate(CASES)]
    pairs = spark.createDataFrame(
        rows, "snapshot_date date, shop_id bigint, shop_name string, total_items bigint, crawled_items bigint, distinct_items bigint"
    )
    got = {r.shop_id: (r.status, r.total_items, r.crawled_items, r.percentage) for r in classify_completeness(pairs).collect()}
    for i, (_, _, status, total, count, pct) in enumerate(CASES):
        assert got[i] == (status, total, count, pct), CASES[i]


def test_gate_needs_every_shop_and_some_rows(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    report = spark.createDataFrame(
        [(d1, 1, "Success", 5), (d1, 2, "Success", 3), (d2, 1, "Success", 4), (d2, 2, "Check", -1), (d3, 1, "Success", 0)],
        "snapshot_date date, shop_id bigint, status string, crawled_items bigint",
    )
    gate = {r.snapshot_date: (r.accepted, r.failed_shops) for r in completeness_gate(report).collect()}
    assert gate == {d1: (True, 0), d2: (False, 1), d3: (False, 0)}


def test_bad_rows_are_set_aside_and_the_rest_is_loaded(spark):
    day = dt.date(2024, 5, 1)
    rows = [listing(day, 1, 5, 10), listing(day, 2, 5, 10, image=None, raw_discount=None), listing(day, 3, 5, 10, shopid=9)]
    staged = snapshots(spark, rows)
    set_aside, passing = quarantine(staged, registry(spark), new_workspace(spark, "test-quarantine"))
    assert {(r.itemid, *r.reasons) for r in set_aside.collect()} == {(2, "discount_missing", "image_missing"), (3, "unregistered_shop")}
    assert passing.schema.names == staged.schema.names
    cat = Catalog(spark, None, snapshots=passing, totals=totals_matching(spark, rows[:1]), registry=registry(spark))
    assert [r.itemid for r in cat.history.collect()] == [1]
    set_aside, passing = quarantine(staged.limit(0), registry(spark), new_workspace(spark, "test-quarantine"))
    assert set_aside.isEmpty() and passing.isEmpty()
