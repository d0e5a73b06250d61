"""Streaming jobs fed with files that arrive out of order, late and in several batches."""

import datetime as dt
import os

import pytest

from builders import listing, registry, snapshots, totals_matching
from frames import spark_rows
from shelfstream.operators import quality
from shelfstream.plans.catalog import Catalog
from shelfstream.session import new_workspace
from shelfstream.streaming import jobs as streams

D1, D2, D3 = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)


def all_rows():
    # Made-up listings; item 2 repeats on D1 and item 3 disappears on D2.
    out = []
    for d, items in ((D1, [(1, 5), (2, 3), (2, 3), (3, 1)]), (D2, [(1, 6), (2, 4)]), (D3, [(1, 8), (2, 4), (3, 2)])):
        out += [listing(d, i, s, 100) for i, s in items]
    return out


def write_batches(spark, folder, frames):
    """Each frame becomes one file in ``folder`` that arrives after the previous one."""
    os.makedirs(folder)
    for i, df in enumerate(frames):
        staging = new_workspace(spark, "test-feed-part")
        df.coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"arrival-{i:03d}.parquet")
        os.rename(os.path.join(staging, part), target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture(scope="module")
def feed(spark):
    root = new_workspace(spark, "test-feed")
    rows = all_rows()
    snap = snapshots(spark, rows)
    # D2 arrives first, then D1 without one row, then D3, and the missing D1 row arrives late.
    d1 = [r for r in rows if r[0] == D1]
    order = [
        [r for r in rows if r[0] == D2],
        d1[:-1],
        [r for r in rows if r[0] == D3],
        d1[-1:],
    ]
    write_batches(spark, os.path.join(root, "listings"), [snapshots(spark, part) for part in order])
    tot = totals_matching(spark, rows)
    write_batches(spark, os.path.join(root, "totals"), [tot])
    return root, snap, tot


def test_counts_and_gate_equal_batch(spark, feed):
    root, snap, tot = feed
    state = new_workspace(spark, "test-stream-gate")
    for q in streams.run_gate_status(spark, f"{root}/listings", f"{root}/totals", state, f"{state}/cp"):
        q.awaitTermination()
    counts = streams.collected_counts(spark, state)
    want = quality.count_by_shop(snap).withColumnRenamed("distinct_items", "listings")
    assert spark_rows(counts, ["snapshot_date", "shopid", "rows", "listings"]) == spark_rows(want, ["snapshot_date", "shopid", "rows", "listings"])
    gate = streams.gate_status(spark, state, registry(spark))
    assert spark_rows(gate) == spark_rows(quality.reconcile_counts(snap, tot, registry(spark)), gate.columns)
    again = streams.run_gate_status(spark, f"{root}/listings", f"{root}/totals", state, f"{state}/cp")
    for q in again:
        q.awaitTermination()
    assert spark_rows(streams.collected_counts(spark, state)) == spark_rows(counts)


def test_ingest_equals_backfill_despite_late_rows(spark, feed):
    root, snap, tot = feed
    ingest, *queries = streams.run_ingest(spark, f"{root}/listings", f"{root}/totals", registry(spark), new_workspace(spark, "test-ingest"))
    for q in queries:
        q.awaitTermination()
    want = Catalog(spark, None, snapshots=snap, totals=tot, registry=registry(spark))
    assert spark_rows(streams.ingested_history(ingest)) == spark_rows(want.history, streams.ingested_history(ingest).columns)
    report = streams.ingested_report(ingest, registry(spark))
    assert spark_rows(report) == spark_rows(want.shop_report, report.columns)


def stopped_before_settling(spark, feed, monkeypatch, kind):
    """An ingest that starts again after a run that stored four batches and was stopped before it settled any day."""
    root = new_workspace(spark, "test-ingest")
    with monkeypatch.context() as m:
        m.setattr(streams.SnapshotIngest, "_settle_waiting", lambda self: None)
        _, *queries = streams.run_ingest(spark, f"{feed[0]}/listings", f"{feed[0]}/totals", registry(spark), root, kind=kind)
        for q in queries:
            q.awaitTermination()
    return kind(spark, root, registry(spark)), Catalog(spark, None, snapshots=feed[1], totals=feed[2], registry=registry(spark))


def test_a_backlog_is_loaded_in_one_commit(spark, feed, monkeypatch):
    ingest, want = stopped_before_settling(spark, feed, monkeypatch, streams.SnapshotIngest)
    history = streams.ingested_history(ingest)
    assert spark_rows(history) == spark_rows(want.history, history.columns)
    assert ingest.store.commits.read()["commit"] == 1


def test_counting_reads_only_the_columns_it_needs(spark, feed, monkeypatch):
    read = []
    monkeypatch.setattr(streams, "_start", lambda stream, *_: read.append(stream.columns))
    streams.run_gate_status(spark, f"{feed[0]}/listings", f"{feed[0]}/totals", "unused", "unused")
    assert read[0] == ["snapshot_date", "shopid", "itemid", "staged_at"]


def test_a_restarted_ingest_reports_every_day_once(spark, feed, monkeypatch):
    ingest, want = stopped_before_settling(spark, feed, monkeypatch, streams.SnapshotIngest)
    report = streams.ingested_report(ingest, registry(spark))
    assert spark_rows(report) == spark_rows(want.shop_report, report.columns)


def test_a_restarted_ingest_fills_the_mart_in_one_commit(spark, feed, monkeypatch):
    ingest, want = stopped_before_settling(spark, feed, monkeypatch, streams.MartIngest)
    facts = streams.ingested_sales(ingest)
    assert spark_rows(facts) == spark_rows(want.facts, facts.columns)
    assert ingest.store.commits.read()["commit"] == 1


def test_a_backlog_is_loaded_once_and_a_late_file_reloads_from_its_day(spark, tmp_path):
    rows = all_rows()
    d1 = [r for r in rows if r[0] == D1]
    parts = [[r for r in rows if r[0] == D2], d1[:-1], [r for r in rows if r[0] == D3]]
    write_batches(spark, str(tmp_path / "first/listings"), [snapshots(spark, p) for p in parts])
    write_batches(spark, str(tmp_path / "late/listings"), [snapshots(spark, d1[-1:])])
    tot = totals_matching(spark, rows)
    write_batches(spark, str(tmp_path / "first/totals"), [tot])
    root = str(tmp_path / "ingest")
    for commits, folders, arrived in ((1, "first", sum(parts, [])), (2, "*", rows)):
        ingest, *queries = streams.run_ingest(spark, f"{tmp_path}/{folders}/listings", f"{tmp_path}/first/totals", registry(spark), root)
        for q in queries:
            q.awaitTermination()
        history = streams.ingested_history(ingest)
        want = Catalog(spark, None, snapshots=snapshots(spark, arrived), totals=tot, registry=registry(spark)).history
        assert spark_rows(history) == spark_rows(want, history.columns)
        assert ingest.store.commits.read()["commit"] == commits
