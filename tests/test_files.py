"""Staged JSON files, the CSV report, compaction and the replica, through real files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from builders import listing, registry, snapshots
from frames import spark_rows
from shelfstream.session import new_workspace
from shelfstream.sources import files

D = dt.date(2024, 12, 5)


def rows():
    # Made-up listings, including non-ASCII text and nulls.
    return [
        listing(D, 1, 10, 100, name="Áo thun 🔥 Á", image=None),
        listing(D, 1, 10, 100, name="Áo thun 🔥 Á", image=None),
        listing(D, 2, None, None, item_rating=None),
        listing(D, 3, 5, 7, shopid=9999, shop_name="unregistered"),
        listing(D + dt.timedelta(days=1), 1, 11, 100),
    ]


def test_stage_and_read_round_trip(spark):
    root = new_workspace(spark, "test-stage")
    snap = snapshots(spark, rows())
    manifest = files.stage_snapshot_files(snap, registry(spark), root).collect()
    assert sorted((m.path, m.rows) for m in manifest) == [("2024/12/5/testshop.7001.json", 3), ("2024/12/6/testshop.7001.json", 1)]
    with open(os.path.join(root, "2024/12/5/testshop.7001.json"), encoding="utf-8") as f:
        assert "🔥" in f.read()
    back = files.read_staged(spark, root)
    want = snap.where("shopid = 7001").drop("staged_at")
    assert spark_rows(back, want.columns) == spark_rows(want)


def test_reader_takes_both_layouts_and_empty_files(spark):
    root = new_workspace(spark, "test-layouts")
    folder = os.path.join(root, "2024", "12", "5")
    os.makedirs(folder)
    item = {"itemid": 1, "shopid": 7001, "name": "x", "historical_sold": 3}  # made up for the test
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write(json.dumps([item, item]))
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write(json.dumps(item) + "\n" + json.dumps(item) + "\n")
    open(os.path.join(folder, "c.json"), "w").close()
    with open(os.path.join(folder, "d.json"), "w") as f:
        f.write("[]")
    back = files.read_staged(spark, root).collect()
    assert sorted((r.shop_name, r.snapshot_date) for r in back) == [("a", D)] * 2 + [("b", D)] * 2


def test_truncated_file_fails_the_read(spark):
    root = new_workspace(spark, "test-truncated")
    folder = os.path.join(root, "2024", "12", "5")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"itemid": 1, "shopid": 7001, "na')  # deliberately cut short for the test
    with pytest.raises(Exception):
        files.read_staged(spark, root).collect()


def test_report_csv_header_and_nulls(spark):
    path = new_workspace(spark, "test-csv")
    report = spark.createDataFrame(
        [("Success", "a", 10, 10, "100.0%"), ("Error", "b", 0, 0, None)],
        "status string, shop_name string, total_items bigint, crawled_items bigint, percentage string",
    )
    files.write_report_csv(report, path)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).read().splitlines()
    assert text[0] == "status,shop_name,total_items,crawled_items,percentage"
    assert sorted(text[1:]) == ["Error,b,0,0,", "Success,a,10,10,100.0%"]


def test_compaction_and_replica(spark):
    snap = snapshots(spark, rows())
    out = new_workspace(spark, "test-compact")
    files.compact_snapshot(snap, registry(spark), out)
    back = spark.read.parquet(out)
    assert back.where(F.col("snapshot_date") == D).count() == 3
    src = new_workspace(spark, "test-src")
    files.stage_snapshot_files(snap, registry(spark), src).collect()
    dst = new_workspace(spark, "test-replica")
    copied = files.replicate_day(spark, src, dst, D).collect()
    assert [(c.path, c.rows) for c in copied] == [("2024/12/5/testshop.7001.json", 1)]
    a = open(os.path.join(src, "2024/12/5/testshop.7001.json"), "rb").read()
    b = open(os.path.join(dst, "2024/12/5/testshop.7001.json"), "rb").read()
    assert a == b
    assert not os.path.exists(os.path.join(dst, "2024/12/6"))


def test_read_snapshot_multiline_array(spark):
    root = new_workspace(spark, "test-multiline")
    os.makedirs(root, exist_ok=True)
    # Made-up listings written as a pretty-printed array.
    with open(os.path.join(root, "snapshot.json"), "w", encoding="utf-8") as f:
        json.dump([{"itemid": 1, "shopid": 7001, "name": "Bàn phím"}, {"itemid": 2, "shopid": 7001}], f, indent=2, ensure_ascii=False)
    rows = files.read_snapshot(spark, os.path.join(root, "snapshot.json")).collect()
    assert sorted((r.itemid, r.name) for r in rows) == [(1, "Bàn phím"), (2, None)]


def test_both_layouts_are_written(spark):
    snap = snapshots(spark, rows())
    root = new_workspace(spark, "test-lines")
    assert files.stage_snapshot_files(snap, registry(spark), root, layout="lines").count() == 2
    with open(os.path.join(root, "2024/12/5/testshop.7001.json"), encoding="utf-8") as f:
        assert sorted(json.loads(line)["itemid"] for line in f) == [1, 1, 2]
    want = snap.where("shopid = 7001").drop("staged_at")
    assert spark_rows(files.read_staged(spark, root), want.columns) == spark_rows(want)


def test_replica_keeps_bytes_that_are_no_text(spark):
    src, dst = new_workspace(spark, "test-bytes"), new_workspace(spark, "test-bytes-replica")
    os.makedirs(os.path.join(src, "2024/12/5"))
    content = b'[{"name": "\xff\xfe"}]\r\n' * 100_000  # deliberately corrupted text, made up for the test
    with open(os.path.join(src, "2024/12/5/a.json"), "wb") as f:
        f.write(content)
    assert [r.shop_name for r in files.replicate_day(spark, src, dst, D).collect()] == ["a"]
    with open(os.path.join(dst, "2024/12/5/a.json"), "rb") as f:
        assert f.read() == content
