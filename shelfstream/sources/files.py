"""File sources and sinks: staged per-shop JSON files, compacted snapshots, replicas, CSV reports.

Staged files follow the collector's layout ``<root>/<year>/<month>/<day>/<shop name>.json``
(month and day without leading zeros).  A file holds either one JSON array of listings on
one line, or one listing object per line; both read the same way.

Files with names chosen per shop and day are written by Spark tasks: rows are hash
partitioned by file and sorted, and each task streams its files out one after another
(through ``pyarrow.fs``, so any URI pyarrow supports works), never holding a whole file's
rows.  Each file is written under a temporary name first and then renamed into place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.operators.cleaning import registry_names
from shelfstream.schemas import LISTING_SNAPSHOT, RAW_COLUMNS, STAGED_ITEM
from shelfstream.sources.commits import matches

COPY_BYTES = 1 << 20
REPORT_CSV_COLUMNS = ["status", "shop_name", "total_items", "crawled_items", "percentage"]

FILE_RESULT = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def staged_relative_path(snapshot_date, shop_name) -> F.Column:
    """``<year>/<month>/<day>/<shop name>.json`` with unpadded month and day."""
    d = F.col(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    s = F.col(shop_name) if isinstance(shop_name, str) else shop_name
    return F.concat_ws("/", F.year(d).cast("string"), F.month(d).cast("string"), F.dayofmonth(d).cast("string"), F.concat(_file_stem(s), F.lit(".json")))


def day_folder(root: str, day) -> str:
    """The folder of a day's staged files."""
    return f"{root.rstrip('/')}/{day.year}/{day.month}/{day.day}"


def _file_stem(shop_name) -> F.Column:
    """A shop name as a file name: percent and slash are escaped, and so is a first character that hides a file from Spark."""
    stem = F.replace(F.replace(shop_name, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    return F.regexp_replace(F.regexp_replace(stem, "^_", "%5F"), r"^\.", "%2E")


def _unescaped(text) -> F.Column:
    """Percent escapes decoded; a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def staged_shop(file_path) -> F.Column:
    """The shop name that a staged file's URI stands for."""
    return _unescaped(_unescaped(F.regexp_extract(file_path, r"/([^/]+)\.json$", 1)))


def staging_date(path_col) -> F.Column:
    """The snapshot day encoded in a staged file path (``.../<year>/<month>/<day>/<file>``)."""
    pattern = r"/(\d{4})/(\d{1,2})/(\d{1,2})/[^/]+$"
    return F.make_date(
        F.regexp_extract(path_col, pattern, 1).cast("int"),
        F.regexp_extract(path_col, pattern, 2).cast("int"),
        F.regexp_extract(path_col, pattern, 3).cast("int"),
    )


def _filesystem(root: str):
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(root if "://" in root else "file://" + root)
    return filesystem, base.rstrip("/")


#: What stands before, between and after the listings of a staged file in each layout.
LAYOUTS = {"array": (b"[", b",", b"]"), "lines": (b"", b"\n", b"\n")}


def _stream_files(root: str, layout: str):
    """A ``mapInPandas`` function writing one file per ``_file`` group from sorted batches of JSON object texts."""
    before, between, after = LAYOUTS[layout]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        state = {"file": None, "out": None, "tmp": None, "rows": 0, "date": None, "shop": None}
        done = []

        def close():
            if state["out"] is None:
                return
            state["out"].write(after)
            state["out"].close()
            final = f"{base}/{state['file']}"
            filesystem.move(state["tmp"], final)
            done.append((state["date"], state["shop"], state["file"], state["rows"]))
            state.update(file=None, out=None, tmp=None, rows=0)

        for pdf in batches:
            for f, d, s, payload in zip(pdf["_file"], pdf["snapshot_date"], pdf["shop_name"], pdf["_payload"]):
                if f != state["file"]:
                    close()
                    folder = f"{base}/{f}".rsplit("/", 1)[0]
                    filesystem.create_dir(folder, recursive=True)
                    tmp = f"{base}/{f}.inprogress-{uuid.uuid4().hex}"
                    state.update(file=f, out=filesystem.open_output_stream(tmp), tmp=tmp, rows=0, date=d, shop=s)
                    state["out"].write(before)
                else:
                    state["out"].write(between)
                state["out"].write(payload.encode("utf-8"))
                state["rows"] += 1
            if done:
                yield pd.DataFrame(done, columns=["snapshot_date", "shop_name", "path", "rows"])
                done.clear()
        close()
        if done:
            yield pd.DataFrame(done, columns=["snapshot_date", "shop_name", "path", "rows"])

    return write


def stage_snapshot_files(
    rows: DataFrame, registry: DataFrame, root: str, partitions: int | None = None, with_staged_at: bool = False, layout: str = "array"
) -> DataFrame:
    """Write each registered shop's rows of each day as ``<root>/<y>/<m>/<d>/<shop>.json``.

    One JSON array per file or, with the ``layout`` "lines", one object per line, duplicates kept, text exactly as stored (non-ASCII kept as
    UTF-8).  Writing a day again replaces that day's files.  Returns one row per file:
    ``snapshot_date, shop_name, path (relative to root), rows``.  The write runs when the
    returned frame is evaluated; call ``.persist()`` / an action once.  With ``with_staged_at`` each
    listing also carries its staging time in microseconds.  Unless ``partitions`` is given, the number
    of writing tasks follows the amount of data; a file is always written by one task.
    """
    names = registry_names(registry)
    tagged = rows.join(names, "shopid", "inner").withColumn("shop_name", F.col("registry_name"))
    item_cols = [f.name for f in STAGED_ITEM.fields]
    item = [F.col(c) for c in item_cols] + ([F.unix_micros("staged_at").alias("staged_at")] if with_staged_at else [])
    payload = F.to_json(F.struct(*item), {"ignoreNullFields": "false"})
    files = tagged.select(
        staged_relative_path("snapshot_date", "shop_name").alias("_file"),
        "snapshot_date",
        "shop_name",
        payload.alias("_payload"),
    )
    dealt = files.repartition(partitions, "_file") if partitions else files.repartition("_file")
    return dealt.sortWithinPartitions("_file").mapInPandas(_stream_files(root, layout), FILE_RESULT)


def read_staged(spark: SparkSession, root: str, days: list | None = None, with_staged_at: bool = False) -> DataFrame:
    """Read staged files with the declared schema; date and shop come from the file path.

    Both layouts (one-line JSON array, one object per line) are read; empty files and ``[]``
    give no rows; a truncated or malformed file fails the read (``FAILFAST``).  Days without a folder
    have no rows.  ``with_staged_at`` adds the staging time, null where a file has none.
    """
    root = root.rstrip("/")
    if days:
        paths = [p for p in (f"{day_folder(root, d)}/*.json" for d in days) if matches(spark, p)]
    else:
        paths = [f"{root}/*/*/*/*.json"]
    schema = T.StructType([*STAGED_ITEM.fields, T.StructField("staged_at", T.LongType())]) if with_staged_at else STAGED_ITEM
    if not paths:
        return spark.createDataFrame([], T.StructType([f for f in LISTING_SNAPSHOT.fields if with_staged_at or f.name != "staged_at"]))
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(paths)
    file_path = F.col("_metadata.file_path")
    shop = staged_shop(file_path)
    return df.select(
        staging_date(file_path).alias("snapshot_date"),
        "itemid",
        "shopid",
        shop.alias("shop_name"),
        *[c for c in RAW_COLUMNS if c not in ("snapshot_date", "itemid", "shopid", "shop_name")],
        *([F.timestamp_micros("staged_at").alias("staged_at")] if with_staged_at else []),
    )


def compact_snapshot(rows: DataFrame, registry: DataFrame, out: str, fmt: str = "parquet") -> None:
    """Rewrite staged rows of registered shops into one columnar partition per day.

    ``REBALANCE`` lets adaptive execution cut each day into a few evenly sized files (a very
    large shop is split, small days are merged) and dynamic overwrite replaces only the days
    being written.
    """
    names = registry_names(registry)
    tagged = rows.join(names, "shopid", "inner").withColumn("shop_name", F.col("registry_name")).drop("registry_name")
    (
        tagged.hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .format(fmt)
        .save(out)
    )


def _copy_files(src_root: str, dst_root: str):
    """A ``mapInPandas`` function copying the files named by ``path`` from one root to the other, a block at a time."""

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (source, src), (target, dst) = _filesystem(src_root), _filesystem(dst_root)
        for pdf in batches:
            for path in pdf["path"]:
                target.create_dir(f"{dst}/{path}".rsplit("/", 1)[0], recursive=True)
                tmp = f"{dst}/{path}.inprogress-{uuid.uuid4().hex}"
                with source.open_input_stream(f"{src}/{path}") as read, target.open_output_stream(tmp) as out:
                    while block := read.read(COPY_BYTES):
                        out.write(block)
                target.move(tmp, f"{dst}/{path}")
            yield pdf

    return copy


def replicate_day(spark: SparkSession, src_root: str, dst_root: str, day, partitions: int | None = None) -> DataFrame:
    """Copy every staged file of one day unchanged to the same relative path under ``dst_root``.

    Each file's bytes are copied as they are (fields no job reads included); other days in
    the replica are untouched and repeating the copy changes nothing.  Returns one row per
    copied file: ``snapshot_date, shop_name, path`` and ``rows`` = 1 (the file copied whole);
    read the replica back with :func:`read_staged` to count its listings.

    Spark lists the files and deals them to tasks, which copy them in blocks, so that no task holds a whole file.
    """
    found = spark.read.format("binaryFile").load(f"{day_folder(src_root, day)}/*.json")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+\.json)$", 1)
    files = found.select(
        F.lit(day).cast("date").alias("snapshot_date"),
        staged_shop(F.col("_metadata.file_path")).alias("shop_name"),
        F.concat(F.lit(day_folder("", day)[1:] + "/"), _unescaped(name)).alias("path"),
        F.lit(1).cast("bigint").alias("rows"),
    )
    dealt = files.repartition(partitions) if partitions else files
    return dealt.mapInPandas(_copy_files(src_root, dst_root), FILE_RESULT)


def write_report_csv(report: DataFrame, path: str) -> str:
    """Write a completeness report as one CSV file with a header (null as an empty field), replacing ``path``.

    The report has one row per registered shop, so it is gathered into one file after it
    has been computed in parallel.
    """
    (
        report.select(*REPORT_CSV_COLUMNS)
        .repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of a written report, as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_CSV_COLUMNS])
    return spark.read.option("header", True).schema(schema).csv(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a merged daily snapshot: JSON array files (pretty-printed or not), one row per item.

    Declared schema (no inference), ``multiLine`` parsing and ``FAILFAST``, so a truncated
    file fails instead of yielding an all-null row.  Any Hadoop-compatible URI works.
    """
    return spark.read.schema(STAGED_ITEM).option("multiLine", True).option("mode", "FAILFAST").json(path)
