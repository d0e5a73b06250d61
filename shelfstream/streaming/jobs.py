"""Structured Streaming jobs over staged listing files and expected totals.

Sources are file streams (any file format Spark streams; Parquet by default) of staged
listing rows and of expected totals, read with declared schemas.  Each micro-batch is handled
in ``foreachBatch`` and written under a folder keyed by the batch id, so a batch replayed
after a failure overwrites its own output: with the source offsets in the checkpoint, a
restart neither loses nor double-counts rows.  No watermark is set, because a file that
arrives days late must still count.

* :func:`run_collected_counts` keeps per-listing partial counts; :func:`collected_counts`
  folds them into rows, distinct listings and last staging time per shop and day.
* :func:`run_gate_status` adds the totals stream; :func:`gate_status` is the completeness
  report over everything that has arrived.
* :func:`run_ingest` loads days into a sales store once they are complete and accepted, in
  date order; rows arriving for a day already loaded reload it and what follows from it.
  :func:`ingested_report` is the daily shop report of the loaded history.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfstream.operators import quality, reports, sales
from shelfstream.operators.cleaning import clean_snapshot
from shelfstream.operators.normalize import normalize_listings
from shelfstream.plans.store import SalesStore
from shelfstream.schemas import CRAWL_TOTAL, LISTING_SNAPSHOT
from shelfstream.sources.commits import CommitLog, folder_names, matching


#: Files are taken however old they are: the file source otherwise skips files a week older than the newest.
ANY_AGE = "36500d"
#: What counting reads of the staged listing rows.
COUNTED = ("snapshot_date", "shopid", "itemid", "staged_at")


def listing_stream(spark: SparkSession, path: str, max_files: int = 1, fmt: str = "parquet") -> DataFrame:
    return spark.readStream.schema(LISTING_SNAPSHOT).option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE).format(fmt).load(path)


def totals_stream(spark: SparkSession, path: str, max_files: int = 1, fmt: str = "parquet") -> DataFrame:
    return spark.readStream.schema(CRAWL_TOTAL).option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE).format(fmt).load(path)


def _batch_path(root: str, name: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={epoch}"


def _day(folder: str) -> dt.date:
    """The day that a partition folder holds."""
    return dt.date.fromisoformat(folder.removeprefix("snapshot_date="))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("snapshot_date", "shopid", "itemid").agg(
        F.count(F.lit(1)).alias("rows"), F.max("staged_at").alias("last_staged_at")
    )


# ---- collected counts -----------------------------------------------------------------------

def run_collected_counts(spark: SparkSession, listing_dir: str, state_root: str, checkpoint: str, max_files: int = 1, available_now: bool = True):
    """Start the counting stream; returns the ``StreamingQuery``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        _partials(batch).write.mode("overwrite").parquet(_batch_path(state_root, "partials", epoch))

    counted = listing_stream(spark, listing_dir, max_files).select(*COUNTED)
    return _start(counted, handle, checkpoint, available_now)


def _read_partials(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/partials")


def collected_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Rows (duplicates included), distinct listings and latest staging time per day and shop so far."""
    per_item = _read_partials(spark, state_root).groupBy("snapshot_date", "shopid", "itemid").agg(
        F.sum("rows").alias("rows"), F.max("last_staged_at").alias("last_staged_at")
    )
    return per_item.groupBy("snapshot_date", "shopid").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("listings"),
        F.max("last_staged_at").alias("last_staged_at"),
    )


# ---- gate status ----------------------------------------------------------------------------

def run_gate_status(
    spark: SparkSession, listing_dir: str, totals_dir: str, state_root: str, checkpoint_root: str, max_files: int = 1,
    available_now: bool = True,
):
    """Start the counting and totals streams; returns both ``StreamingQuery`` objects."""

    def handle_totals(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(state_root, "totals", epoch))

    counts = run_collected_counts(spark, listing_dir, state_root, f"{checkpoint_root}/counts", max_files, available_now)
    totals = _start(totals_stream(spark, totals_dir, max_files), handle_totals, f"{checkpoint_root}/totals", available_now)
    return counts, totals


def gate_status(spark: SparkSession, state_root: str, registry: DataFrame, threshold: float = 0.99) -> DataFrame:
    """The completeness report over all rows and totals that have arrived."""
    counts = collected_counts(spark, state_root).withColumnRenamed("listings", "distinct_items")
    totals = spark.read.parquet(f"{state_root.rstrip('/')}/totals").select(*[f.name for f in CRAWL_TOTAL.fields])
    pairs = quality.pair_with_counts(counts, totals, registry)
    return quality.classify_completeness(pairs, threshold)


# ---- ingest ---------------------------------------------------------------------------------

class SnapshotIngest:
    """Keeps the listing history of complete, accepted days in a :class:`SalesStore` while rows and totals arrive.

    A batch is done once its rows are stored.  The days that it touched are settled beside the
    streams: loaded if they are accepted, loaded anew when more of them has arrived, withdrawn if
    they are no longer accepted.  All days that wait are settled together, in one pass and one
    commit.  With ``each_batch`` that begins as soon as a batch is stored; without, it waits for
    :meth:`settle_after` or :meth:`settle`, so that a backlog costs one load however many batches it
    has.  What has been settled is recorded, and a restart settles the rest; days that are settled
    again stay as they are.
    """

    with_mart = False

    def __init__(self, spark: SparkSession, root: str, registry: DataFrame, threshold: float = 0.99, utc_offset_hours: float = 7, each_batch: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.each_batch = each_batch
        self.registry = registry
        self.threshold = threshold
        self.utc_offset_hours = utc_offset_hours
        self.store = SalesStore(spark, f"{self.root}/store", with_mart=self.with_mart)
        self._settled = CommitLog(spark, f"{self.root}/settled")
        self._arrived = {"listings": {}, "totals": {}}  # the days of each stored batch
        self._waiting = set()
        self._lock = threading.Lock()  # held to look at or change the two above
        self._reading = threading.Lock()  # held while stored batches are read, or one is replaced
        self._worker = ThreadPoolExecutor(max_workers=1)
        self._last = None
        self._resume()

    def _resume(self) -> None:
        """Find the batches that an earlier run stored; the days of those that it did not settle wait."""
        done = self._settled.read()
        for name, batches in self._arrived.items():
            whole = {f.split("/")[-2] for f in matching(self.spark, f"{self.root}/bronze/{name}/batch_id=*/_SUCCESS")}
            for folder in matching(self.spark, f"{self.root}/bronze/{name}/batch_id=*/snapshot_date=*"):
                batch, day = folder.split("/")[-2:]
                if batch in whole:
                    batches.setdefault(int(batch.removeprefix("batch_id=")), []).append(_day(day))
            self._waiting |= {d for epoch, days in batches.items() if epoch > done.get(name, -1) for d in days}

    def on_listings(self, batch: DataFrame, epoch: int) -> None:
        self._arrive(batch, epoch, "listings")

    def on_totals(self, batch: DataFrame, epoch: int) -> None:
        self._arrive(batch, epoch, "totals")

    def _arrive(self, batch: DataFrame, epoch: int, name: str) -> None:
        """Store the batch (replacing an earlier attempt of the same batch) and have the days it touched settled."""
        path = _batch_path(f"{self.root}/bronze", name, epoch)
        with self._reading if epoch in self._arrived[name] else nullcontext():
            batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("snapshot_date").parquet(path)
        days = [_day(f) for f in folder_names(self.spark, path) if f.startswith("snapshot_date=")]
        with self._lock:
            self._arrived[name][epoch] = days
            self._waiting.update(days)
        if not self.each_batch:
            return
        if self._last and self._last.done():
            self._last.result()  # an error in settling stops the stream
        self._last = self._worker.submit(self._settle_waiting)

    def settle_after(self, queries: list[StreamingQuery]) -> None:
        """Settle what waits once these streams have ended."""
        settle = self._settle_waiting

        def ended() -> None:
            for q in queries:
                q.awaitTermination()
            settle()

        self._worker.submit(ended)

    def settle(self) -> None:
        """Wait until history and mart reflect everything that has arrived."""
        self._worker.submit(self._settle_waiting).result()

    def _settle_waiting(self) -> None:
        with self._reading:
            with self._lock:
                days, self._waiting = sorted(self._waiting), set()
                arrived = {name: dict(batches) for name, batches in self._arrived.items()}
            if not days:
                return
            try:
                self._settle(days, self._rows(arrived, "listings", LISTING_SNAPSHOT, days), self._rows(arrived, "totals", CRAWL_TOTAL, days))
                self._settled.write(self._settled.read() | {name: max(batches, default=-1) for name, batches in arrived.items()})
            except BaseException:
                with self._lock:
                    self._waiting.update(days)
                raise

    def _rows(self, arrived: dict, name: str, schema: T.StructType, days: list[dt.date]) -> DataFrame:
        """The rows of ``days`` in stored batches."""
        folder = f"{self.root}/bronze/{name}"
        paths = [f"{_batch_path(f'{self.root}/bronze', name, epoch)}/snapshot_date={d}" for epoch, held in arrived[name].items() for d in held if d in days]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)

    def _settle(self, days: list[dt.date], rows: DataFrame, totals: DataFrame) -> None:
        """Bring the store in line with ``days``, of which ``rows`` and ``totals`` hold all that has arrived."""
        report = quality.reconcile_counts(rows, totals, self.registry, self.threshold, with_distinct=False)
        accepted = [r[0] for r in quality.completeness_gate(report).where("accepted").select("snapshot_date").collect()]
        listings = None
        if accepted:
            cleaned = clean_snapshot(rows.where(F.col("snapshot_date").isin(accepted)), self.registry)
            listings = normalize_listings(cleaned, self.utc_offset_hours)
        self.store.load_days(listings, [d for d in days if d not in accepted], accepted)


class MartIngest(SnapshotIngest):
    """A :class:`SnapshotIngest` that also keeps the sales mart: facts of days that change are replaced, dimensions grow."""

    with_mart = True


def run_ingest(
    spark: SparkSession,
    listing_dir: str,
    totals_dir: str,
    registry: DataFrame,
    root: str,
    max_files: int = 1,
    available_now: bool = True,
    kind: type[SnapshotIngest] = SnapshotIngest,
):
    """Start the ingest streams (totals first) into a history or, with :class:`MartIngest`, a mart; returns ``(ingest, totals_query, listings_query)``.

    With ``available_now`` the days are settled when all that is available has been stored, else after every batch.
    """
    ingest = kind(spark, root, registry, each_batch=not available_now)
    q_totals = _start(totals_stream(spark, totals_dir, max_files), ingest.on_totals, f"{root}/checkpoints/totals", available_now)
    q_listings = _start(listing_stream(spark, listing_dir, max_files), ingest.on_listings, f"{root}/checkpoints/listings", available_now)
    if available_now:
        ingest.settle_after([q_totals, q_listings])
    return ingest, q_totals, q_listings


def ingested_history(ingest: SnapshotIngest) -> DataFrame:
    """The listing history of everything that has arrived."""
    ingest.settle()
    return ingest.store.history()


def ingested_report(ingest: SnapshotIngest, registry: DataFrame, lag_days: int = 1) -> DataFrame:
    """The daily shop report of the history loaded so far (reloaded days replace their rows)."""
    history = ingested_history(ingest)
    baseline = next(iter(ingest.store.days()), None)
    return reports.daily_shop_report(sales.daily_sales(history, baseline, lag_days), registry)


def ingested_sales(ingest: MartIngest) -> DataFrame:
    """The stored sales facts of everything that has arrived."""
    ingest.settle()
    return ingest.store.table("daily_sale_fact")
