"""The persisted listing history and sales mart, and the jobs that maintain them.

Layout under the warehouse root (all Parquet unless noted)::

    history/current/as_of=<D>/              open versions after loading day D
    history/closed/expiration_date=<D>/     versions that expired on day D
    history/gone/as_of=<D>/                 the last version of every listing with no open
                                            version after day D (what a relisting is priced against)
    mart/product_dim, rating_dim, discount_dim, shop_dim
                                            dimensions; rows are only ever appended when absent
    mart/time_dim/                          one row per loaded reporting day; written last
    mart/daily_sale_fact/sale_date=<R>/     facts of reporting day R, replaced as a whole
    loads/snapshot_date=<D>/                what the load of D did (change summary, row counts)
    reports/completeness/snapshot_date=<D>/ the day's completeness report (CSV with header)

A day D reads the open versions of the previous loaded day (``as_of=P``) and writes new
directories, so a failed write leaves the previous state readable, and a rerun of D
replaces D's directories instead of adding to them.  Every written table is read back
before the next step uses it, which also cuts the lineage.

Loading every accepted day in date order yields the same history as the one-pass backfill
(:func:`shelfstream.operators.history.backfill_history`) and the same facts as
:func:`shelfstream.operators.sales.daily_sales`.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.operators import history as hist
from shelfstream.operators import mart, quality, sales
from shelfstream.operators.cleaning import clean_snapshot
from shelfstream.operators.normalize import normalize_listings
from shelfstream.schemas import CURRENT, EXPIRED, FACT_COLUMNS, HISTORY_COLUMNS, LISTING_SNAPSHOT, OPEN_END, TRACKED
from shelfstream.session import new_workspace
from shelfstream.sources.files import write_report_csv

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("expired", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("new_items", T.LongType()),
    ]
)


def run_concurrently(*tasks):
    """Run independent Spark actions (writes to different tables) as concurrent jobs; returns their results.

    Spark schedules jobs submitted from several driver threads side by side, so small
    per-table writes share the cluster instead of queueing one after another.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


class Warehouse:
    """Paths and reads/writes of one warehouse root (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # ---- paths and existence ------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def _read(self, path: str) -> DataFrame | None:
        if not self.exists(path):
            return None
        return self.spark.read.format(self.fmt).load(path)

    def has_files(self, path: str) -> bool:
        """Whether a table folder holds any data file."""
        if not self.exists(path):
            return False
        return any(not name.startswith(("_", ".")) for name in self._names(path))

    def _names(self, path: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        listing = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        return [f.getPath().getName() for f in listing]

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # ---- load log -----------------------------------------------------------------------
    def load_log(self) -> DataFrame:
        """One row per loaded day, in the log's declared column order (the day is its partition)."""
        df = self._read(self.path("loads"))
        return df.select(*LOAD_LOG_SCHEMA.names) if df is not None else self._empty(LOAD_LOG_SCHEMA)

    def loaded_days(self) -> list[dt.date]:
        """Days whose history load finished (their log row is written after the history)."""
        active = self.load_log().where(F.col("mode") != F.lit("withdrawn"))
        return sorted(r[0] for r in active.select("snapshot_date").distinct().collect())

    def withdraw_day(self, day) -> None:
        """Undo a loaded day that is no longer accepted: its expirations are emptied and its log marks it withdrawn.

        Only days after it depend on it, and those are reloaded by the caller.
        """
        empty = self.spark.createDataFrame([], self.open_versions(day).schema)
        empty.drop("expiration_date").write.mode("overwrite").format(self.fmt).save(self.closed_path(day))
        self.write_load_log(day, "withdrawn", 0)

    def write_load_log(self, day, mode: str, rows_loaded: int, summary: dict | None = None) -> None:
        s = summary or {}
        row = (_as_date(day), mode, rows_loaded, s.get("total"), s.get("expired"), s.get("updated"), s.get("new_items"))
        df = self.spark.createDataFrame([row], LOAD_LOG_SCHEMA).drop("snapshot_date")
        df.write.mode("overwrite").format(self.fmt).save(self.path("loads", f"snapshot_date={_as_date(day)}"))

    # ---- history ------------------------------------------------------------------------
    def current_path(self, day) -> str:
        return self.path("history", "current", f"as_of={_as_date(day)}")

    def closed_path(self, day) -> str:
        return self.path("history", "closed", f"expiration_date={_as_date(day)}")

    def open_versions(self, as_of) -> DataFrame:
        df = self._read(self.current_path(as_of))
        if df is None:
            raise FileNotFoundError(f"no open versions stored for {as_of}")
        return df.select(*HISTORY_COLUMNS)

    def closed_versions(self, until=None, before=None) -> DataFrame | None:
        df = self._read(self.path("history", "closed"))
        if df is None:
            return None
        if until is not None:
            df = df.where(F.col("expiration_date") <= F.lit(_as_date(until)))
        if before is not None:
            df = df.where(F.col("expiration_date") < F.lit(_as_date(before)))
        return df.select(*HISTORY_COLUMNS)

    def history(self, as_of=None) -> DataFrame:
        """The history as it stood after loading ``as_of`` (default: the latest loaded day); empty if no day is loaded."""
        days = self.loaded_days()
        if as_of is None:
            if not days:
                return empty_history(self.spark)
            as_of = days[-1]
        current = self.open_versions(as_of)
        closed = self.closed_versions(until=as_of)
        return current if closed is None else closed.unionByName(current)

    def write_history_day(self, day, expired: DataFrame, current: DataFrame) -> tuple[int, int]:
        """Replace day D's expirations and open-version snapshot; returns (expired, opened) counts."""
        d = F.lit(_as_date(day))
        obs_e, obs_c = Observation("expired"), Observation("current")
        run_concurrently(
            lambda: expired.select(*HISTORY_COLUMNS).drop("expiration_date").observe(obs_e, F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite").format(self.fmt).save(self.closed_path(day)),
            lambda: current.select(*HISTORY_COLUMNS).observe(obs_c, F.count_if(F.col("start_date") == d).alias("n"))
            .write.mode("overwrite").format(self.fmt).save(self.current_path(day)),
        )
        return int(obs_e.get["n"]), int(obs_c.get["n"])

    def gone_path(self, day) -> str:
        return self.path("history", "gone", f"as_of={_as_date(day)}")

    def gone_versions(self, as_of) -> DataFrame:
        df = self._read(self.gone_path(as_of))
        if df is None:
            raise FileNotFoundError(f"no gone listings stored for {as_of}")
        return df.select(*HISTORY_COLUMNS)

    def write_gone(self, day, gone: DataFrame) -> None:
        gone.select(*HISTORY_COLUMNS).write.mode("overwrite").format(self.fmt).save(self.gone_path(day))

    def restore_day(self, day) -> None:
        """Store the open and gone versions as they stood after ``day``, unless they are stored already.

        A history built in one pass stores them for its last day only; those of the days
        before follow from the versions' intervals.
        """
        if self.has_files(self.current_path(day)):
            return
        d = F.lit(_as_date(day))
        started = self.history().where(F.col("start_date") <= d)
        reopened = {"current_flag": F.lit(CURRENT), "expiration_date": F.lit(OPEN_END).cast("date")}
        self.write_gone(day, last_versions(started).where(F.col("expiration_date") <= d))
        current = started.where(F.col("expiration_date") > d).withColumns(reopened)
        current.select(*HISTORY_COLUMNS).write.mode("overwrite").format(self.fmt).save(self.current_path(day))

    def write_load_logs(self, rows: list[tuple]) -> None:
        """Write several days' log rows at once (each day's partition replaced)."""
        df = self.spark.createDataFrame(rows, LOAD_LOG_SCHEMA)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .format(self.fmt)
            .save(self.path("loads"))
        )

    # ---- mart ---------------------------------------------------------------------------
    def mart_table(self, name: str) -> DataFrame | None:
        return self._read(self.path("mart", name))

    def append_absent(self, name: str, rows: DataFrame) -> int:
        """Insert-if-absent by key (the key is derived from the whole tuple); returns rows added."""
        key = mart.DIMENSIONS[name][0] if name in mart.DIMENSIONS else mart.TIME_DIM[0]
        stored = self.mart_table(name)
        batch = rows.dropDuplicates([key])
        if stored is not None:
            batch = batch.join(stored.select(key), key, "left_anti")
        # One job: the stored files are listed when the plan is built, so the appended files
        # are never read by it; the number of rows added is observed during the write.
        obs = Observation(f"append_{name}")
        batch.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").format(self.fmt).save(
            self.path("mart", name)
        )
        return int(obs.get["n"])

    def replace_facts(self, sale_day, facts: DataFrame) -> int:
        """Replace the fact partition of one reporting day (an empty frame clears it); returns its rows."""
        obs = Observation("facts")
        facts.drop("sale_date").observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").format(
            self.fmt
        ).save(self.path("mart", "daily_sale_fact", f"sale_date={_as_date(sale_day)}"))
        return int(obs.get["n"])

    def write_facts(self, facts: DataFrame) -> None:
        """Replace the fact partitions of every reporting day present in ``facts``."""
        (
            facts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_date")
            .format(self.fmt)
            .save(self.path("mart", "daily_sale_fact"))
        )

    def fact_days(self) -> set[dt.date]:
        """Reporting days that have a fact partition, with or without rows."""
        path = self.path("mart", "daily_sale_fact")
        names = self._names(path) if self.exists(path) else []
        return {_as_date(n.removeprefix("sale_date=")) for n in names if n.startswith("sale_date=")}

    def facts(self) -> DataFrame:
        """The stored facts; empty if there are none yet."""
        if not self.has_files(self.path("mart", "daily_sale_fact")):
            return self._empty(sales_fact_schema()).select(*FACT_COLUMNS)
        return self.mart_table("daily_sale_fact").select(*FACT_COLUMNS)

    def loaded_reporting_days(self) -> DataFrame | None:
        return self.mart_table("time_dim")

    # ---- reports ------------------------------------------------------------------------
    def report_path(self, day) -> str:
        return self.path("reports", "completeness", f"snapshot_date={_as_date(day)}")

    def write_report(self, day, report: DataFrame) -> str:
        return write_report_csv(report, self.report_path(day))


# ---- jobs ---------------------------------------------------------------------------------

def last_versions(history: DataFrame) -> DataFrame:
    """The latest version of every listing."""
    latest = history.groupBy("itemid").agg(F.max_by(F.struct(*HISTORY_COLUMNS), F.col("start_date")).alias("_v"))
    return latest.select("_v.*")


def stored_listings(wh: Warehouse, days: list[dt.date]) -> DataFrame:
    """The listings of loaded days as the history has them, copied to a folder that no load of these days overwrites."""
    path = new_workspace(wh.spark, "reload")
    valid = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= F.col("start_date")) & (d < F.col("expiration_date")))
    listings = wh.history().select(*TRACKED, F.explode(valid).alias("snapshot_date"))
    listings.write.partitionBy("snapshot_date").format(wh.fmt).save(path)
    return wh.spark.read.format(wh.fmt).load(path)


def _listings_of_day(snapshots:DataFrame, registry: DataFrame, day, utc_offset_hours: float) -> DataFrame:
    rows = snapshots.where(F.col("snapshot_date") == F.lit(_as_date(day)))
    return normalize_listings(clean_snapshot(rows, registry), utc_offset_hours)


def _baseline(wh: Warehouse, day) -> dt.date:
    days = wh.loaded_days()
    return days[0] if days else _as_date(day)


def _day_facts(wh: Warehouse, day, opened: DataFrame, expired: DataFrame, baseline, lag_days: int, previous=None) -> DataFrame:
    """Facts of the versions opened on ``day``, each priced against its predecessor.

    A changed listing's predecessor expired the same day; a relisted listing's is its last
    version, kept in the previous day's gone table, so the lookup never reads old history.
    """
    d = _as_date(day)
    items = opened.select("itemid").distinct()
    subset = opened.select(*HISTORY_COLUMNS).unionByName(
        expired.join(items, "itemid", "left_semi").select(*HISTORY_COLUMNS)
    )
    if previous is not None:
        subset = subset.unionByName(wh.gone_versions(previous).join(items, "itemid", "left_semi"))
    sale_day = d - dt.timedelta(days=lag_days)
    return sales.daily_sales(subset, baseline, lag_days).where(F.col("sale_date") == F.lit(sale_day))


def _extend_mart(wh: Warehouse, day, opened: DataFrame, facts: DataFrame, lag_days: int) -> dict:
    d = _as_date(day)
    names = list(mart.DIMENSIONS)
    results = run_concurrently(
        *[lambda n=n: wh.append_absent(n, mart.dimension(opened, n)) for n in names],
        lambda: wh.replace_facts(d - dt.timedelta(days=lag_days), facts),
    )
    counts = dict(zip(names, results[:-1]))
    counts["daily_sale_fact"] = results[-1]
    return counts


def _mark_loaded(wh: Warehouse, day, lag_days: int) -> int:
    days = wh.spark.createDataFrame([(_as_date(day),)], "snapshot_date date")
    return wh.append_absent("time_dim", mart.time_dim(days, lag_days))


def apply_day(
    wh: Warehouse,
    snapshots: DataFrame,
    registry: DataFrame,
    day,
    utc_offset_hours: float = 7,
    lag_days: int = 1,
    with_mart: bool = True,
    null_safe: bool = True,
) -> DataFrame | None:
    """Apply one accepted day to the stored history (and mart); returns the day's facts, or None when empty.

    The previous state is the latest loaded day before ``day``; with none, this is the first
    (initial) load.  An empty cleaned snapshot changes nothing.
    """
    listings = _listings_of_day(snapshots, registry, day, utc_offset_hours)
    return apply_listings(wh, listings, day, lag_days, with_mart, null_safe)


def apply_listings(
    wh: Warehouse, listings: DataFrame, day, lag_days: int = 1, with_mart: bool = True, null_safe: bool = True
) -> DataFrame | None:
    """:func:`apply_day` for the day's cleaned and normalised listings."""
    spark = wh.spark
    d = _as_date(day)
    listings = listings.drop("snapshot_date").persist()
    if listings.isEmpty():
        listings.unpersist()
        return None
    before = [x for x in wh.loaded_days() if x < d]
    if not before:
        opened = hist.open_versions(listings, d)
        expired = spark.createDataFrame([], opened.schema)
        n_expired, n_opened = wh.write_history_day(d, expired, opened)
        wh.write_gone(d, expired)
        mode = "initial"
    else:
        wh.restore_day(before[-1])
        prior = wh.open_versions(before[-1])
        changes, _ = hist.incremental_merge(prior, listings, d, null_safe=null_safe)
        changes = changes.persist()
        changes.count()  # fill the cache once before the concurrent writes read it
        expired = changes.where(F.col("current_flag") == EXPIRED)
        opened = changes.where(F.col("current_flag") == CURRENT)
        gone = expired.select("itemid", "start_date").withColumn("_gone", F.lit(True))
        current = (
            prior.join(gone, ["itemid", "start_date"], "left").where(F.col("_gone").isNull()).drop("_gone")
            .unionByName(opened.select(*HISTORY_COLUMNS))
        )
        n_expired, n_opened = wh.write_history_day(d, expired, current)
        # Listings without an open version: yesterday's minus those reopened today, plus today's
        # expirations that opened no successor.
        reopened = opened.select("itemid").distinct()
        gone = (
            wh.gone_versions(before[-1]).join(reopened, "itemid", "left_anti")
            .unionByName(expired.select(*HISTORY_COLUMNS).join(reopened, "itemid", "left_anti"))
        )
        wh.write_gone(d, gone)
        changes.unpersist()
        mode = "incremental"
    listings.unpersist()
    # Read the written day back: later steps use the stored rows, not the lineage.
    current = wh.open_versions(d)
    opened = current.where(F.col("start_date") == F.lit(d))
    expired = wh._read(wh.closed_path(d)).withColumn("expiration_date", F.lit(d)).select(*HISTORY_COLUMNS)
    summary = (
        None
        if mode == "initial"
        else {"total": n_opened + n_expired, "expired": n_expired, "updated": n_opened, "new_items": n_opened - n_expired}
    )
    facts = None
    if with_mart:
        baseline = _baseline(wh, d) if before else d
        facts = _day_facts(wh, d, opened, expired, baseline, lag_days, before[-1] if before else None)
        facts = facts.persist()
        _extend_mart(wh, d, opened, facts, lag_days)
    wh.write_load_log(d, mode, n_opened, summary)
    if with_mart:
        _mark_loaded(wh, d, lag_days)
    return facts


def load_day(
    spark: SparkSession,
    root: str,
    snapshots: DataFrame,
    totals: DataFrame,
    registry: DataFrame,
    day,
    threshold: float = 0.99,
    utc_offset_hours: float = 7,
    lag_days: int = 1,
) -> DataFrame:
    """Gate, history and mart for one snapshot day; returns the facts of versions opened that day.

    The completeness report is written first, even when the day fails.  A rejected or empty
    day returns no rows and changes nothing.  Rerunning a day replaces it; when later days
    were already loaded, they are reloaded after it, from the listings that the history has
    for them, so the state stays equal to loading in date order and ``snapshots`` need only
    hold the day itself.
    """
    wh = Warehouse(spark, root)
    d = _as_date(day)
    day_rows = snapshots.where(F.col("snapshot_date") == F.lit(d))
    day_totals = totals.where(F.col("snapshot_date") == F.lit(d))
    report = quality.reconcile_counts(day_rows, day_totals, registry, threshold).persist()
    wh.write_report(d, report)
    gate = quality.completeness_gate(report)
    accepted = gate.where("accepted").count() > 0
    report.unpersist()
    empty = spark.createDataFrame([], sales_fact_schema())
    if not accepted:
        return empty
    later = [x for x in wh.loaded_days() if x > d]
    kept = stored_listings(wh, later) if later else None
    facts = apply_day(wh, snapshots, registry, d, utc_offset_hours, lag_days)
    if facts is None:
        return empty
    for x in later:
        apply_listings(wh, kept.where(F.col("snapshot_date") == F.lit(x)), x, lag_days)
    stored = wh.facts()
    return stored.where(F.col("sale_date") == F.lit(d - dt.timedelta(days=lag_days)))


def empty_history(spark: SparkSession) -> DataFrame:
    """A history without versions, typed like every other."""
    registry = spark.createDataFrame([], "shop_id bigint, name string, registered_on date")
    listings = _listings_of_day(spark.createDataFrame([], LISTING_SNAPSHOT), registry, dt.date(1970, 1, 1), 0)
    return hist.open_versions(listings.drop("snapshot_date"), dt.date(1970, 1, 1)).select(*HISTORY_COLUMNS)


def sales_fact_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("sale_date", T.DateType()),
            T.StructField("itemid", T.LongType()),
            T.StructField("shopid", T.LongType()),
            T.StructField("rule", T.StringType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("price_unit", T.DoubleType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("product_detail_id", T.StringType()),
            T.StructField("rating_id", T.StringType()),
            T.StructField("discount_id", T.StringType()),
            T.StructField("shop_info_id", T.StringType()),
            T.StructField("time_id", T.StringType()),
        ]
    )


def seed_history(wh: Warehouse, history: DataFrame, days: list, mode: str = "backfill") -> None:
    """Persist a history built in one pass as the state after ``days[-1]``.

    Expired versions go to their ``expiration_date`` partitions and open versions to the
    last day's snapshot; a log row per day records each day as loaded.
    """
    if not days:
        return
    last = _as_date(days[-1])
    h = history.persist()
    h.count()  # fill the cache once before the concurrent writes read it
    run_concurrently(
        lambda: h.where(F.col("current_flag") == EXPIRED)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("expiration_date")
        .format(wh.fmt)
        .save(wh.path("history", "closed")),
        lambda: h.where(F.col("current_flag") == CURRENT).write.mode("overwrite").format(wh.fmt).save(wh.current_path(last)),
        lambda: wh.write_gone(last, last_versions(h).where(F.col("current_flag") == EXPIRED)),
    )
    opened = {r[0]: r[1] for r in h.groupBy("start_date").count().collect()}
    h.unpersist()
    wh.write_load_logs([(_as_date(d), mode, opened.get(_as_date(d), 0), None, None, None, None) for d in days])


def build_mart(
    wh: Warehouse, history: DataFrame, days: DataFrame, baseline, lag_days: int = 1, report_sizes: bool = True
) -> DataFrame | None:
    """Write the five dimensions and the fact from a full history; returns each table's row count.

    Dimension rows are appended only when absent and the fact replaces the reporting days it
    covers, so building twice, or after loading the same days one by one, gives the same tables.
    """
    h = history.persist()
    h.count()  # fill the cache once before the concurrent writes read it
    facts = sales.daily_sales(h, baseline, lag_days)
    stored = wh.fact_days()
    if stored:  # a rebuild: clear the covered days that have no facts any more
        covered = {r[0] - dt.timedelta(days=lag_days) for r in days.select("snapshot_date").distinct().collect()}
        filled = {r[0] for r in facts.select("sale_date").distinct().collect()}
        for day in sorted(stored & covered - filled):
            wh.replace_facts(day, facts.limit(0))
    run_concurrently(
        *[lambda n=n: wh.append_absent(n, mart.dimension(h, n)) for n in mart.DIMENSIONS],
        lambda: wh.write_facts(facts),
    )
    wh.append_absent("time_dim", mart.time_dim(days, lag_days))
    h.unpersist()
    return table_sizes(wh) if report_sizes else None


def table_sizes(wh: Warehouse) -> DataFrame:
    """Rows held by each mart table (counted concurrently)."""

    def size(name):
        files_exist = wh.has_files(wh.path("mart", name))  # a fact without rows has a folder but no file
        return wh.mart_table(name).count() if files_exist else 0

    counts = run_concurrently(*[lambda n=n: size(n) for n in mart.MART_TABLES])
    return wh.spark.createDataFrame(list(zip(mart.MART_TABLES, counts)), "table_name string, row_count bigint")


def missing_fact_keys(wh: Warehouse) -> DataFrame:
    dims = {n: wh.mart_table(n) for n in mart.MART_TABLES if n != "daily_sale_fact"}
    return mart.missing_keys(wh.facts(), dims)
