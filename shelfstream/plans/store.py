"""The lasting sales warehouse: a change log of listings and a sales mart behind one commit record.

For every loaded day the log holds only what changed since the loaded day before: listings that
are new or differ, with all attributes, and a mark for each one that is gone.  The history
follows from it, since a version ends where the next entry of its listing begins.  An entry
depends on two neighbouring days only, so a day can be added, corrected or withdrawn at any
place by writing its own changes and those of the day after it anew.

Facts are kept by reporting day, and dimensions only grow.  Every run writes new folders and
commits them together (:mod:`shelfstream.sources.commits`).
"""

from __future__ import annotations

import bisect
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.operators import mart, quality, sales
from shelfstream.operators.cleaning import clean_snapshot
from shelfstream.operators.normalize import normalize_listings
from shelfstream.plans.warehouse import empty_history, run_concurrently, sales_fact_schema
from shelfstream.schemas import CURRENT, EXPIRED, FACT_COLUMNS, HISTORY_COLUMNS, OPEN_END, TRACKED
from shelfstream.sources.commits import CommitLog, folder_names, matching
from shelfstream.sources.files import write_report_csv

#: Loaded days after which the last entries of all listings are written together, so that a daily run reads no old ones.
DAYS_BETWEEN_SUMMARIES = 16
#: What tells listings apart; where shops are loaded by themselves, the shop does too.
ITEM = ("itemid",)
#: Every sale with the names that its keys stand for; the views' prefix goes into the braces.
SALES = """
SELECT f.sale_date, f.itemid, f.shopid, s.shop_name, p.name, d.discount_rate, f.rule, f.quantity, f.price_unit, f.revenue
FROM global_temp.{0}daily_sale_fact f
JOIN global_temp.{0}product_dim p USING (product_detail_id)
JOIN global_temp.{0}discount_dim d USING (discount_id)
JOIN global_temp.{0}shop_dim s USING (shop_info_id)
"""
INSERTED = "snapshot_date date, table_name string, inserted_rows bigint"


def changes(before: DataFrame, after: DataFrame, day: dt.date, key: tuple[str, ...] = ITEM) -> DataFrame:
    """Log entries of ``day``: listings of ``after`` that ``before`` lacks or has with other attributes, and marks for those that are gone."""
    return _differing(before, after, key, key).withColumn("start_date", F.lit(day))


def changes_by_day(before: DataFrame, after: DataFrame) -> DataFrame:
    """:func:`changes` for several days at once; ``start_date`` in both tables is the day whose entries the row bears on."""
    return _differing(before, after, ITEM, ("start_date", *ITEM))


def _differing(before: DataFrame, after: DataFrame, key: tuple[str, ...], on: tuple[str, ...]) -> DataFrame:
    old = before.select(*on, F.struct(*TRACKED).alias("_old"))
    new = after.select(*on, F.struct(*TRACKED).alias("_new"))
    changed = old.join(new, [*on], "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return changed.select(*on, *[F.col(f"_new.{c}").alias(c) for c in TRACKED if c not in key], F.col("_new").isNull().alias("gone"))


def listings_and_entries(listings: DataFrame, days: list[dt.date]) -> DataFrame:
    """Listings and log entries of all loaded ``days`` as one table, told apart by ``part``.

    ``new`` rows are both, as their listing is new or differs from the loaded day before; ``same`` rows
    are listings only, and ``gone`` rows are the marks for listings that the day before had.  One
    ordering of each listing's days gives all three, and cleaned listings have it already.
    """
    dates = F.array(*[F.lit(d) for d in days])
    numbered = listings.sparkSession.range(1).select(F.posexplode(dates).alias("_at", "snapshot_date"))
    w, attrs = Window.partitionBy("itemid").orderBy("snapshot_date"), F.struct(*TRACKED)
    unchanged = F.lag("_at").over(w).eqNullSafe(F.col("_at") - 1) & F.lag(attrs).over(w).eqNullSafe(attrs)
    ends = (F.col("_at") < len(days) - 1) & ~F.lead("_at").over(w).eqNullSafe(F.col("_at") + 1)
    marked = listings.join(F.broadcast(numbered), "snapshot_date").select("*", unchanged.alias("_unchanged"), ends.alias("_ends"))
    both = marked.withColumn("gone", F.explode(F.when(F.col("_ends"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    return both.select(
        F.when(F.col("gone"), F.get(dates, F.col("_at") + 1)).otherwise(F.col("snapshot_date")).alias("start_date"),
        *[F.col(c) if c in ITEM else F.when(~F.col("gone"), F.col(c)).alias(c) for c in TRACKED],
        "gone",
        F.when(F.col("gone"), "gone").when(F.col("_unchanged"), "same").otherwise("new").alias("part"),
    )


def versions(entries: DataFrame, key: tuple[str, ...] = ITEM) -> DataFrame:
    """The listing history that log entries describe."""
    following = F.lead("start_date").over(Window.partitionBy(*key).orderBy("start_date"))
    return entries.withColumn("_end", following).where("not gone").select(
        *TRACKED,
        F.when(F.col("_end").isNull(), F.lit(CURRENT)).otherwise(F.lit(EXPIRED)).alias("current_flag"),
        "start_date",
        F.coalesce("_end", F.lit(OPEN_END).cast("date")).alias("expiration_date"),
    )


def log_entries(history: DataFrame, key: tuple[str, ...] = ITEM) -> DataFrame:
    """The log entries that describe a history: its versions, and marks where one ends and none follows."""
    following = F.lead("start_date").over(Window.partitionBy(*key).orderBy("start_date"))
    ends = (F.col("current_flag") == EXPIRED) & ~F.col("expiration_date").eqNullSafe(following)
    opened = F.struct(*TRACKED, "start_date", F.lit(False).alias("gone"))
    gone = F.struct(*key, *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in TRACKED if c not in key], F.col("expiration_date").alias("start_date"), F.lit(True).alias("gone"))
    marked = history.withColumn("_ends", ends)
    return marked.select(F.explode(F.when(F.col("_ends"), F.array(opened, gone)).otherwise(F.array(opened))).alias("e")).select("e.*")


def last_entries(entries: DataFrame, key: tuple[str, ...] = ITEM) -> DataFrame:
    """For every listing its last version and, if it is gone since, the mark."""
    opened = F.when(~F.col("gone"), F.col("start_date"))
    last = entries.groupBy(*key).agg(
        F.max_by(F.struct(*entries.columns), opened).alias("_version"), F.max_by(F.struct(*entries.columns), "start_date").alias("_last")
    )
    both = F.when(F.col("_last.gone"), F.array("_version", "_last")).otherwise(F.array("_version"))
    return last.select(F.explode(both).alias("e")).select("e.*")


class SalesStore:
    """History and mart below one root.  A record has the loaded ``days``, the ``log``, ``listings`` and ``facts`` folders by day, and those of the ``dimensions``.

    Without ``with_mart`` only the history is kept.
    """

    def __init__(self, spark: SparkSession, root: str, lag_days: int = 1, with_mart: bool = True):
        self.spark = spark
        self.lag_days = lag_days
        self.with_mart = with_mart
        self.commits = CommitLog(spark, root)

    # ---- reading ------------------------------------------------------------------------
    def _record(self) -> dict:
        fresh = {"days": [], "log": {}, "listings": {}, "facts": {}, "dimensions": {}, "reports": {}, "inserted": [], "summary": None}
        return fresh | self.commits.read()

    def days(self) -> list[dt.date]:
        """The loaded snapshot days in order."""
        return [dt.date.fromisoformat(d) for d in self._record()["days"]]

    def _entries(self, record: dict, until: str = "9999", summary: bool = False) -> DataFrame:
        """The log up to a day; with ``summary`` older entries may be left out if later ones of the same listing follow."""
        start, paths = "", []
        if summary and record["summary"] and record["summary"][0] <= until:
            start, path = record["summary"]
            paths.append(path)
        paths += [p for d, p in record["log"].items() if start < d <= until]
        return self._read(paths, lambda: log_entries(empty_history(self.spark)))

    def _read(self, paths: list[str], empty) -> DataFrame:
        return self.spark.read.parquet(*paths) if paths else empty()

    def _listings(self, record: dict, day: str | None) -> DataFrame:
        """The listings of a loaded day."""
        last = last_entries(self._entries(record, day or "", summary=True))
        return last.join(last.where("gone").select("itemid"), "itemid", "left_anti").select(*TRACKED)

    def history(self) -> DataFrame:
        return versions(self._entries(self._record())).select(*HISTORY_COLUMNS)

    def _facts(self, record: dict, since: str = "") -> DataFrame:
        paths = [p for d, p in record["facts"].items() if d >= since]
        return self._read(paths, lambda: self.spark.createDataFrame([], sales_fact_schema())).select(*FACT_COLUMNS)

    def table(self, name: str) -> DataFrame:
        """``daily_sale_fact`` or a dimension by its name."""
        return self._table(self._record(), name)

    def _table(self, record: dict, name: str) -> DataFrame:
        if name == "daily_sale_fact":
            return self._facts(record)
        if name == "time_dim":
            days = self.spark.createDataFrame([(dt.date.fromisoformat(d),) for d in record["days"]], "snapshot_date date")
            return self._read(record["dimensions"].get(name, []), lambda: mart.time_dim(days, self.lag_days))
        return self._read(record["dimensions"].get(name, []), lambda: mart.dimension(empty_history(self.spark), name))

    def register(self, prefix: str = "") -> None:
        """Offer history and mart to all SQL sessions of this application, as ``global_temp.<prefix>listing_history`` and so on."""
        self.history().createOrReplaceGlobalTempView(f"{prefix}listing_history")
        for name in mart.MART_TABLES:
            self.table(name).createOrReplaceGlobalTempView(f"{prefix}{name}")

    def inserted_rows(self) -> DataFrame:
        """Rows that each run inserted into each table."""
        return self._read(self._record()["inserted"], lambda: self.spark.createDataFrame([], INSERTED))

    # ---- writing ------------------------------------------------------------------------
    def _write(self, df: DataFrame, name: str) -> tuple[str, int]:
        """Write a new folder; returns it with its number of rows."""
        path, seen = self.commits.new_folder(name), Observation()
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(path)
        return path, seen.get["n"]

    def _write_days(self, df: DataFrame, day: str, name: str) -> dict[str, str]:
        """Write rows to one folder for each value of their date column ``day``; returns the folders."""
        path = self.commits.new_folder(name)
        df.withColumn("folder", F.col(day)).hint("rebalance", "folder").write.partitionBy("folder").parquet(path)
        return {f.removeprefix("folder="): f"{path}/{f}" for f in folder_names(self.spark, path) if f.startswith("folder=")}

    def load_day(self, day: dt.date, listings: DataFrame | None) -> bool:
        """Make ``listings`` (cleaned, normalised) those of ``day``, whether it is new, loaded already or older than others; None withdraws the day.

        Returns whether anything changed.  Facts are brought into line from the day's reporting day on.
        An empty table of listings changes nothing.
        """
        if listings is None:
            return self.load_days(None, [day])
        return self.load_days(listings.withColumn("snapshot_date", F.lit(day)))

    def load_days(self, listings: DataFrame | None, withdrawn: list[dt.date] = (), days: list[dt.date] = ()) -> bool:
        """:func:`load_day` for every ``snapshot_date`` of ``listings`` and for all ``withdrawn`` days, in one pass and one commit.

        If the caller names the ``days`` of the listings, an empty store writes listings and log together
        instead of reading the listings again to compare them.
        """
        old = self._record()
        if days and not old["days"]:
            return self._fill(old, listings, sorted(days))
        gone = {str(d) for d in withdrawn} & {*old["days"]}
        new = self._write_days(listings.select("snapshot_date", *TRACKED), "snapshot_date", "listings") if listings is not None else {}
        known = sorted({*new} & {*old["days"]})
        if known:  # leave out days that are as they were
            again = self._listings_of(old | {"listings": new}, {d: d for d in known})
            differing = changes_by_day(self._listings_of(old, {d: d for d in known}), again)
            changed = {str(r[0]) for r in differing.select("start_date").distinct().collect()}
            new = {d: path for d, path in new.items() if d in changed or d not in known}
        touched = sorted({*new, *gone})
        if not touched:
            return False
        days = sorted({*old["days"], *new} - gone)
        record = old | {"days": days, "listings": {d: path for d, path in (old["listings"] | new).items() if d not in gone}}
        if record["summary"] and record["summary"][0] >= touched[0]:
            record["summary"] = None
        # The entries of a day follow from its listings and those of the day before.
        stale = sorted({*new, *[x for d in touched for x in days[bisect.bisect_right(days, d) :][:1]]})
        before = {x: d for x, d in zip(days, days[1:]) if d in stale}
        record["log"] = {d: path for d, path in old["log"].items() if d not in {*touched, *stale}}
        counts = {}
        if stale:
            seen, now = Observation(), old | {"listings": record["listings"]}
            entries = changes_by_day(self._listings_of(now, before), self._listings_of(now, {d: d for d in stale}))
            loaded = F.col("start_date").isin([dt.date.fromisoformat(d) for d in new])
            record["log"] |= self._write_days(entries.observe(seen, F.count_if(loaded).alias("n")), "start_date", "log")
            if new:
                counts["listing_history"] = seen.get["n"]
        return self._finish(old, record, sorted({*touched, *stale}), touched[-1], counts)

    def _fill(self, old: dict, listings: DataFrame, days: list[dt.date]) -> bool:
        """Load the first days of an empty store."""
        path, seen = self.commits.new_folder("listings"), Observation()
        rows = listings_and_entries(listings, days).observe(seen, F.count_if(F.col("part") != "same").alias("n"))
        rows.withColumn("folder", F.col("start_date")).hint("rebalance", "folder").write.partitionBy("folder", "part").parquet(path)
        parts = {tuple(f.split("/")[-2:]) for f in matching(self.spark, f"{path}/folder=*/part=*")}

        def holding(*names: str) -> dict[str, str]:
            found = sorted({folder for folder, part in parts if part.removeprefix("part=") in names})
            return {f.removeprefix("folder="): f"{path}/{f}/part={{{','.join(names)}}}" for f in found}

        held = holding("new", "same")
        if len(held) < len(days):  # a day without listings is not loaded, so its neighbours are compared with each other
            return bool(held) and self._fill(old, listings, [dt.date.fromisoformat(d) for d in held])
        record = old | {"days": [*held], "listings": held, "log": holding("new", "gone")}
        return self._finish(old, record, [*held], days[-1].isoformat(), {"listing_history": seen.get["n"]})

    def _finish(self, old: dict, record: dict, written: list[str], last: str, counts: dict[str, int]) -> bool:
        """Commit a record with new log entries of the days ``written``, after what else follows from them."""
        days = record["days"]
        if self.with_mart:
            self._bring_into_line(old, record, written, counts)
        if len([x for x in days if x > (record["summary"] or [""])[0]]) > DAYS_BETWEEN_SUMMARIES:
            record["summary"] = [days[-1], self._write(last_entries(self._entries(record, summary=True)), "summary")[0]]
        self._commit(record, dt.date.fromisoformat(last), counts)
        return True

    def _listings_of(self, record: dict, days: dict[str, str]) -> DataFrame:
        """The listings of several loaded days; ``start_date`` is the date that ``days`` gives for each."""
        dated = [
            (self.spark.read.parquet(record["listings"][d]) if d in record["listings"] else self._listings(record, d))
            .select(*TRACKED, F.lit(dt.date.fromisoformat(start)).alias("start_date"))
            for d, start in days.items()
        ]
        return reduce(DataFrame.unionByName, dated) if dated else empty_history(self.spark).select(*TRACKED, "start_date")

    def _commit(self, record: dict, day: dt.date, counts: dict[str, int]) -> None:
        rows = self.spark.createDataFrame([(day, name, n) for name, n in counts.items()], INSERTED)
        self.commits.write(record | {"inserted": [*record["inserted"], self._write(rows.coalesce(1), "inserted")[0]]})

    def _bring_into_line(self, old: dict, record: dict, written: list[str], counts: dict[str, int]) -> None:
        """Facts and dimensions after the log of the days ``written`` has changed; the facts' keys are checked before anything is committed."""
        spark, lag = self.spark, dt.timedelta(days=self.lag_days)
        new = self._read([record["log"][d] for d in written if d in record["log"]], lambda: self._entries({"log": {}, "summary": None}))
        everything = old["days"][:1] != record["days"][:1]  # the first day decides on the rule of every later sale
        first = "" if everything else str(dt.date.fromisoformat(written[0]) - lag)
        touched = new.select("itemid").union(self._read([old["log"][d] for d in written if d in old["log"]], lambda: new).select("itemid")).distinct()
        entries = self._entries(record, summary=True)
        if not everything:
            entries = entries.join(touched, "itemid", "left_semi")
        baseline = record["days"][0] if record["days"] else None
        due = sales.daily_sales(versions(entries), baseline, self.lag_days).where(F.col("sale_date") >= F.lit(first or "0001-01-01").cast("date"))
        path, counts["daily_sale_fact"] = self._write(due, "due_facts")
        due = spark.read.parquet(path)
        stored = self._facts(old, first)
        mine = stored if everything else stored.join(touched, "itemid", "left_semi").select(*FACT_COLUMNS)
        differing = due.exceptAll(mine).union(mine.exceptAll(due)) if any(k >= first for k in old["facts"]) else due
        stale = {str(r[0]) for r in differing.select("sale_date").distinct().collect()}
        others = stored.limit(0) if everything else stored.join(touched, "itemid", "left_anti")
        replaced = due.unionByName(others).where(F.col("sale_date").isin([dt.date.fromisoformat(s) for s in stale]))
        kept = {k: v for k, v in old["facts"].items() if k not in stale}
        record["facts"] = kept | (self._write_days(replaced, "sale_date", "facts") if stale else {})

        def append(name: str) -> tuple[str, int]:
            key = mart.DIMENSIONS[name][0]
            rows = mart.dimension(new.where("not gone"), name)
            return self._write(rows.join(self._table(old, name).select(key), key, "left_anti"), name)

        added = dict(zip(mart.DIMENSIONS, run_concurrently(*[lambda n=n: append(n) for n in mart.DIMENSIONS])))
        record["dimensions"] = {name: [*old["dimensions"].get(name, []), path] for name, (path, _) in added.items()}
        counts.update({name: n for name, (_, n) in added.items()})
        time_dim = self._table(record, "time_dim").coalesce(1)
        record["dimensions"]["time_dim"] = [self._write(time_dim, "time_dim")[0]]
        counts["time_dim"] = len(set(record["days"]) - set(old["days"]))
        self.check_keys(record, due)

    def check_keys(self, record: dict, facts: DataFrame) -> None:
        """Raise an error if a fact has a key that its dimension lacks."""
        names = [n for n in mart.MART_TABLES if n != "daily_sale_fact"]
        missing = mart.missing_keys(facts, {n: self._table(record, n) for n in names}).count()
        if missing:
            raise ValueError(f"{missing} facts have a key that is missing from its dimension")

    def take_over(self, history: DataFrame, days: list[dt.date]) -> None:
        """Start the store with a whole history over the snapshot ``days``, as if they had been loaded one by one."""
        old = self._record()
        if old["days"]:
            raise ValueError("the store holds days already")
        if not days:
            return
        log = self._write_days(log_entries(history), "start_date", "log")
        record = old | {"days": sorted(map(str, days)), "log": log}
        counts = {"listing_history": self._entries(record).where("not gone").count()}
        self._bring_into_line(old, record, sorted(log), counts)
        self._commit(record, days[-1], counts)

    def run(self, day: dt.date, rows: DataFrame, totals: DataFrame, registry: DataFrame, threshold: float = 0.99, utc_offset_hours: float = 7) -> bool:
        """The daily run: report on the completeness of the day's staged ``rows``, and load them if every shop is complete.

        Returns whether the day is accepted.  A day that is not accepted leaves history and mart alone.
        """
        of_day = F.col("snapshot_date") == F.lit(day)
        rows = rows.where(of_day).persist()  # the staged files are parsed once for report and load
        report = quality.reconcile_counts(rows, totals.where(of_day), registry, threshold).persist()
        path = write_report_csv(report, self.commits.new_folder("reports"))
        accepted = not quality.completeness_gate(report).where("accepted").isEmpty()
        report.unpersist()
        record = self._record()
        self.commits.write(record | {"reports": record["reports"] | {str(day): path}})
        if accepted:
            self.load_day(day, normalize_listings(clean_snapshot(rows, registry), utc_offset_hours))
        rows.unpersist()
        return accepted

    def reports(self) -> dict[dt.date, str]:
        """The folder of each day's latest completeness report."""
        return {dt.date.fromisoformat(d): path for d, path in self._record()["reports"].items()}
