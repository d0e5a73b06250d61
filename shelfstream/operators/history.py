"""Type-2 listing history (one version per run of equal attributes).

Validity is half-open, ``[start_date, expiration_date)``.  Open versions carry
``current_flag = 'Current'`` and ``expiration_date = 2999-12-31``.

Two ways to build the same history:

* :func:`backfill_history` - one pass over all accepted days (gaps and islands with window
  functions, partitioned by listing);
* :func:`incremental_merge` - one day applied to the open versions (a null-safe full outer
  join, as a daily load does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.joins import null_safe_on
from shelfstream.schemas import CURRENT, EXPIRED, HISTORY_COLUMNS, OPEN_END, TRACKED


def accepted_days(gate: DataFrame) -> DataFrame:
    """Accepted snapshot days numbered in date order: ``(snapshot_date, day_idx)``.

    One row per calendar day, so the numbering window runs over a small, bounded table.
    """
    days = gate.where("accepted").select("snapshot_date").distinct()
    return days.withColumn("day_idx", F.row_number().over(Window.orderBy("snapshot_date")).cast("int"))


def latest_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key (top-1).

    ``row_number() == 1`` lets Spark keep one row per key and map task before the shuffle
    (a window group limit), so a key with many rows never travels whole.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _attrs(cols: list[str]):
    return F.struct(*[F.col(c) for c in cols])


def numbered_days(days: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """Loaded days with their number in date order and the first of them (``baseline``), for each value of the columns ``within`` separately."""
    w = Window.partitionBy(*within)
    return days.select(
        *within,
        "snapshot_date",
        F.row_number().over(w.orderBy("snapshot_date")).cast("int").alias("day_idx"),
        F.min("snapshot_date").over(w).alias("baseline"),
    )


def backfill_history(
    listings: DataFrame, days: DataFrame, tracked: list[str] = TRACKED, first: tuple[str, ...] = (), within: tuple[str, ...] = ()
) -> DataFrame:
    """Full history from normalised listings (one row per listing and day) of accepted days.

    A version starts where the listing appears and either was absent on the previous accepted
    day or differs there in any tracked attribute (nulls equal).  It ends (expires) on the
    accepted day after its last appearance; a version seen on the last accepted day stays open.
    Rows of days not in ``days`` are ignored, so a rejected day is never a deletion.  Columns named in
    ``first`` are taken from a version's first day, whether they change later or not.

    ``within`` names columns of both tables, such as the shop, for each of whose values the history
    is built by itself: ``days`` then has the days of each value, numbered by :func:`numbered_days`,
    and rows of one listing id under two values are two listings.

    The listing rows are shuffled once by ``itemid`` and sorted once by day: version starts
    (``lag``), version ends (``lead``) and the end of each version (``lead`` over the start and
    end rows only) are all windows over that one ordering, and later per-listing windows reuse
    the partitioning.
    """
    # Days of the calendar are few; days of every shop are not, so their joins are left to the optimiser.
    small = (lambda df: df) if within else F.broadcast
    day_lookup = days.select(*within, "snapshot_date", "day_idx", *[c for c in first if c in days.columns])
    rows = listings.join(small(day_lookup), [*within, "snapshot_date"], "inner")
    # Ordered by date (day_idx follows it), which cleaned listings are already sorted by.
    w = Window.partitionBy(*within, "itemid").orderBy("snapshot_date")
    attrs = _attrs(tracked)
    prev_idx = F.lag("day_idx").over(w)
    starts = prev_idx.isNull() | (prev_idx != F.col("day_idx") - 1) | ~F.lag(attrs).over(w).eqNullSafe(attrs)
    marked = rows.withColumn("_start", starts)
    # A row ends its version when the next row of the listing starts a new one (or there is none).
    next_start = F.lead("_start").over(w)
    edges = marked.withColumn("_end", next_start.isNull() | next_start).where(F.col("_start") | F.col("_end"))
    # Among edge rows, the row after a version's first row is its last row (unless it is both).
    last_idx = F.when(F.col("_end"), F.col("day_idx")).otherwise(F.lead("day_idx").over(w))
    versions = edges.withColumn("_last_idx", last_idx).where(F.col("_start"))
    ends = days.select(*within, F.col("day_idx").alias("_end_idx"), F.col("snapshot_date").alias("_end_date"))
    out = versions.withColumn("_end_idx", F.col("_last_idx") + 1).join(small(ends), [*within, "_end_idx"], "left")
    # No accepted day follows the last appearance: the version is still open.
    is_open = F.col("_end_date").isNull()
    return out.select(
        *[F.col(c) for c in dict.fromkeys((*tracked, *within, *first))],
        F.when(is_open, F.lit(CURRENT)).otherwise(F.lit(EXPIRED)).alias("current_flag"),
        F.col("snapshot_date").alias("start_date"),
        F.when(is_open, F.lit(OPEN_END).cast("date")).otherwise(F.col("_end_date")).alias("expiration_date"),
    )


def merge_versions(history: DataFrame, tracked: list[str] = TRACKED) -> DataFrame:
    """The history with touching versions of equal attributes made one, along whole chains; nulls are equal, text is compared exactly.

    Versions separated by an absence stay apart.  Merging again changes nothing.
    """
    by_item = Window.partitionBy("itemid").orderBy("start_date")
    attrs = _attrs(tracked)
    continued = F.lag("expiration_date").over(by_item).eqNullSafe(F.col("start_date")) & F.lag(attrs).over(by_item).eqNullSafe(attrs)
    chained = history.withColumn("_first", ~continued).withColumn("_chain", F.count_if("_first").over(by_item))
    end = F.max_by(F.struct("current_flag", "expiration_date"), "start_date")
    merged = chained.groupBy("itemid", "_chain").agg(F.first(attrs).alias("_attrs"), F.min("start_date").alias("start_date"), end.alias("_end"))
    return merged.select("_attrs.*", "_end.current_flag", "start_date", "_end.expiration_date")


def open_versions(listings: DataFrame, day, tracked: list[str] = TRACKED) -> DataFrame:
    """Listings stamped as versions opened on ``day`` (``'Current'``, expiring 2999-12-31)."""
    return listings.select(
        *tracked,
        F.lit(CURRENT).alias("current_flag"),
        F.lit(day).cast("date").alias("start_date"),
        F.lit(OPEN_END).cast("date").alias("expiration_date"),
    )


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("current_flag") == CURRENT)


def snapshot_diff(
    new: DataFrame, current: DataFrame, tracked: list[str] = TRACKED, null_safe: bool = True
) -> DataFrame:
    """Change capture: a full outer join of the day's listings and the open versions on all tracked attributes.

    Returns only unmatched rows, with ``side`` 'new' (a listing that opens a version) or
    'old' (an open version that expires) and the row's columns (new rows have the tracked
    attributes; old rows keep their validity columns).  With ``null_safe=False`` a row holding
    any null never matches, so it is expired and reopened every day.
    """
    n = new.select(*tracked).withColumn("_n", F.lit(True))
    o = current.select(*tracked, "start_date").withColumn("_o", F.lit(True))
    cond = null_safe_on(n, o, tracked) if null_safe else _plain_on(n, o, tracked)
    joined = n.alias("n").join(o.alias("o"), cond, "full")
    unmatched = joined.where(F.col("_n").isNull() | F.col("_o").isNull())
    side = F.when(F.col("_o").isNull(), F.lit("new")).otherwise(F.lit("old"))
    pick = [F.when(F.col("_o").isNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in tracked]
    return unmatched.select(side.alias("side"), *pick, F.col("o.start_date").alias("old_start_date"))


def _plain_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = left[cols[0]] == right[cols[0]]
    for c in cols[1:]:
        cond = cond & (left[c] == right[c])
    return cond


def stamp_changes(changes: DataFrame, day, tracked: list[str] = TRACKED) -> DataFrame:
    """Old-side rows become versions expired on ``day``; new-side rows open on ``day``."""
    d = F.lit(day).cast("date")
    is_new = F.col("side") == "new"
    return changes.select(
        *tracked,
        F.when(is_new, F.lit(CURRENT)).otherwise(F.lit(EXPIRED)).alias("current_flag"),
        F.when(is_new, d).otherwise(F.col("old_start_date")).alias("start_date"),
        F.when(is_new, F.lit(OPEN_END).cast("date")).otherwise(d).alias("expiration_date"),
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Total changed rows, expired versions, inserted versions and net new listings (may be negative)."""
    return changes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("side") == "old").alias("expired"),
        F.count_if(F.col("side") == "new").alias("updated"),
    ).withColumn("new_items", F.col("updated") - F.col("expired"))


def incremental_merge(
    history: DataFrame, listings: DataFrame, day, tracked: list[str] = TRACKED, null_safe: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Apply one day's listings to a history; returns ``(changed_versions, new_history)``.

    ``changed_versions`` holds exactly the versions expired or opened on ``day``; the new
    history is the untouched versions plus those.  The caller guards against an empty
    snapshot (which would otherwise expire every open version).
    """
    current = current_versions(history)
    changes = stamp_changes(snapshot_diff(listings, current, tracked, null_safe), day, tracked)
    expired_keys = changes.where(F.col("current_flag") == EXPIRED).select("itemid", "start_date")
    untouched = history.join(expired_keys.withColumn("_gone", F.lit(True)), ["itemid", "start_date"], "left").where(
        F.col("_gone").isNull() | (F.col("current_flag") != CURRENT)
    )
    new_history = untouched.select(*HISTORY_COLUMNS).unionByName(changes.select(*HISTORY_COLUMNS))
    return changes, new_history


def history_as_of(history: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: ``start_date <= day < expiration_date``."""
    d = F.lit(day).cast("date")
    return history.where((F.col("start_date") <= d) & (d < F.col("expiration_date")))


def versions_since(history: DataFrame, day=None) -> DataFrame:
    """Versions opened on or after ``day``; every version when ``day`` is None (a rebuild)."""
    if day is None:
        return history
    return history.where(F.col("start_date") >= F.lit(day).cast("date"))
