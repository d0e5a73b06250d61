"""The daily sales report as it stood on each past day.

A snapshot day's figures change after the fact only when files arrive late.  Between two late
arrivals every report is a part of the last one before the next late arrival, which is called a
*state* here.  A state is worked out only from the earliest day on that a later arrival touches,
starting from the last row that each listing had before; all other figures are those of today.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions import SHOP_UTC_OFFSET_HOURS, local_date
from shelfstream.operators import quality, sales
from shelfstream.operators.cleaning import distinct_rows, pick_listings, tag_shop
from shelfstream.operators.history import backfill_history, numbered_days
from shelfstream.operators.normalize import normalize_listings
from shelfstream.schemas import TRACKED


class Known(NamedTuple):
    known_on: dt.date
    state: dt.date  # the day whose knowledge gives this day's report
    since: dt.date  # first snapshot day on which that state differs from today's


def known_days(earliest: dict[dt.date, dt.date], totals_days: list[dt.date]) -> list[Known]:
    """Every day on which something became known, with its state; ``earliest`` has the first snapshot day of the rows staged on a day."""
    out, state, since = [], None, dt.date.min
    for day in sorted({*earliest, *totals_days}, reverse=True):
        if state is None:
            state = day
        out.append(Known(day, state, since))
        if earliest.get(day, day) < day:  # late rows: days before this one knew less
            since = earliest[day] if since == dt.date.min else min(since, earliest[day])
            state = None
    return out[::-1]


def _structs(known: list[Known]):
    return F.array(*[F.struct(*[F.lit(str(v)).cast("date").alias(n) for n, v in zip(Known._fields, k)]) for k in known])


def accepted_by_state(rows: DataFrame, totals: DataFrame, registry: DataFrame, states: list[Known], threshold: float) -> DataFrame:
    """The days that pass the completeness gate in each state, numbered."""
    counts = rows.groupBy("snapshot_date", "staged_on", F.col("shopid").alias("shop_id")).agg(F.count(F.lit(1)).alias("n"))
    held = F.explode(F.filter(F.array(*[F.lit(s.state) for s in states]), lambda s: s >= F.greatest("snapshot_date", "staged_on"))).alias("state")
    counts = counts.select("*", held).groupBy("state", "snapshot_date", "shop_id").agg(F.sum("n").alias("n"))
    expected = totals.groupBy("snapshot_date", "shop_id").agg(F.max("total_items").alias("total_items"))
    grid = quality.shop_day_grid(registry, totals).join(expected, ["snapshot_date", "shop_id"], "left")
    due = F.explode(F.filter(F.array(*[F.lit(s.state) for s in states]), lambda s: s >= F.col("snapshot_date"))).alias("state")
    pairs = grid.select("*", due).join(counts, ["state", "snapshot_date", "shop_id"], "left")
    pairs = pairs.withColumn("crawled_items", F.coalesce("n", F.lit(0))).withColumn("distinct_items", F.lit(None).cast("bigint"))
    report = quality.classify_completeness(pairs, threshold, keep=("state",))
    return numbered_days(quality.completeness_gate(report, within=("state",)).where("accepted"), within=("state",))


def report_as_known(
    snapshots: DataFrame,
    totals: DataFrame,
    registry: DataFrame,
    threshold: float = 0.99,
    utc_offset_hours: float = SHOP_UTC_OFFSET_HOURS,
    lag_days: int = 1,
) -> DataFrame:
    """Per day on which rows or totals became known: the daily sales report of that day, and whether today's differs.

    Rows are known from the day they were staged on, totals from their snapshot day, the registry always.
    A row without a staging time was never known.  Figures are compared as exact decimals.
    """
    spark = snapshots.sparkSession
    rows = snapshots.withColumn("staged_on", local_date(F.unix_seconds("staged_at"), utc_offset_hours)).where("staged_on is not null")
    # One entry for each day of the calendar.
    earliest = dict(rows.groupBy("staged_on").agg(F.min("snapshot_date")).collect())
    known = known_days(earliest, quality.report_days(totals))
    columns = "known_on date, sale_date date, shopid bigint, items_sold bigint, quantity bigint, revenue double, revised boolean"
    if not known:
        return spark.createDataFrame([], columns)
    states = list({k.state: k for k in known}.values())
    today = F.lit(states[-1].state)
    # One row for each state and accepted day.
    days = accepted_by_state(rows, totals, registry, states, threshold).collect()
    days = F.broadcast(spark.createDataFrame(days, "state date, snapshot_date date, day_idx int, baseline date"))

    differing = F.filter(_structs(states), lambda s: (s.state >= F.greatest("snapshot_date", "staged_on")) & (s.since <= F.col("snapshot_date")))
    # Rows are shuffled by listing once, before they are repeated for each state; all later steps are within a listing.
    distinct = distinct_rows(tag_shop(rows, registry))
    held = distinct.withColumn("state", F.explode(F.transform(differing, lambda s: s.state))).drop("staged_on")
    cleaned = pick_listings(held, ("state", "snapshot_date", "itemid"))
    listings = normalize_listings(cleaned, utc_offset_hours, keep=("state", "snapshot_date"))
    accepted = listings.join(days.select("state", "snapshot_date"), ["state", "snapshot_date"], "left_semi")
    following = F.lead("snapshot_date").over(Window.partitionBy("itemid", "state").orderBy("snapshot_date"))
    last_before = F.filter(
        _structs(states), lambda s: (s.state != today) & (s.since > F.col("snapshot_date")) & (F.col("_next").isNull() | (s.since <= F.col("_next")))
    )
    also = F.when(F.col("state") == today, F.transform(last_before, lambda s: s.state)).otherwise(F.array().cast("array<date>"))
    shared = accepted.withColumn("_next", following).withColumn("state", F.explode(F.concat(F.array("state"), also)))
    history = backfill_history(shared.select("state", "snapshot_date", *TRACKED), days, first=("baseline",), within=("state",))

    opened = F.date_add("sale_date", lag_days)
    facts = sales.sale_rows(history, F.col("baseline"), lag_days, within=("state",))
    report = facts.groupBy("state", "sale_date", "shopid").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue").cast("decimal(28,5)")).alias("_exact"),
    )
    figures = F.struct("items_sold", "quantity", "_exact")
    now = F.max(F.when(F.col("state") == today, figures)).over(Window.partitionBy("sale_date", "shopid"))
    shown_on = F.filter(
        _structs(known),
        lambda k: (k.known_on >= opened) & (F.col("state") == F.when(opened >= k.since, k.state).otherwise(today)),
    )
    compared = report.withColumn("revised", ~figures.eqNullSafe(now))
    return compared.select(F.explode(F.transform(shown_on, lambda k: k.known_on)).alias("known_on"), *[c.split()[0] for c in columns.split(", ")[1:]])
