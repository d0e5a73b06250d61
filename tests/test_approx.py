"""Approximate aggregates against exact answers."""

import os

from pyspark.sql import functions as F

from shelfstream.plans import queries
from shelfstream.plans.catalog import Catalog


def test_distinct_estimate_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {(r[0], r[1]): r[2] for r in queries.approx_distinct_items(spark, folder).collect()}
    exact = {(r[0], r[1]): r[3] for r in queries.count_by_shop(spark, folder).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for k in exact if abs(est[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)
    assert all(est[k] == exact[k] for k in exact if exact[k] < 100)


def test_quantile_ranks_within_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cat = Catalog(spark, folder)
    prices = {}
    for r in cat.accepted_listings.where(F.col("current_price").isNotNull()).select("snapshot_date", "shopid", "current_price").collect():
        prices.setdefault((r[0], r[1]), []).append(r[2])
    for r in queries.price_quantiles_by_shop(spark, folder).collect():
        values = sorted(prices[(r.snapshot_date, r.shopid)])
        n = len(values)
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = next(i + 1 for i, v in enumerate(values) if i + 1 >= q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tol


def test_heavy_hitters_thresholds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    facts = queries.daily_sales(spark, folder)
    q = facts.agg(F.sum(F.when(F.col("quantity") > 0, F.col("quantity")))).first()[0]
    volume = {r[0]: r[1] for r in facts.groupBy("itemid").agg(F.sum("quantity")).collect()}
    got = {r.itemid: r.est_quantity for r in queries.approx_top_sellers(spark, folder).collect()}
    assert all(i in got for i, v in volume.items() if v >= 0.001 * q)
    assert all(volume[i] >= 0.0005 * q and abs(got[i] - volume[i]) <= 0.0005 * q for i in got)
