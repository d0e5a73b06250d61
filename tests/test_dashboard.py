"""The dashboard extract agrees with the queries it combines."""

import datetime as dt

from shelfstream.plans import queries


def by_key(df, *cols):
    return {(r.sale_date, r.shopid): tuple(r[c] for c in cols) for r in df.collect()}


def test_dashboard_matches_components(spark, small_dir):
    dash = queries.dashboard_extract(spark, small_dir)
    rows = by_key(dash, "items_sold", "quantity", "revenue", "revenue_rank", "cum_revenue", "avg_revenue_7d", "collection_status")
    report = by_key(queries.daily_shop_report(spark, small_dir), "items_sold", "quantity", "revenue")
    assert rows.keys() == report.keys()
    rank = by_key(queries.shop_revenue_rank(spark, small_dir), "rank")
    running = by_key(queries.running_shop_revenue(spark, small_dir), "cum_revenue")
    moving = by_key(queries.moving_average_sales(spark, small_dir), "avg_revenue_7d")
    status = {
        (r.snapshot_date - dt.timedelta(days=1), r.shop_id): r.status
        for r in queries.reconcile_counts(spark, small_dir).collect()
    }
    for key, (items, qty, rev, rk, cum, avg, st) in rows.items():
        assert (items, qty, rev) == report[key]
        assert rk == rank[key][0]
        assert abs(cum - running[key][0]) < 1e-6
        assert abs(avg - moving[key][0]) < 1e-6
        assert st == status[key] == "Success"
