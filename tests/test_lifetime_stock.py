"""Listing lifetimes and shop stock value on the hand-worked three-day case, plus a brute-force check.

The three-day case is the one of ``test_history_sales`` (every listing has 50 units in stock).
"""

import datetime as dt

from builders import listing
from shelfstream.operators import reports
from test_history_sales import CELLS, D1, D2, D3, make_catalog, rows


def test_listing_lifetime_hand_worked(spark):
    cat = make_catalog(spark, rows())
    got = {
        r.itemid: (r.first_listed, r.last_listed, r.days_listed, r.versions, r.price_changes, r.units_sold, r.revenue)
        for r in reports.listing_lifetime(cat.history, cat.facts, cat.days).collect()
    }
    assert got == {
        1: (D1, D3, 3, 1, 0, 0, 0.0),
        2: (D1, D3, 3, 3, 1, 5, 460.0),
        3: (D1, D3, 2, 2, 0, 6, 360.0),
        4: (D2, D3, 2, 1, 0, 4, 280.0),
        5: (D2, D3, 2, 2, 0, 1, 30.0),
        6: (D1, D2, 2, 2, 0, -1, -40.0),
        7: (D1, D3, 3, 2, 1, 0, 0.0),
    }
    assert sum(v[4] for v in got.values()) == reports.price_change_events(cat.history).count()


def test_shop_stock_value_hand_worked(spark):
    cat = make_catalog(spark, rows())
    got = {(r.snapshot_date, r.listings, r.units, r.stock_value) for r in reports.shop_stock_value(cat.history, cat.days).collect()}
    assert got == {(D1, 5, 250, 15000.0), (D2, 6, 300, 16600.0), (D3, 6, 300, 17600.0)}


def _brute_force_stock(history, accepted_days):
    """Per day, sum stock and stock x price over every version valid that day."""
    out = {}
    for d in accepted_days:
        live = [v for v in history if v.start_date <= d < v.expiration_date]
        if live:
            out[d] = (
                len(live),
                sum(v.stock or 0 for v in live),
                round(sum((v.stock or 0) * (v.current_price or 0) for v in live), 6),
            )
    return out


def test_shop_stock_value_matches_brute_force_with_odd_rows(spark):
    odd = {(7, D2): {"stock": None}, (2, D3): {"stock": 7}, (3, D1): {"stock": 0}}
    unpriced = {(4, D3)}
    r = []
    for item, days in CELLS.items():
        for day, (sold, price) in days.items():
            price = None if (item, day) in unpriced else price
            r.append(listing(day, item, sold, price, **odd.get((item, day), {})))
    # a listing stocked on the last day only, with a stock large enough to stress exact summing
    r.append(listing(D3, 8, 0, 3, stock=10**9, ctime=int(dt.datetime(2024, 3, 3, 1).timestamp())))
    cat = make_catalog(spark, r)
    history = cat.history.collect()
    days = [x.snapshot_date for x in cat.days.collect()]
    got = {
        x.snapshot_date: (x.listings, x.units, round(x.stock_value, 6))
        for x in reports.shop_stock_value(cat.history, cat.days).collect()
    }
    assert got == _brute_force_stock(history, days)
