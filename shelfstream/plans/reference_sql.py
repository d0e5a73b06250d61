"""Plain-SQL definitions (DuckDB dialect) of the read-only queries, used by the tests as an
independent second implementation.  Each constant is a complete statement over the views
``listing_snapshots``, ``crawl_totals`` and ``shop_registry``, named for what it computes.
Queries whose output carries surrogate keys have no entry: key text is implementation
specific, so tests compare those queries on attributes instead.
"""

from __future__ import annotations

from pathlib import Path

CATALOG_CHAIN = (Path(__file__).parent / "sql" / "catalog_chain.sql").read_text()


def _q(select: str) -> str:
    return "WITH " + CATALOG_CHAIN + "\n" + select


LATEST_ACCEPTED = "(SELECT MAX(snapshot_date) FROM days)"
MIDDLE_ACCEPTED = "(SELECT snapshot_date FROM days WHERE day_idx = (SELECT (COUNT(*) + 1) // 2 FROM days))"

RECONCILE_COUNTS = _q("SELECT * FROM report")
COMPLETENESS_GATE = _q("SELECT snapshot_date, accepted, failed_shops FROM gate")
COUNT_BY_SHOP = _q("SELECT snapshot_date, shopid, n AS rows, distinct_items FROM shop_counts")
PAIR_COUNTS = _q("SELECT snapshot_date, shop_id, shop_name, total_items, crawled_items FROM pairs")
CLEAN_SNAPSHOT = _q("SELECT * FROM cleaned")
TAG_SHOP = _q(
    "SELECT snapshot_date, itemid, shopid, shop_name, historical_sold, stock, staged_at FROM tagged"
)
NORMALIZE_LISTINGS = (
    "WITH cleaned AS (SELECT * FROM listing_snapshots), "
    + CATALOG_CHAIN[CATALOG_CHAIN.index("normalized AS (") : CATALOG_CHAIN.index("listings AS (")].rstrip().rstrip(",")
    + "\nSELECT * FROM normalized"
)
UNION_SHOPS = _q(
    "SELECT s.snapshot_date, s.itemid, s.shopid, s.shop_name, s.historical_sold, s.stock, s.staged_at "
    "FROM listing_snapshots s WHERE s.shopid IN (SELECT shop_id FROM shop_registry) "
    f"AND s.snapshot_date = {LATEST_ACCEPTED}"
)
SHOP_NAME_MISMATCHES = _q(
    "SELECT s.snapshot_date, s.shopid, s.shop_name AS printed_name, r.name AS registry_name, COUNT(*) AS rows "
    "FROM listing_snapshots s JOIN shop_registry r ON s.shopid = r.shop_id WHERE s.shop_name <> r.name "
    "GROUP BY 1, 2, 3, 4"
)
BACKFILL_HISTORY = _q("SELECT * FROM history")
HISTORY_AS_OF = _q(
    f"SELECT * FROM history WHERE start_date <= {MIDDLE_ACCEPTED} AND {MIDDLE_ACCEPTED} < expiration_date"
)
VERSIONS_SINCE = _q(f"SELECT * FROM history WHERE start_date >= {LATEST_ACCEPTED}")
CLASSIFY_SALES = _q("SELECT itemid, start_date, rule, quantity, price_unit FROM priced")
PREVIOUS_VERSION = _q(
    "SELECT itemid, start_date, "
    "CASE WHEN prev_expiration_date = start_date THEN prev_start_date END AS prev_start_date, "
    "CASE WHEN prev_expiration_date = start_date THEN prev_historical_sold END AS prev_historical_sold, "
    "CASE WHEN prev_expiration_date = start_date THEN prev_current_price END AS prev_current_price FROM linked"
)
LAST_CLOSED_VERSION = _q(
    "SELECT v.itemid, v.start_date, c.start_date AS closed_start_date, c.expiration_date AS closed_expiration_date, "
    "c.historical_sold AS closed_historical_sold FROM history v LEFT JOIN LATERAL ("
    "  SELECT * FROM history h WHERE h.itemid = v.itemid AND h.expiration_date <= v.start_date "
    "  ORDER BY h.expiration_date DESC LIMIT 1) c ON TRUE"
)
FIRST_SEEN = _q(
    "SELECT itemid, arg_min(shopid, start_date) AS shopid, arg_min(create_time, start_date) AS create_time, "
    "MIN(start_date) AS first_date, arg_min(create_time, start_date) >= (SELECT b FROM baseline) AS launched "
    "FROM history GROUP BY itemid"
)
COUNTER_DELTA = _q(
    "SELECT itemid, start_date, historical_sold, prev_historical_sold, "
    "historical_sold - prev_historical_sold AS delta, "
    "COALESCE(prev_expiration_date < start_date, FALSE) AS gap FROM linked"
)
CHANGE_SUMMARY = _q(
    "SELECT d.snapshot_date, "
    "(SELECT COUNT(*) FROM history WHERE current_flag = 'Expired' AND expiration_date = d.snapshot_date) "
    "+ (SELECT COUNT(*) FROM history WHERE start_date = d.snapshot_date) AS total, "
    "(SELECT COUNT(*) FROM history WHERE current_flag = 'Expired' AND expiration_date = d.snapshot_date) AS expired, "
    "(SELECT COUNT(*) FROM history WHERE start_date = d.snapshot_date) AS updated, "
    "(SELECT COUNT(*) FROM history WHERE start_date = d.snapshot_date) "
    "- (SELECT COUNT(*) FROM history WHERE current_flag = 'Expired' AND expiration_date = d.snapshot_date) AS new_items "
    "FROM days d WHERE d.day_idx > 1"
)
DAILY_SHOP_REPORT = _q("SELECT * FROM shop_report")
WEEKLY_SHOP_SALES = _q(
    "SELECT CAST(date_trunc('week', f.sale_date) AS DATE) AS week_start, f.shopid, r.name AS shop_name, "
    "COUNT(*) AS items_sold, SUM(f.quantity) AS quantity, SUM(f.revenue) AS revenue "
    "FROM facts f LEFT JOIN shop_registry r ON r.shop_id = f.shopid GROUP BY 1, 2, 3"
)
MONTHLY_SHOP_SALES = _q(
    "SELECT year(sale_date) AS year, month(sale_date) AS month, shopid, COUNT(*) AS items_sold, "
    "SUM(quantity) AS quantity, SUM(revenue) AS revenue FROM facts GROUP BY 1, 2, 3 "
    "UNION ALL SELECT year(sale_date), month(sale_date), NULL, COUNT(*), SUM(quantity), SUM(revenue) "
    "FROM facts GROUP BY 1, 2"
)
TOP_ITEMS_BY_REVENUE = _q(
    "SELECT sale_date, shopid, rank, itemid, quantity, revenue FROM ("
    "  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_date, shopid ORDER BY revenue DESC, itemid ASC) AS rank "
    "  FROM facts) WHERE rank <= 10"
)
SHOP_REVENUE_RANK = _q(
    "SELECT sale_date, shopid, revenue, "
    "1 + (SELECT COUNT(*) FROM shop_report o WHERE o.sale_date = s.sale_date AND o.revenue > s.revenue) AS rank "
    "FROM shop_report s"
)
RUNNING_SHOP_REVENUE = _q(
    "SELECT s.sale_date, s.shopid, "
    "(SELECT SUM(quantity) FROM shop_report o WHERE o.shopid = s.shopid AND o.sale_date <= s.sale_date) AS cum_quantity, "
    "(SELECT SUM(revenue) FROM shop_report o WHERE o.shopid = s.shopid AND o.sale_date <= s.sale_date) AS cum_revenue "
    "FROM shop_report s"
)
SHOP_SHARE_OF_REVENUE = _q(
    "SELECT s.sale_date, s.shopid, s.revenue, "
    "CASE WHEN t.total <> 0 THEN s.revenue / t.total END AS share FROM shop_report s "
    "JOIN (SELECT sale_date, SUM(revenue) AS total FROM shop_report GROUP BY 1) t USING (sale_date)"
)
MOVING_AVERAGE_SALES = _q(
    "SELECT r.sale_date, f.shopid, SUM(f.quantity) / ANY_VALUE(r.n) AS avg_quantity_7d, "
    "SUM(f.revenue) / ANY_VALUE(r.n) AS avg_revenue_7d FROM ("
    "  SELECT d.snapshot_date - 1 AS sale_date, (SELECT COUNT(*) FROM days e "
    "     WHERE e.snapshot_date - 1 BETWEEN d.snapshot_date - 7 AND d.snapshot_date - 1) AS n FROM days d) r "
    "JOIN facts f ON f.sale_date BETWEEN r.sale_date - 6 AND r.sale_date GROUP BY r.sale_date, f.shopid"
)
NEGATIVE_SALES = _q("SELECT sale_date, itemid, shopid, rule, quantity, revenue FROM facts WHERE quantity < 0")
ITEM_SALES_TOTALS = _q(
    "SELECT itemid, arg_max(shopid, sale_date) AS shopid, COUNT(*) AS sale_days, SUM(quantity) AS quantity, "
    "SUM(revenue) AS revenue, MIN(sale_date) AS first_sale, MAX(sale_date) AS last_sale FROM facts GROUP BY itemid"
)
NEW_LAUNCHES = _q(
    "SELECT start_date - 1 AS sale_date, shopid, COUNT(*) AS launches, SUM(quantity) AS quantity, "
    "SUM(quantity * price_unit) AS revenue FROM priced WHERE rule = 'launched' GROUP BY 1, 2"
)
DISCOUNT_BAND_SALES = _q(
    "SELECT sale_date, discount_rate, COUNT(*) AS items_sold, SUM(quantity) AS quantity, SUM(revenue) AS revenue "
    "FROM facts GROUP BY 1, 2"
)
LAUNCH_COHORT_SALES = _q(
    "SELECT CAST(date_trunc('month', create_time) AS DATE) AS cohort, "
    "CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, COUNT(DISTINCT itemid) AS listings, "
    "SUM(quantity) AS quantity, SUM(revenue) AS revenue FROM facts GROUP BY 1, 2"
)
SHOP_PRICE_PROFILE = _q(
    "SELECT snapshot_date, shopid, COUNT(*) AS listings, MIN(current_price) AS min_price, "
    "MAX(current_price) AS max_price, AVG(current_price) AS avg_price FROM listings GROUP BY 1, 2"
)
RATING_TREND = _q(
    "SELECT snapshot_date, shopid, SUM(total_vote) AS votes, "
    "CASE WHEN SUM(total_vote) <> 0 THEN SUM(rating_star * total_vote) / SUM(total_vote) END AS avg_star "
    "FROM listings WHERE rating_star IS NOT NULL AND total_vote IS NOT NULL GROUP BY 1, 2"
)
PRICE_CHANGE_EVENTS = _q(
    "SELECT itemid, shopid, start_date AS change_date, prev_current_price AS old_price, current_price AS new_price, "
    "CASE WHEN prev_current_price <> 0 THEN current_price / prev_current_price - 1 END AS change_ratio "
    "FROM linked WHERE prev_expiration_date = start_date AND prev_current_price IS DISTINCT FROM current_price"
)
DELISTED_ITEMS = _q(
    "SELECT h.itemid, h.shopid, h.expiration_date AS delisted_date, "
    "(SELECT MIN(n.start_date) FROM history n WHERE n.itemid = h.itemid AND n.start_date > h.start_date) AS returned_date "
    "FROM history h WHERE h.current_flag = 'Expired' AND NOT EXISTS ("
    "  SELECT 1 FROM history n WHERE n.itemid = h.itemid AND n.start_date = h.expiration_date)"
)
RELISTED_ITEMS = _q(
    "SELECT v.itemid, v.shopid, v.prev_expiration_date AS absent_from, v.start_date AS back_on, "
    "CAST((SELECT COUNT(*) FROM days d WHERE d.snapshot_date >= v.prev_expiration_date "
    "AND d.snapshot_date < v.start_date) AS INTEGER) AS missed_days "
    "FROM linked v WHERE v.prev_expiration_date < v.start_date"
)
STOCKOUT_ITEMS = _q(
    "SELECT itemid, arg_min(shopid, start_date) FILTER (WHERE stock = 0) AS shopid, "
    "MIN(start_date) FILTER (WHERE stock = 0) AS stockout_date, "
    "(SELECT MIN(l.start_date) FROM history l WHERE l.itemid = h.itemid AND l.stock > 0 AND l.start_date > "
    " (SELECT MIN(z.start_date) FROM history z WHERE z.itemid = h.itemid AND z.stock = 0)) AS restock_date "
    "FROM history h GROUP BY itemid HAVING COUNT(*) FILTER (WHERE stock = 0) > 0"
)
LATE_STAGED_FILES = _q(
    "SELECT snapshot_date, shopid, MAX(staged_at) AS staged_at, "
    "CAST(DATE '1970-01-01' + CAST(FLOOR((epoch(MAX(staged_at)) + 25200) / 86400) AS INTEGER) - snapshot_date AS INTEGER) "
    "AS days_late FROM listing_snapshots GROUP BY 1, 2 "
    "HAVING DATE '1970-01-01' + CAST(FLOOR((epoch(MAX(staged_at)) + 25200) / 86400) AS INTEGER) > snapshot_date"
)
DUPLICATE_ROWS_REPORT = _q(
    "SELECT snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT itemid) AS listings, "
    "COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM listing_snapshots x WHERE x.snapshot_date = s.snapshot_date)) "
    "AS exact_repeats, "
    "(SELECT COUNT(*) FROM (SELECT itemid FROM (SELECT DISTINCT * FROM listing_snapshots x "
    "  WHERE x.snapshot_date = s.snapshot_date) GROUP BY itemid HAVING COUNT(*) > 1)) AS conflicting_listings "
    "FROM listing_snapshots s GROUP BY snapshot_date"
)
QUARANTINE_BAD_ROWS = _q(
    "SELECT snapshot_date, itemid, reason, COUNT(*) AS rows FROM ("
    "  SELECT snapshot_date, itemid, 'unregistered_shop' AS reason FROM listing_snapshots "
    "    WHERE shopid NOT IN (SELECT shop_id FROM shop_registry) "
    "  UNION ALL SELECT snapshot_date, itemid, 'rating_missing' FROM listing_snapshots "
    "    WHERE item_rating IS NULL OR item_rating.rating_star IS NULL "
    "  UNION ALL SELECT snapshot_date, itemid, 'rating_counts_short' FROM listing_snapshots "
    "    WHERE len(item_rating.rating_count) < 6 "
    "  UNION ALL SELECT snapshot_date, itemid, 'discount_missing' FROM listing_snapshots WHERE raw_discount IS NULL "
    "  UNION ALL SELECT snapshot_date, itemid, 'image_missing' FROM listing_snapshots WHERE image IS NULL "
    "  UNION ALL SELECT snapshot_date, itemid, 'created_after_snapshot' FROM listing_snapshots "
    "    WHERE DATE '1970-01-01' + CAST(FLOOR((ctime + 25200) / 86400) AS INTEGER) > snapshot_date"
    ") GROUP BY 1, 2, 3"
)
CATALOGUE_SIZE_BY_SHOP = _q(
    "SELECT d.snapshot_date, s.shopid, "
    "(SELECT COUNT(*) FROM history h WHERE h.shopid = s.shopid AND h.start_date <= d.snapshot_date "
    "   AND d.snapshot_date < h.expiration_date) AS active, "
    "(SELECT COUNT(DISTINCT h.itemid) FROM history h WHERE h.shopid = s.shopid AND h.start_date = d.snapshot_date "
    "   AND NOT EXISTS (SELECT 1 FROM history x WHERE x.itemid = h.itemid AND x.current_flag = 'Expired' "
    "   AND x.expiration_date = d.snapshot_date)) AS appeared, "
    "(SELECT COUNT(DISTINCT h.itemid) FROM history h WHERE h.shopid = s.shopid AND h.current_flag = 'Expired' "
    "   AND h.expiration_date = d.snapshot_date "
    "   AND NOT EXISTS (SELECT 1 FROM history x WHERE x.itemid = h.itemid AND x.start_date = d.snapshot_date)) "
    "   AS disappeared "
    "FROM days d, (SELECT DISTINCT shopid FROM history) s "
    "WHERE EXISTS (SELECT 1 FROM history h WHERE h.shopid = s.shopid AND ((h.start_date <= d.snapshot_date "
    "   AND d.snapshot_date < h.expiration_date) OR (h.current_flag = 'Expired' AND h.expiration_date = d.snapshot_date)))"
)
DORMANT_LISTINGS = _q(
    "SELECT h.itemid, arg_max(h.shopid, h.start_date) AS shopid, "
    "CAST((SELECT COUNT(*) FROM days d JOIN history v ON v.itemid = h.itemid AND v.start_date <= d.snapshot_date "
    "  AND d.snapshot_date < v.expiration_date) AS INTEGER) AS days_listed "
    "FROM history h WHERE h.itemid NOT IN (SELECT itemid FROM facts) GROUP BY h.itemid "
    "HAVING COUNT(DISTINCT COALESCE(CAST(h.historical_sold AS VARCHAR), 'null')) = 1"
)
SHOP_STOCK_VALUE = _q(
    "SELECT d.snapshot_date, h.shopid, COUNT(*) AS listings, COALESCE(SUM(h.stock), 0) AS units, "
    "COALESCE(SUM(h.stock * h.current_price), 0) AS stock_value "
    "FROM days d JOIN history h ON h.start_date <= d.snapshot_date AND d.snapshot_date < h.expiration_date "
    "GROUP BY 1, 2"
)
LISTING_LIFETIME = _q(
    "SELECT l.itemid, l.shopid, l.first_listed, a.last_listed, CAST(a.days_listed AS INTEGER) AS days_listed, "
    "l.versions, l.price_changes, COALESCE(s.units_sold, 0) AS units_sold, COALESCE(s.revenue, 0) AS revenue "
    "FROM (SELECT itemid, arg_max(shopid, start_date) AS shopid, MIN(start_date) AS first_listed, COUNT(*) AS versions, "
    "  COUNT(*) FILTER (WHERE prev_exp = start_date AND prev_price IS DISTINCT FROM current_price) AS price_changes "
    "  FROM (SELECT *, LAG(expiration_date) OVER w AS prev_exp, LAG(current_price) OVER w AS prev_price FROM history "
    "    WINDOW w AS (PARTITION BY itemid ORDER BY start_date)) GROUP BY itemid) l "
    "JOIN (SELECT v.itemid, MAX(d.snapshot_date) AS last_listed, COUNT(*) AS days_listed FROM days d "
    "  JOIN history v ON v.start_date <= d.snapshot_date AND d.snapshot_date < v.expiration_date GROUP BY v.itemid) a "
    "  ON a.itemid = l.itemid "
    "LEFT JOIN (SELECT itemid, SUM(quantity) AS units_sold, SUM(revenue) AS revenue FROM facts GROUP BY itemid) s "
    "  ON s.itemid = l.itemid"
)
LOAD_LOG = _q(
    "SELECT d.snapshot_date, CASE WHEN d.day_idx = 1 THEN 'initial' ELSE 'incremental' END AS mode, "
    "(SELECT COUNT(*) FROM history h WHERE h.start_date = d.snapshot_date) AS rows_loaded, "
    "CASE WHEN d.day_idx > 1 THEN o.n + e.n END AS total, CASE WHEN d.day_idx > 1 THEN e.n END AS expired, "
    "CASE WHEN d.day_idx > 1 THEN o.n END AS updated, CASE WHEN d.day_idx > 1 THEN o.n - e.n END AS new_items "
    "FROM days d, "
    "LATERAL (SELECT COUNT(*) AS n FROM history h WHERE h.start_date = d.snapshot_date) o, "
    "LATERAL (SELECT COUNT(*) AS n FROM history h WHERE h.current_flag = 'Expired' "
    "  AND h.expiration_date = d.snapshot_date) e"
)
LOAD_COUNTS = _q(
    "SELECT d.snapshot_date, "
    "(SELECT COUNT(*) FROM history WHERE start_date = d.snapshot_date) AS versions_opened, "
    "(SELECT COUNT(*) FROM (SELECT MIN(start_date) AS f FROM history GROUP BY itemid, name, stock, historical_sold, "
    "  price_before_discount, images_url, create_time) WHERE f = d.snapshot_date) AS product_rows, "
    "(SELECT COUNT(*) FROM (SELECT MIN(start_date) AS f FROM history GROUP BY rating_star, total_vote, five_stars, "
    "  four_stars, three_stars, two_stars, one_star, liked_count, cmt_count) WHERE f = d.snapshot_date) AS rating_rows, "
    "(SELECT COUNT(*) FROM (SELECT MIN(start_date) AS f FROM history GROUP BY discount) WHERE f = d.snapshot_date) "
    "  AS discount_rows, "
    "(SELECT COUNT(*) FROM (SELECT MIN(start_date) AS f FROM history GROUP BY shopid, shop_name, shop_rating) "
    "  WHERE f = d.snapshot_date) AS shop_rows, "
    "1 AS time_rows, (SELECT COUNT(*) FROM facts WHERE sale_date = d.snapshot_date - 1) AS fact_rows FROM days d"
)
PENDING_DATES = _q(
    f"SELECT snapshot_date, snapshot_date - 1 AS sale_date FROM days WHERE snapshot_date > {MIDDLE_ACCEPTED}"
)
SHOP_RATING_CHANGES = _q(
    "SELECT shopid, snapshot_date, old_rating, new_rating, "
    "(SELECT COUNT(*) FROM history h WHERE h.shopid = m.shopid AND h.start_date = m.snapshot_date) AS versions_opened "
    "FROM (SELECT shopid, snapshot_date, new_rating, LAG(new_rating) OVER w AS old_rating, "
    "      LAG(1) OVER w AS has_prev FROM ("
    "  SELECT shopid, snapshot_date, arg_max(shop_rating, n * 1e9 + COALESCE(shop_rating, -1e8)) AS new_rating "
    "  FROM (SELECT shopid, snapshot_date, shop_rating, COUNT(*) AS n FROM listings GROUP BY 1, 2, 3) "
    "  GROUP BY 1, 2) WINDOW w AS (PARTITION BY shopid ORDER BY snapshot_date)) m "
    "WHERE has_prev IS NOT NULL AND old_rating IS DISTINCT FROM new_rating"
)

# Query name -> reference statement.
BY_QUERY = {
    "reconcile_counts": RECONCILE_COUNTS,
    "completeness_gate": COMPLETENESS_GATE,
    "count_by_shop": COUNT_BY_SHOP,
    "pair_counts": PAIR_COUNTS,
    "clean_snapshot": CLEAN_SNAPSHOT,
    "tag_shop": TAG_SHOP,
    "normalize_listings": NORMALIZE_LISTINGS,
    "union_shops": UNION_SHOPS,
    "shop_name_mismatches": SHOP_NAME_MISMATCHES,
    "backfill_history": BACKFILL_HISTORY,
    "history_as_of": HISTORY_AS_OF,
    "versions_since": VERSIONS_SINCE,
    "classify_sales": CLASSIFY_SALES,
    "previous_version": PREVIOUS_VERSION,
    "last_closed_version": LAST_CLOSED_VERSION,
    "first_seen": FIRST_SEEN,
    "counter_delta": COUNTER_DELTA,
    "change_summary": CHANGE_SUMMARY,
    "daily_shop_report": DAILY_SHOP_REPORT,
    "weekly_shop_sales": WEEKLY_SHOP_SALES,
    "monthly_shop_sales": MONTHLY_SHOP_SALES,
    "top_items_by_revenue": TOP_ITEMS_BY_REVENUE,
    "shop_revenue_rank": SHOP_REVENUE_RANK,
    "running_shop_revenue": RUNNING_SHOP_REVENUE,
    "shop_share_of_revenue": SHOP_SHARE_OF_REVENUE,
    "moving_average_sales": MOVING_AVERAGE_SALES,
    "negative_sales": NEGATIVE_SALES,
    "item_sales_totals": ITEM_SALES_TOTALS,
    "new_launches": NEW_LAUNCHES,
    "discount_band_sales": DISCOUNT_BAND_SALES,
    "launch_cohort_sales": LAUNCH_COHORT_SALES,
    "shop_price_profile": SHOP_PRICE_PROFILE,
    "rating_trend": RATING_TREND,
    "price_change_events": PRICE_CHANGE_EVENTS,
    "delisted_items": DELISTED_ITEMS,
    "relisted_items": RELISTED_ITEMS,
    "stockout_items": STOCKOUT_ITEMS,
    "late_staged_files": LATE_STAGED_FILES,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS,
    "catalogue_size_by_shop": CATALOGUE_SIZE_BY_SHOP,
    "dormant_listings": DORMANT_LISTINGS,
    "shop_stock_value": SHOP_STOCK_VALUE,
    "listing_lifetime": LISTING_LIFETIME,
    "load_counts": LOAD_COUNTS,
    "pending_dates": PENDING_DATES,
    "shop_rating_changes": SHOP_RATING_CHANGES,
}

# ---- captured pages (separate chain over page_captures) --------------------------------------

PAGES_CHAIN = """
pages AS (
  SELECT seq, snapshot_date,
    TRY_CAST(regexp_extract(url, '[?&]shopid=([^&#]*)', 1) AS BIGINT) AS shopid,
    TRY_CAST(regexp_extract(url, '[?&]offset=([^&#]*)', 1) AS BIGINT) AS page_offset,
    TRY_CAST(regexp_extract(url, '[?&]limit=([^&#]*)', 1) AS BIGINT) AS page_limit,
    CAST(body AS JSON) AS doc
  FROM page_captures
  WHERE regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/api/v4/shop/items_page'
    AND json_valid(body)
),
decoded AS (
  SELECT seq, snapshot_date, shopid, page_offset, page_limit, doc,
    TRY_CAST(json_extract(doc, '$.data.total') AS BIGINT) AS total,
    CASE WHEN json_type(doc, '$.data.items') = 'ARRAY' THEN json_extract(doc, '$.data.items') END AS items
  FROM pages
),
responses AS (
  SELECT seq, snapshot_date, shopid, page_offset, page_limit, total,
    CAST(json_array_length(items) AS INTEGER) AS item_count, items
  FROM decoded
),
kept AS (
  SELECT snapshot_date, shopid, page_offset, MAX(seq) AS seq FROM responses GROUP BY 1, 2, 3
),
kept_pages AS (
  SELECT r.* FROM responses r JOIN kept k USING (snapshot_date, shopid, page_offset, seq)
),
progress AS (
  SELECT snapshot_date, shopid, page_offset, COALESCE(item_count, 0) AS item_count,
    COALESCE(SUM(COALESCE(item_count, 0)) OVER (PARTITION BY snapshot_date, shopid ORDER BY page_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS items_before,
    FIRST_VALUE(total) OVER (PARTITION BY snapshot_date, shopid ORDER BY page_offset) AS first_total
  FROM kept_pages
),
entries AS (
  SELECT k.snapshot_date, k.shopid, k.page_offset, CAST(i AS INTEGER) AS pos,
    json_extract(k.items, '$[' || i || ']') AS item
  FROM kept_pages k, range(CAST(COALESCE(json_array_length(k.items), 0) AS BIGINT)) t(i)
),
capture_rows AS (
  SELECT e.snapshot_date,
    TRY_CAST(json_extract(item, '$.itemid') AS BIGINT) AS itemid,
    TRY_CAST(json_extract(item, '$.shopid') AS BIGINT) AS shopid,
    r.name AS shop_name,
    json_extract_string(item, '$.name') AS name,
    TRY_CAST(json_extract(item, '$.stock') AS BIGINT) AS stock,
    TRY_CAST(json_extract(item, '$.historical_sold') AS BIGINT) AS historical_sold,
    TRY_CAST(json_extract(item, '$.price') AS BIGINT) AS price,
    TRY_CAST(json_extract(item, '$.price_min') AS BIGINT) AS price_min,
    TRY_CAST(json_extract(item, '$.price_max') AS BIGINT) AS price_max,
    TRY_CAST(json_extract(item, '$.price_before_discount') AS BIGINT) AS price_before_discount,
    TRY_CAST(json_extract(item, '$.price_min_before_discount') AS BIGINT) AS price_min_before_discount,
    TRY_CAST(json_extract(item, '$.price_max_before_discount') AS BIGINT) AS price_max_before_discount,
    TRY_CAST(json_extract(item, '$.raw_discount') AS BIGINT) AS raw_discount,
    TRY_CAST(json_extract(item, '$.ctime') AS BIGINT) AS ctime,
    CASE WHEN json_type(item, '$.item_rating') = 'OBJECT' THEN {
      'rating_star': TRY_CAST(json_extract(item, '$.item_rating.rating_star') AS DOUBLE),
      'rating_count': TRY_CAST(json_extract(item, '$.item_rating.rating_count') AS BIGINT[])} END AS item_rating,
    TRY_CAST(json_extract(item, '$.liked_count') AS BIGINT) AS liked_count,
    TRY_CAST(json_extract(item, '$.cmt_count') AS BIGINT) AS cmt_count,
    TRY_CAST(json_extract(item, '$.shop_rating') AS DOUBLE) AS shop_rating,
    json_extract_string(item, '$.image') AS image
  FROM entries e
  JOIN progress p USING (snapshot_date, shopid, page_offset)
  JOIN shop_registry r ON r.shop_id = e.shopid
  WHERE p.items_before < p.first_total
),
capture_days AS (SELECT DISTINCT snapshot_date FROM kept_pages),
expected AS (
  SELECT d.snapshot_date, r.shop_id, r.name AS shop_name,
    (SELECT CASE WHEN k.items IS NULL THEN -1 ELSE k.total END FROM kept_pages k
      WHERE k.snapshot_date = d.snapshot_date AND k.shopid = r.shop_id AND k.page_offset = 0) AS total_items
  FROM capture_days d, shop_registry r
)
"""


def _p(select: str) -> str:
    return "WITH " + PAGES_CHAIN.strip() + "\n" + select


SELECT_RESPONSES = _p("SELECT seq, snapshot_date, shopid, page_offset, page_limit, total, item_count FROM responses")
LAST_RESPONSE = _p("SELECT snapshot_date, shopid, page_offset, seq, total, item_count FROM kept_pages")
EXTRACT_ITEMS = _p(
    "SELECT snapshot_date, shopid, page_offset, pos, TRY_CAST(json_extract(item, '$.itemid') AS BIGINT) AS itemid, "
    "json_extract_string(item, '$.name') AS name, TRY_CAST(json_extract(item, '$.stock') AS BIGINT) AS stock, "
    "TRY_CAST(json_extract(item, '$.historical_sold') AS BIGINT) AS historical_sold, "
    "TRY_CAST(json_extract(item, '$.price') AS BIGINT) AS price FROM entries"
)
PAGE_PROGRESS = _p(
    "SELECT snapshot_date, shopid, page_offset, item_count, items_before, "
    "COALESCE(items_before < first_total, FALSE) AS counted FROM progress"
)
EXPECTED_TOTALS = _p("SELECT snapshot_date, shop_id, shop_name, total_items FROM expected")
SNAPSHOT_FROM_CAPTURES = _p("SELECT * FROM capture_rows")
RECONCILE_CAPTURES = _p(
    "SELECT snapshot_date, shop_id, status, shop_name, "
    "CASE WHEN status = 'Check' THEN -1 ELSE total_items END AS total_items, "
    "CASE WHEN status = 'Check' THEN -1 ELSE n END AS crawled_items, "
    "CASE WHEN status = 'Check' THEN '0%' WHEN total_items = 0 OR total_items IS NULL THEN NULL "
    "ELSE CAST(CAST(n * 100 AS DOUBLE) / total_items AS VARCHAR) || '%' END AS percentage FROM ("
    "  SELECT x.*, CASE WHEN n > total_items AND total_items <> -1 THEN 'Error' "
    "    WHEN total_items > 0 AND n <> 0 AND n >= ROUND_EVEN(0.99 * total_items, 0) THEN 'Success' "
    "    WHEN total_items = -1 AND n = 0 THEN 'Check' ELSE 'Error' END AS status FROM ("
    "    SELECT e.*, (SELECT COUNT(*) FROM capture_rows c WHERE c.snapshot_date = e.snapshot_date "
    "      AND c.shopid = e.shop_id) AS n FROM expected e) x)"
)

BY_QUERY.update(
    {
    }
)
