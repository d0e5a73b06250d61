-- Reference definitions of the catalogue chain in plain SQL (DuckDB dialect), written
-- independently of the DataFrame code so that tests can compare the two.
-- Views expected: listing_snapshots, crawl_totals, shop_registry.
-- This file holds the common table expressions only; each query file selects from them.
report_days AS (
  SELECT DISTINCT snapshot_date FROM crawl_totals
),
shop_counts AS (
  SELECT snapshot_date, shopid, COUNT(*) AS n, COUNT(DISTINCT itemid) AS distinct_items
  FROM listing_snapshots GROUP BY snapshot_date, shopid
),
pairs AS (
  SELECT d.snapshot_date, r.shop_id, r.name AS shop_name,
         (SELECT MAX(t.total_items) FROM crawl_totals t
           WHERE t.snapshot_date = d.snapshot_date AND t.shop_id = r.shop_id) AS total_items,
         COALESCE(c.n, 0) AS crawled_items,
         COALESCE(c.distinct_items, 0) AS distinct_items
  FROM report_days d, shop_registry r
  LEFT JOIN shop_counts c ON c.snapshot_date = d.snapshot_date AND c.shopid = r.shop_id
),
statused AS (
  SELECT *,
    CASE
      WHEN crawled_items > total_items AND total_items <> -1 THEN 'Error'
      WHEN total_items > 0 AND crawled_items <> 0
           AND crawled_items >= ROUND_EVEN(0.99 * total_items, 0) THEN 'Success'
      WHEN total_items = -1 AND crawled_items = 0 THEN 'Check'
      ELSE 'Error'
    END AS status
  FROM pairs
),
report AS (
  SELECT snapshot_date, shop_id, status, shop_name,
         CASE WHEN status = 'Check' THEN -1 ELSE total_items END AS total_items,
         CASE WHEN status = 'Check' THEN -1 ELSE crawled_items END AS crawled_items,
         distinct_items,
         CASE WHEN status = 'Check' THEN '0%'
              WHEN total_items = 0 OR total_items IS NULL THEN NULL
              ELSE CAST(CAST(crawled_items * 100 AS DOUBLE) / total_items AS VARCHAR) || '%' END AS percentage
  FROM statused
),
gate AS (
  SELECT r.snapshot_date,
         SUM(CASE WHEN r.status <> 'Success' THEN 1 ELSE 0 END) = 0
           AND EXISTS (SELECT 1 FROM listing_snapshots s JOIN shop_registry g ON s.shopid = g.shop_id
                       WHERE s.snapshot_date = r.snapshot_date) AS accepted,
         SUM(CASE WHEN r.status <> 'Success' THEN 1 ELSE 0 END) AS failed_shops
  FROM report r GROUP BY r.snapshot_date
),
days AS (
  SELECT snapshot_date, ROW_NUMBER() OVER (ORDER BY snapshot_date) AS day_idx
  FROM gate WHERE accepted
),
tagged AS (
  SELECT s.* REPLACE (r.name AS shop_name)
  FROM listing_snapshots s JOIN shop_registry r ON s.shopid = r.shop_id
),
cleaned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY snapshot_date, itemid
      ORDER BY historical_sold DESC NULLS LAST, stock ASC NULLS LAST, staged_at DESC NULLS LAST,
        shopid DESC NULLS LAST, shop_name DESC NULLS LAST, name DESC NULLS LAST, stock DESC NULLS LAST,
        historical_sold DESC NULLS LAST, price DESC NULLS LAST, price_min DESC NULLS LAST, price_max DESC NULLS LAST,
        price_before_discount DESC NULLS LAST, price_min_before_discount DESC NULLS LAST,
        price_max_before_discount DESC NULLS LAST, raw_discount DESC NULLS LAST, ctime DESC NULLS LAST,
        item_rating.rating_star DESC NULLS LAST, item_rating.rating_count[1] DESC NULLS LAST,
        item_rating.rating_count[2] DESC NULLS LAST, item_rating.rating_count[3] DESC NULLS LAST,
        item_rating.rating_count[4] DESC NULLS LAST, item_rating.rating_count[5] DESC NULLS LAST,
        item_rating.rating_count[6] DESC NULLS LAST,
        liked_count DESC NULLS LAST, cmt_count DESC NULLS LAST, shop_rating DESC NULLS LAST, image DESC NULLS LAST) AS rn
    FROM tagged)
  WHERE rn = 1
),
normalized AS (
  SELECT snapshot_date, itemid, shopid, shop_name, name, stock, historical_sold,
    price / 100000 AS current_price,
    price_min / 100000 AS current_price_min,
    price_max / 100000 AS current_price_max,
    (CASE WHEN price_before_discount IS NOT NULL AND price_before_discount <> 0
          THEN price_before_discount ELSE price END) / 100000 AS price_before_discount,
    (CASE WHEN price_min_before_discount = -1 THEN price_min ELSE price_min_before_discount END) / 100000
      AS price_min_before_discount,
    (CASE WHEN price_max_before_discount = -1 THEN price_max ELSE price_max_before_discount END) / 100000
      AS price_max_before_discount,
    CAST(CAST(100 - raw_discount AS DECIMAL(18, 2)) / 100 AS DECIMAL(5, 2)) AS discount,
    DATE '1970-01-01' + CAST(FLOOR((ctime + 25200) / 86400) AS INTEGER) AS create_time,
    item_rating.rating_star AS rating_star,
    item_rating.rating_count[1] AS total_vote,
    item_rating.rating_count[6] AS five_stars,
    item_rating.rating_count[5] AS four_stars,
    item_rating.rating_count[4] AS three_stars,
    item_rating.rating_count[3] AS two_stars,
    item_rating.rating_count[2] AS one_star,
    liked_count, cmt_count, shop_rating,
    'https://img.example.invalid/file/' || image AS images_url
  FROM cleaned
),
listings AS (
  SELECT n.*, d.day_idx FROM normalized n JOIN days d USING (snapshot_date)
),
marked AS (
  SELECT l.*,
    CASE WHEN LAG(day_idx) OVER w IS NULL OR LAG(day_idx) OVER w <> day_idx - 1
      OR NOT (
        LAG(shopid) OVER w IS NOT DISTINCT FROM shopid AND LAG(shop_name) OVER w IS NOT DISTINCT FROM shop_name
        AND LAG(name) OVER w IS NOT DISTINCT FROM name AND LAG(stock) OVER w IS NOT DISTINCT FROM stock
        AND LAG(historical_sold) OVER w IS NOT DISTINCT FROM historical_sold
        AND LAG(current_price) OVER w IS NOT DISTINCT FROM current_price
        AND LAG(current_price_min) OVER w IS NOT DISTINCT FROM current_price_min
        AND LAG(current_price_max) OVER w IS NOT DISTINCT FROM current_price_max
        AND LAG(price_before_discount) OVER w IS NOT DISTINCT FROM price_before_discount
        AND LAG(price_min_before_discount) OVER w IS NOT DISTINCT FROM price_min_before_discount
        AND LAG(price_max_before_discount) OVER w IS NOT DISTINCT FROM price_max_before_discount
        AND LAG(discount) OVER w IS NOT DISTINCT FROM discount
        AND LAG(create_time) OVER w IS NOT DISTINCT FROM create_time
        AND LAG(rating_star) OVER w IS NOT DISTINCT FROM rating_star
        AND LAG(total_vote) OVER w IS NOT DISTINCT FROM total_vote
        AND LAG(five_stars) OVER w IS NOT DISTINCT FROM five_stars
        AND LAG(four_stars) OVER w IS NOT DISTINCT FROM four_stars
        AND LAG(three_stars) OVER w IS NOT DISTINCT FROM three_stars
        AND LAG(two_stars) OVER w IS NOT DISTINCT FROM two_stars
        AND LAG(one_star) OVER w IS NOT DISTINCT FROM one_star
        AND LAG(liked_count) OVER w IS NOT DISTINCT FROM liked_count
        AND LAG(cmt_count) OVER w IS NOT DISTINCT FROM cmt_count
        AND LAG(shop_rating) OVER w IS NOT DISTINCT FROM shop_rating
        AND LAG(images_url) OVER w IS NOT DISTINCT FROM images_url)
    THEN 1 ELSE 0 END AS is_start
  FROM listings l
  WINDOW w AS (PARTITION BY itemid ORDER BY day_idx)
),
islands AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY itemid ORDER BY day_idx ROWS UNBOUNDED PRECEDING) AS version_no
  FROM marked
),
spans AS (
  SELECT itemid, version_no, MIN(day_idx) AS first_idx, MAX(day_idx) AS last_idx
  FROM islands GROUP BY itemid, version_no
),
history AS (
  SELECT i.itemid, i.shopid, i.shop_name, i.name, i.stock, i.historical_sold, i.current_price,
         i.current_price_min, i.current_price_max, i.price_before_discount, i.price_min_before_discount,
         i.price_max_before_discount, i.discount, i.create_time, i.rating_star, i.total_vote, i.five_stars,
         i.four_stars, i.three_stars, i.two_stars, i.one_star, i.liked_count, i.cmt_count, i.shop_rating,
         i.images_url,
         CASE WHEN e.snapshot_date IS NULL THEN 'Current' ELSE 'Expired' END AS current_flag,
         i.snapshot_date AS start_date,
         COALESCE(e.snapshot_date, DATE '2999-12-31') AS expiration_date
  FROM spans s
  JOIN islands i ON i.itemid = s.itemid AND i.version_no = s.version_no AND i.day_idx = s.first_idx
  LEFT JOIN days e ON e.day_idx = s.last_idx + 1
),
baseline AS (
  SELECT MIN(snapshot_date) AS b FROM days
),
linked AS (
  SELECT h.*,
    LAG(start_date) OVER w AS prev_start_date,
    LAG(expiration_date) OVER w AS prev_expiration_date,
    LAG(historical_sold) OVER w AS prev_historical_sold,
    LAG(current_price) OVER w AS prev_current_price,
    LAG(discount) OVER w AS prev_discount
  FROM history h
  WINDOW w AS (PARTITION BY itemid ORDER BY start_date)
),
classified AS (
  SELECT l.*,
    CASE
      WHEN prev_expiration_date = start_date THEN 'changed'
      WHEN start_date = (SELECT b FROM baseline) THEN 'baseline'
      WHEN prev_expiration_date < start_date THEN 'relisted'
      WHEN create_time < (SELECT b FROM baseline) THEN 'preexisting'
      ELSE 'launched'
    END AS rule
  FROM linked l
),
priced AS (
  SELECT c.*,
    CASE WHEN rule IN ('changed', 'relisted') THEN historical_sold - prev_historical_sold
         WHEN rule = 'launched' THEN historical_sold END AS quantity,
    CASE WHEN rule = 'changed' THEN prev_current_price
         WHEN rule IN ('relisted', 'launched') THEN current_price END AS price_unit
  FROM classified c
),
facts AS (
  SELECT start_date - 1 AS sale_date, itemid, shopid, rule, quantity, price_unit,
         quantity * price_unit AS revenue, create_time,
         CASE WHEN rule = 'changed' THEN prev_discount ELSE discount END AS discount_rate
  FROM priced
  WHERE rule IN ('changed', 'relisted', 'launched')
    AND quantity * price_unit IS NOT NULL AND quantity * price_unit <> 0
),
shop_report AS (
  SELECT f.sale_date, f.shopid, r.name AS shop_name, COUNT(*) AS items_sold,
         SUM(f.quantity) AS quantity, SUM(f.revenue) AS revenue
  FROM facts f LEFT JOIN shop_registry r ON r.shop_id = f.shopid
  GROUP BY f.sale_date, f.shopid, r.name
)
