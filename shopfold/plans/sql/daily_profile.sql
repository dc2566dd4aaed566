-- One day's click profile per user for 2023-10-15 (unmerged).
WITH clicks AS (
  SELECT * FROM click_log
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-10-15' AND DATE '2023-10-15'
), act AS (
  SELECT user_id, CAST(event_time AS DATE) AS d,
         min(event_time) AS fv, max(event_time) AS lv,
         max(event_time) FILTER (WHERE event_type = 'purchase') AS lp,
         max(event_time) FILTER (WHERE event_type IN ('view', 'cart')) AS la,
         count(DISTINCT user_session) AS visits,
         count(*) FILTER (WHERE event_type = 'purchase') AS items,
         round(sum(CAST(price AS DECIMAL(18, 2))) FILTER (WHERE event_type = 'purchase'), 0) AS spend
  FROM clicks GROUP BY 1, 2
), pr AS (
  SELECT user_id, CAST(event_time AS DATE) AS d, user_session AS order_id, product_id, event_time,
         CAST(price AS DECIMAL(18, 2)) AS price,
         row_number() OVER (PARTITION BY user_id, CAST(event_time AS DATE), user_session, product_id
                            ORDER BY event_time, CAST(price AS DECIMAL(18, 2)) NULLS LAST) AS rn
  FROM clicks WHERE event_type = 'purchase'
), lines AS (
  SELECT user_id, d, order_id, product_id, count(*) AS quantity,
         round(max(price) FILTER (WHERE rn = 1), 0) AS price, min(event_time) AS t
  FROM pr GROUP BY 1, 2, 3, 4
), orders AS (
  SELECT user_id, d, order_id, min(t) AS ts,
         {'order_id': order_id, 'order_timestamp': min(t),
          'total_amount': CAST(round(sum(quantity * price), 2) AS DOUBLE),
          'items': list({'product_id': product_id, 'quantity': quantity, 'price': CAST(price AS DOUBLE)}
                        ORDER BY product_id NULLS FIRST)} AS o
  FROM lines GROUP BY 1, 2, 3
), weighted AS (
  SELECT user_id, CAST(event_time AS DATE) AS d, category_code, brand,
         CASE event_type WHEN 'view' THEN 10 WHEN 'cart' THEN 20 WHEN 'purchase' THEN 30 ELSE 0 END AS w
  FROM clicks
), dayh AS (
  SELECT user_id, d, 'category' AS kind, coalesce(category_code, 'unknow') AS k, sum(w) AS h FROM weighted GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT user_id, d, 'brand' AS kind, coalesce(brand, 'unknow') AS k, sum(w) AS h FROM weighted GROUP BY 1, 2, 3, 4
), tot AS (
  SELECT user_id, min(fv) AS fv, max(lv) AS lv, max(lp) AS lp, max(la) AS la,
         sum(visits) AS visits, sum(items) AS items, sum(spend) AS spend
  FROM act GROUP BY 1
), hist AS (
  SELECT user_id, list(o ORDER BY ts, order_id NULLS FIRST) AS purchase_history FROM orders GROUP BY 1
), prefs AS (
  SELECT user_id,
         map_from_entries(list({'k': k, 'v': CAST(h AS DOUBLE) / 100}) FILTER (WHERE kind = 'category')) AS cat,
         map_from_entries(list({'k': k, 'v': CAST(h AS DOUBLE) / 100}) FILTER (WHERE kind = 'brand')) AS brand
  FROM dayh GROUP BY 1
), profile AS (
  SELECT t.user_id, t.fv AS first_visit_timestamp, t.lv AS last_visit_timestamp,
         t.lp AS last_purchase_date, t.la AS last_active_date,
         CAST(t.visits AS BIGINT) AS total_visits,
         CAST(CASE WHEN t.items > 0 THEN t.items END AS BIGINT) AS total_items_purchased,
         CAST(CASE WHEN t.items > 0 THEN t.spend END AS DOUBLE) AS total_spend,
         h.purchase_history, p.cat AS category_preferences, p.brand AS brand_preferences
  FROM tot t LEFT JOIN hist h ON h.user_id = t.user_id LEFT JOIN prefs p ON p.user_id = t.user_id
)
SELECT *, DATE '2023-10-15' AS update_day FROM profile
