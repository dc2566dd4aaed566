-- The daily job for 2023-10-01 on the stored snapshot: merge, then relabel every user.
WITH clicks AS (
  SELECT * FROM click_log
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2023-10-01'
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
), priorh AS (
  SELECT user_id, 'category' AS kind, e.key AS k, CAST(round(e.value * 100) AS BIGINT) AS h
  FROM (SELECT user_id, unnest(map_entries(category_preferences)) AS e FROM prior_profiles)
  UNION ALL
  SELECT user_id, 'brand' AS kind, e.key AS k, CAST(round(e.value * 100) AS BIGINT) AS h
  FROM (SELECT user_id, unnest(map_entries(brand_preferences)) AS e FROM prior_profiles)
), seq AS (
  SELECT user_id, kind, k, DATE '1900-01-01' AS d, h FROM priorh
  UNION ALL
  SELECT user_id, kind, k, d, h FROM dayh
), folded AS (
  SELECT user_id, kind, k, list_reduce(list(h ORDER BY d), lambda a, x: (a + x + 1) // 2) AS h
  FROM seq GROUP BY 1, 2, 3
), prefs AS (
  SELECT user_id,
         map_from_entries(list({'k': k, 'v': CAST(h AS DOUBLE) / 100}) FILTER (WHERE kind = 'category')) AS cat,
         map_from_entries(list({'k': k, 'v': CAST(h AS DOUBLE) / 100}) FILTER (WHERE kind = 'brand')) AS brand
  FROM folded GROUP BY 1
), hist_seq AS (
  SELECT user_id, o, row_number() OVER (PARTITION BY user_id ORDER BY d DESC, ts, order_id NULLS FIRST) AS pos
  FROM orders
  UNION ALL
  SELECT user_id, unnest(purchase_history) AS o, 1000000000 + generate_subscripts(purchase_history, 1) AS pos
  FROM prior_profiles
), hist_first AS (
  SELECT user_id, o, min(pos) AS pos FROM hist_seq GROUP BY user_id, o
), hist AS (
  SELECT user_id, list(o ORDER BY pos) AS purchase_history FROM hist_first GROUP BY user_id
), tot AS (
  SELECT user_id, min(fv) AS fv, max(lv) AS lv, max(lp) AS lp, max(la) AS la,
         sum(visits) AS visits, sum(items) AS items, sum(spend) AS spend
  FROM act GROUP BY 1
), users AS (
  SELECT user_id FROM prior_profiles UNION SELECT user_id FROM tot
), merged AS (
  SELECT u.user_id,
         least(pp.first_visit_timestamp, t.fv) AS first_visit_timestamp,
         greatest(pp.last_visit_timestamp, t.lv) AS last_visit_timestamp,
         greatest(pp.last_purchase_date, t.lp) AS last_purchase_date,
         greatest(pp.last_active_date, t.la) AS last_active_date,
         CAST(coalesce(pp.total_visits, 0) + coalesce(t.visits, 0) AS BIGINT) AS total_visits,
         CAST(coalesce(pp.total_items_purchased, 0) + coalesce(t.items, 0) AS BIGINT) AS total_items_purchased,
         CAST(coalesce(CAST(pp.total_spend AS DECIMAL(38, 2)), 0) + coalesce(t.spend, 0) AS DOUBLE) AS total_spend,
         coalesce(h.purchase_history, []) AS purchase_history,
         coalesce(p.cat, MAP {}) AS category_preferences,
         coalesce(p.brand, MAP {}) AS brand_preferences
  FROM users u
  LEFT JOIN prior_profiles pp ON pp.user_id = u.user_id
  LEFT JOIN tot t ON t.user_id = u.user_id
  LEFT JOIN hist h ON h.user_id = u.user_id
  LEFT JOIN prefs p ON p.user_id = u.user_id
)
SELECT *, CASE WHEN total_spend > 100000 AND total_visits > 100 AND total_items_purchased > 5 THEN 'VIP'
            WHEN total_spend > 50000 THEN 'High Value'
            WHEN last_purchase_date >= CAST(DATE '2023-10-01' - INTERVAL 15 DAY AS TIMESTAMP) AND total_items_purchased > 0
              THEN 'Recent Active Buyers'
            ELSE 'General Audience' END AS segments,
       CASE WHEN date_diff('day', CAST(last_purchase_date AS DATE), DATE '2023-10-01') >= 30
                 AND date_diff('day', CAST(last_active_date AS DATE), DATE '2023-10-01') >= 30 THEN 'Very High'
            WHEN date_diff('day', CAST(last_purchase_date AS DATE), DATE '2023-10-01') >= 20
                 OR date_diff('day', CAST(last_active_date AS DATE), DATE '2023-10-01') >= 20 THEN 'High'
            WHEN date_diff('day', CAST(last_purchase_date AS DATE), DATE '2023-10-01') >= 10
                 AND date_diff('day', CAST(last_active_date AS DATE), DATE '2023-10-01') < 10 THEN 'Normal'
            ELSE 'Low' END AS churn_risk, DATE '2023-10-01' AS update_day FROM merged
