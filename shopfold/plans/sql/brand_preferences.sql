-- Per user, the summed 0.1 / 0.2 / 0.3 weights of each brand on 2023-10-15 (missing key: unknow).
WITH w AS (
  SELECT user_id, coalesce(brand, 'unknow') AS k,
         CASE event_type WHEN 'view' THEN 10 WHEN 'cart' THEN 20 WHEN 'purchase' THEN 30 ELSE 0 END AS h
  FROM click_log
  WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2023-10-15'
), s AS (
  SELECT user_id, k, sum(h) AS h FROM w GROUP BY 1, 2
)
SELECT user_id, map_from_entries(list({'k': k, 'v': CAST(h AS DOUBLE) / 100})) AS brand_preferences
FROM s
GROUP BY 1
