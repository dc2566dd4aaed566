-- Per user and product: summed 1 / 3 / 5 weights of October 2023.
SELECT user_id, product_id,
       CAST(sum(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END) AS DOUBLE) AS rating
FROM click_log
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
  AND CAST(event_time AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
GROUP BY 1, 2
