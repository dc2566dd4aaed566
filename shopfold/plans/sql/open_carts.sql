-- Products whose latest cart event no purchase or removal follows, with the price then and now.
WITH rows AS (
  SELECT user_id, product_id, event_time, event_type,
         CASE WHEN isfinite(price) AND price > 0 THEN price END AS price
  FROM click_log WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), carted AS (
  SELECT user_id, product_id, max(event_time) AS carted_at
  FROM rows WHERE user_id IS NOT NULL AND event_type = 'cart' GROUP BY ALL
), latest AS (
  SELECT product_id, max(event_time) AS t FROM rows WHERE price IS NOT NULL GROUP BY ALL
)
SELECT user_id, product_id, carted_at,
       (SELECT min(price) FROM rows r WHERE r.user_id = c.user_id AND r.product_id = c.product_id
          AND r.event_type = 'cart' AND r.event_time = c.carted_at) AS carted_price,
       (SELECT min(price) FROM rows r JOIN latest l ON r.product_id = l.product_id AND r.event_time = l.t
        WHERE r.product_id = c.product_id) AS current_price
FROM carted c
WHERE NOT EXISTS (
  SELECT 1 FROM rows r WHERE r.user_id = c.user_id AND r.product_id = c.product_id
    AND r.event_type IN ('purchase', 'remove_from_cart') AND r.event_time >= c.carted_at)
