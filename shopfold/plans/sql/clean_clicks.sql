-- Usable clicks with repaired event types, one row per event (the lowest event_id).
WITH repaired AS (
  SELECT * REPLACE (lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type) FROM click_log
)
SELECT min(event_id) AS event_id, event_time, event_type, product_id, category_id, category_code,
       brand, price, user_id, user_session
FROM repaired
WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND event_type IN ('view', 'cart', 'purchase', 'remove_from_cart')
GROUP BY ALL
