-- Users active on 2023-11-01 without any October 2023 rating.
SELECT DISTINCT user_id FROM click_log
WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2023-11-01'
EXCEPT
SELECT user_id FROM click_log
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
  AND CAST(event_time AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
