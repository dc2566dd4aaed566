-- Every cold-start user of 2023-11-01 gets the day's five most popular products.
WITH c AS (
  SELECT product_id, count(*) AS events FROM click_log
  WHERE product_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2023-11-01'
  GROUP BY 1
), top AS (
  SELECT list(product_id ORDER BY events DESC, product_id) AS ids FROM c
), cold AS (
  SELECT DISTINCT user_id FROM click_log
  WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2023-11-01'
  EXCEPT
  SELECT user_id FROM click_log
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
)
SELECT user_id, ids[1:5] AS recommendations FROM cold, top
