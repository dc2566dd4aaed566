-- Purchase lines per user, date, session and product; price of the earliest row, lowest on a tie.
WITH p AS (
  SELECT user_id, CAST(event_time AS DATE) AS order_date, user_session AS order_id, product_id,
         event_time, CAST(price AS DECIMAL(18, 2)) AS price
  FROM click_log
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, order_date, order_id, product_id
                               ORDER BY event_time, price NULLS LAST) AS rn
  FROM p
)
SELECT user_id, order_date, order_id, product_id,
       count(*) AS quantity,
       CAST(round(max(price) FILTER (WHERE rn = 1), 0) AS DOUBLE) AS price,
       min(event_time) AS first_purchase_time
FROM r
GROUP BY 1, 2, 3, 4
