-- Orders of 2023-10-15 nested per buyer, by order time then order id (NULL first).
WITH p AS (
  SELECT user_id, CAST(event_time AS DATE) AS order_date, user_session AS order_id, product_id,
         event_time, CAST(price AS DECIMAL(18, 2)) AS price
  FROM click_log
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2023-10-15'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, order_date, order_id, product_id
                               ORDER BY event_time, price NULLS LAST) AS rn
  FROM p
), lines AS (
  SELECT user_id, order_date, order_id, product_id, count(*) AS quantity,
         round(max(price) FILTER (WHERE rn = 1), 0) AS price, min(event_time) AS first_purchase_time
  FROM r GROUP BY 1, 2, 3, 4
), orders AS (
  SELECT user_id, order_id, min(first_purchase_time) AS order_timestamp,
         CAST(round(sum(quantity * price), 2) AS DOUBLE) AS total_amount,
         list({'product_id': product_id, 'quantity': quantity, 'price': CAST(price AS DOUBLE)}
              ORDER BY product_id NULLS FIRST) AS items
  FROM lines GROUP BY 1, 2
)
SELECT user_id,
       list({'order_id': order_id, 'order_timestamp': order_timestamp, 'total_amount': total_amount,
             'items': items} ORDER BY order_timestamp, order_id NULLS FIRST) AS purchase_history
FROM orders
GROUP BY 1
