-- The five products with most events on 2023-11-01, ties by lower id.
WITH c AS (
  SELECT product_id, count(*) AS events FROM click_log
  WHERE product_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2023-11-01'
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, product_id) AS INTEGER) AS product_rank, product_id, events
FROM c
ORDER BY events DESC, product_id
LIMIT 5
