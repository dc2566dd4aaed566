-- One row per order item of the stored histories, with 1-based positions.
WITH o AS (
  SELECT user_id, unnest(purchase_history) AS o, generate_subscripts(purchase_history, 1) AS order_position
  FROM prior_profiles
), i AS (
  SELECT user_id, order_position, o, unnest(o.items) AS i, generate_subscripts(o.items, 1) AS item_position
  FROM o
)
SELECT user_id, CAST(order_position AS INTEGER) AS order_position, CAST(item_position AS INTEGER) AS item_position,
       o.order_id AS order_id, o.order_timestamp AS order_timestamp, o.total_amount AS total_amount,
       i.product_id AS product_id, i.quantity AS quantity, i.price AS price
FROM i
