-- Per user: views, carts and purchases from 2023-10-10 to 2023-10-20, with first and last date.
WITH c AS (
  SELECT user_id, CAST(event_time AS DATE) AS date,
         count(*) AS daily_total_event,
         count(DISTINCT user_session) AS daily_total_visits,
         count(*) FILTER (WHERE event_type = 'view') AS daily_total_view,
         count(*) FILTER (WHERE event_type = 'cart') AS daily_total_add_to_cart,
         count(*) FILTER (WHERE event_type = 'purchase') AS daily_total_purchase,
         sum(price) FILTER (WHERE event_type = 'purchase') AS daily_total_spend
  FROM click_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT TRY_CAST(trim(user_id) AS BIGINT) AS user_id, CAST(event_time AS DATE) AS date,
         count(*) AS daily_total_interaction,
         avg(CASE WHEN isnan(satisfaction_score) THEN NULL ELSE satisfaction_score END) AS daily_average_satisfaction
  FROM support_log
  WHERE TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT coalesce(c.user_id, s.user_id) AS user_id, coalesce(c.date, s.date) AS date,
         coalesce(c.daily_total_event, 0) AS daily_total_event,
         coalesce(c.daily_total_visits, 0) AS daily_total_visits,
         c.daily_total_view, c.daily_total_add_to_cart, c.daily_total_purchase,
         coalesce(c.daily_total_spend, 0) AS daily_total_spend,
         coalesce(s.daily_total_interaction, 0) AS daily_total_interaction,
         coalesce(s.daily_average_satisfaction, 0) AS daily_average_satisfaction
  FROM c FULL JOIN s ON c.user_id = s.user_id AND c.date = s.date
)
SELECT user_id, sum(coalesce(daily_total_view, 0)) AS views, sum(coalesce(daily_total_add_to_cart, 0)) AS carts, sum(coalesce(daily_total_purchase, 0)) AS purchases, min(date) AS first_date, max(date) AS last_date FROM m WHERE date BETWEEN DATE '2023-10-10' AND DATE '2023-10-20' GROUP BY user_id
