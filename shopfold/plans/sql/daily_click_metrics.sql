-- Per user and date: events, sessions, views, carts, purchases and unrounded purchase spend.
SELECT user_id, CAST(event_time AS DATE) AS date,
       count(*) AS daily_total_event,
       count(DISTINCT user_session) AS daily_total_visits,
       count(*) FILTER (WHERE event_type = 'view') AS daily_total_view,
       count(*) FILTER (WHERE event_type = 'cart') AS daily_total_add_to_cart,
       count(*) FILTER (WHERE event_type = 'purchase') AS daily_total_purchase,
       sum(price) FILTER (WHERE event_type = 'purchase') AS daily_total_spend
FROM click_log
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
