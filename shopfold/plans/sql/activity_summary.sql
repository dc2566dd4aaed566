-- Per user and event date: visit times, last purchase, last view or cart, distinct sessions.
SELECT user_id,
       CAST(event_time AS DATE) AS event_date,
       min(event_time) AS first_visit_timestamp,
       max(event_time) AS last_visit_timestamp,
       max(event_time) FILTER (WHERE event_type = 'purchase') AS last_purchase_date,
       max(event_time) FILTER (WHERE event_type IN ('view', 'cart')) AS last_active_date,
       count(DISTINCT user_session) AS total_visits
FROM click_log
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
