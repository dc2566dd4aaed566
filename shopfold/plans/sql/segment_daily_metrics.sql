-- Daily figures of each segment's members, every user counting in each of their segments.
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
), pairs AS (
  SELECT DISTINCT user_id, segment_id FROM memberships WHERE user_id IS NOT NULL AND segment_id IS NOT NULL
), names AS (
  SELECT segment_id, min(segment_name) AS segment_name FROM segment_defs GROUP BY 1
), sizes AS (
  SELECT segment_id, count(*) AS members FROM pairs GROUP BY 1
)
SELECT p.segment_id, m.date, n.segment_name, z.members,
       count(*) FILTER (WHERE daily_total_event > 0) AS active_members,
       count(*) FILTER (WHERE daily_total_purchase > 0) AS buyers,
       CAST(sum(coalesce(daily_total_purchase, 0)) AS BIGINT) AS purchases,
       sum(coalesce(daily_total_spend, 0)) AS spend,
       CAST(sum(coalesce(daily_total_interaction, 0)) AS BIGINT) AS contacts
FROM m JOIN pairs p USING (user_id) JOIN sizes z ON z.segment_id = p.segment_id
LEFT JOIN names n ON n.segment_id = p.segment_id
GROUP BY 1, 2, 3, 4
