-- Purchases in the week before and after each support contact, by issue category and outcome.
WITH contacts AS (
  SELECT row_number() OVER () AS id, TRY_CAST(trim(user_id) AS BIGINT) AS user_id, event_time AS t,
         coalesce(issue_category, 'unknow') AS issue_category, resolution_status
  FROM support_log
  WHERE event_time >= '2023-10-08' AND event_time < '2023-11-24' AND TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL
), near AS (
  SELECT c.id, any_value(c.issue_category) AS issue_category, any_value(c.resolution_status) AS resolution_status,
         count(*) FILTER (WHERE p.event_time < c.t) AS n_before, count(*) FILTER (WHERE p.event_time >= c.t) AS n_after,
         sum(p.price::DECIMAL(18, 2)) FILTER (WHERE p.event_time < c.t) AS s_before,
         sum(p.price::DECIMAL(18, 2)) FILTER (WHERE p.event_time >= c.t) AS s_after
  FROM contacts c LEFT JOIN click_log p
    ON p.user_id = c.user_id AND p.event_type = 'purchase'
   AND p.event_time >= c.t - INTERVAL 168 HOUR AND p.event_time < c.t + INTERVAL 168 HOUR
  GROUP BY c.id
)
SELECT issue_category, resolution_status, count(*) AS contacts,
       count(*) FILTER (WHERE n_before > 0) AS bought_before, count(*) FILTER (WHERE n_after > 0) AS bought_after,
       coalesce(sum(s_before), 0)::DOUBLE AS spend_before, coalesce(sum(s_after), 0)::DOUBLE AS spend_after
FROM near GROUP BY ALL
