-- Month-to-date support profile as of 2023-11-15 with the top three issues as a map.
WITH s AS (
  SELECT TRY_CAST(trim(user_id) AS BIGINT) AS uid, *,
         CASE WHEN isnan(satisfaction_score) THEN NULL ELSE satisfaction_score END AS score
  FROM support_log
  WHERE CAST(event_time AS DATE) BETWEEN DATE '2023-11-01' AND DATE '2023-11-15'
), summary AS (
  SELECT uid AS user_id,
         count(*) AS total_support_interactions,
         count(*) FILTER (WHERE interaction_type = 'call') AS total_calls,
         count(*) FILTER (WHERE interaction_type = 'chat') AS total_chats,
         count(*) FILTER (WHERE interaction_type = 'ticket') AS total_tickets,
         count(*) FILTER (WHERE resolution_status = 'resolved') AS total_resolved_issues,
         count(*) FILTER (WHERE resolution_status = 'unresolved') AS total_unresolved_issues,
         max(event_time) AS last_support_interaction_time,
         avg(score) AS avg_satisfaction_score,
         count(*) > 5 AS support_prone_flag
  FROM s WHERE uid IS NOT NULL GROUP BY uid
), n AS (
  SELECT uid, coalesce(issue_category, 'unknow') AS c, count(*) AS contacts
  FROM s WHERE uid IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY contacts DESC, c) AS rk FROM n
), top AS (
  SELECT uid, map_from_entries(list({'k': c, 'v': contacts})) AS most_frequent_issue_category
  FROM r WHERE rk <= 3 GROUP BY uid
)
SELECT summary.*, top.most_frequent_issue_category
FROM summary LEFT JOIN top ON top.uid = summary.user_id
