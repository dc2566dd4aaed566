-- Per user (trimmed integer id): contacts by channel and resolution, last contact, mean score, flag.
WITH s AS (
  SELECT TRY_CAST(trim(user_id) AS BIGINT) AS uid, *,
         CASE WHEN isnan(satisfaction_score) THEN NULL ELSE satisfaction_score END AS score
  FROM support_log
)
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
FROM s
WHERE uid IS NOT NULL
GROUP BY uid
