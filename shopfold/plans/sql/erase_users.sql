-- What each table loses when the members of segment 4 are erased.
WITH gone AS (SELECT DISTINCT user_id FROM memberships WHERE segment_id = 4),
known AS (
  SELECT 'click_log' AS table_name, user_id FROM click_log
  UNION ALL SELECT 'support_log', TRY_CAST(trim(user_id) AS BIGINT) FROM support_log
  UNION ALL SELECT 'prior_profiles', user_id FROM prior_profiles
  UNION ALL SELECT 'memberships', user_id FROM memberships
)
SELECT table_name, count(*) AS rows_before, count(gone.user_id) AS rows_erased,
       count(*) - count(gone.user_id) AS rows_kept, count(DISTINCT gone.user_id) AS users_erased
FROM known LEFT JOIN gone USING (user_id) GROUP BY ALL
