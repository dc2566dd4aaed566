-- Per user and date: support contacts and mean satisfaction (NaN and NULL ignored).
SELECT TRY_CAST(trim(user_id) AS BIGINT) AS user_id, CAST(event_time AS DATE) AS date,
       count(*) AS daily_total_interaction,
       avg(CASE WHEN isnan(satisfaction_score) THEN NULL ELSE satisfaction_score END) AS daily_average_satisfaction
FROM support_log
WHERE TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
