-- Support rows with NaN and infinite scores as NULL.
SELECT event_time, user_id, interaction_type, issue_category, resolution_status,
       CASE WHEN isnan(satisfaction_score) OR isinf(satisfaction_score) THEN NULL ELSE satisfaction_score END
         AS satisfaction_score
FROM support_log
