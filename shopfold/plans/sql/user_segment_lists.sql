-- Per user, the ascending distinct segment ids.
SELECT user_id, list(DISTINCT segment_id ORDER BY segment_id) AS segments_list
FROM memberships WHERE user_id IS NOT NULL
GROUP BY 1
