SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start,
       coalesce(issue_category, 'unknow') AS issue_category,
       interaction_type,
       count(*) AS contacts,
       count(*) FILTER (WHERE resolution_status = 'resolved') / count(*) AS resolution_rate,
       avg(satisfaction_score) FILTER (WHERE NOT isnan(satisfaction_score)) AS mean_satisfaction
FROM support_log
GROUP BY ALL
