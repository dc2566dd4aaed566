-- Per event date: click rows and the lowest row id.
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS n_rows, min(event_id) AS first_event_id
FROM click_log
WHERE event_time IS NOT NULL
GROUP BY 1
