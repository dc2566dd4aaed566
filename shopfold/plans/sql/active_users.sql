-- Distinct users with clicks on 2023-11-01.
SELECT DISTINCT user_id FROM click_log
WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2023-11-01'
