-- The first 10000 clicks of 2023-10-15 after row id 0, in row-id order.
SELECT *
FROM click_log
WHERE CAST(event_time AS DATE) = DATE '2023-10-15' AND event_id > 0
ORDER BY event_id
LIMIT 10000
