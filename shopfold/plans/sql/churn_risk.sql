-- Churn band of each stored profile as of 2023-10-15 from days since purchase (p) and activity (a).
WITH x AS (
  SELECT user_id,
         date_diff('day', CAST(last_purchase_date AS DATE), DATE '2023-10-15') AS p,
         date_diff('day', CAST(last_active_date AS DATE), DATE '2023-10-15') AS a
  FROM prior_profiles
)
SELECT user_id,
       CASE WHEN p >= 30 AND a >= 30 THEN 'Very High'
            WHEN p >= 20 OR a >= 20 THEN 'High'
            WHEN p >= 10 AND a < 10 THEN 'Normal'
            ELSE 'Low' END AS churn_risk
FROM x
