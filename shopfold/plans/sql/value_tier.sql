-- Value tier of each stored profile as of 2023-10-15 (first match wins).
SELECT user_id,
       CASE WHEN total_spend > 100000 AND total_visits > 100 AND total_items_purchased > 5 THEN 'VIP'
            WHEN total_spend > 50000 THEN 'High Value'
            WHEN last_purchase_date >= TIMESTAMP '2023-09-30 00:00:00' AND total_items_purchased > 0
              THEN 'Recent Active Buyers'
            ELSE 'General Audience' END AS segments
FROM prior_profiles
