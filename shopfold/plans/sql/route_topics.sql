-- Click and support records tagged by kind; other topics dropped.
SELECT CASE WHEN topic IN ('logs_data_10', 'logs_data_11') THEN 'click' ELSE 'support' END AS kind,
       topic, "partition", "offset", key, value
FROM topic_messages
WHERE topic IN ('logs_data_10', 'logs_data_11', 'customer_support_logs')
