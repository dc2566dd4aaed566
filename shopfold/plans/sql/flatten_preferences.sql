-- Both preference maps as rows with a display strength capped at 100.
SELECT user_id, 'category' AS kind, e.key AS pref_key, e.value AS score, least(20 * e.value, 100) AS strength
FROM (SELECT user_id, unnest(map_entries(category_preferences)) AS e FROM prior_profiles)
UNION ALL
SELECT user_id, 'brand' AS kind, e.key AS pref_key, e.value AS score, least(100 * e.value, 100) AS strength
FROM (SELECT user_id, unnest(map_entries(brand_preferences)) AS e FROM prior_profiles)
