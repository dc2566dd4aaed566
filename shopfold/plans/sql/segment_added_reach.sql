-- Users that each further segment would add to the audience of segments 2, 4 and 8.
WITH reached AS (SELECT DISTINCT user_id FROM memberships WHERE segment_id IN (2, 4, 8))
SELECT m.segment_id, count(DISTINCT m.user_id) AS members,
       count(DISTINCT m.user_id) FILTER (WHERE r.user_id IS NULL) AS new_users
FROM memberships m LEFT JOIN reached r USING (user_id)
WHERE m.segment_id NOT IN (2, 4, 8)
GROUP BY m.segment_id
