-- Each user's three most frequent issue categories (missing: unknow), ties by name.
WITH s AS (
  SELECT TRY_CAST(trim(user_id) AS BIGINT) AS uid, coalesce(issue_category, 'unknow') AS c
  FROM support_log
), n AS (
  SELECT uid, c, count(*) AS contacts FROM s WHERE uid IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY contacts DESC, c) AS rk FROM n
)
SELECT uid AS user_id, CAST(rk AS INTEGER) AS issue_rank, c AS issue_category, contacts
FROM r
WHERE rk <= 3
