, r AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE is_rewatch) AS re FROM stg_diary GROUP BY user_id)
SELECT u.user_id, CASE WHEN r.n IS NULL THEN 0.0 ELSE 100.0 * r.re / r.n END AS rewatch_rate
FROM users u LEFT JOIN r ON r.user_id = u.user_id
