, t AS (SELECT user_id, CAST(sum(runtime_minutes) AS BIGINT) AS total FROM watched_movies GROUP BY user_id),
z AS (SELECT u.user_id, coalesce(t.total, 0) AS total_minutes FROM users u LEFT JOIN t ON t.user_id = u.user_id)
SELECT user_id, total_minutes,
       CASE WHEN total_minutes > 1440 THEN round(total_minutes / 1440, 1) ELSE round(total_minutes / 60, 1) END AS amount,
       CASE WHEN total_minutes > 1440 THEN 'j' ELSE 'h' END AS unit
FROM z
