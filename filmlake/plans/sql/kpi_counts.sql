, w AS (SELECT user_id, count(*) AS n FROM stg_watched GROUP BY user_id),
l AS (SELECT user_id, count(*) AS n FROM stg_likes GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(w.n, 0) AS BIGINT) AS n_watched, CAST(coalesce(l.n, 0) AS BIGINT) AS n_likes
FROM users u LEFT JOIN w ON w.user_id = u.user_id LEFT JOIN l ON l.user_id = u.user_id
