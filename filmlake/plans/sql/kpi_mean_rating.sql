, r AS (SELECT user_id, count(*) AS n, avg(rating_value) AS m FROM stg_ratings GROUP BY user_id)
SELECT u.user_id, CASE WHEN r.n IS NULL THEN 0.0 ELSE r.m END AS mean_rating
FROM users u LEFT JOIN r ON r.user_id = u.user_id
