, p AS (SELECT user_id, count(*) AS n, avg(popularity) AS p FROM watched_movies GROUP BY user_id)
SELECT u.user_id,
       CASE WHEN p.n IS NULL THEN 0.0 WHEN p.p IS NULL OR p.p <= 0 THEN 100.0
            ELSE 100 * (1 - least(1, log10(p.p + 1) / 2)) END AS niche_score
FROM users u LEFT JOIN p ON p.user_id = u.user_id
