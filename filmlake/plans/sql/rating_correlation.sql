, p AS (SELECT user_id, vote_average AS x, user_avg_rating * 2 AS y
        FROM watched_movies WHERE vote_average IS NOT NULL AND user_avg_rating IS NOT NULL)
SELECT user_id, count(*) AS n_points,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM p GROUP BY user_id
