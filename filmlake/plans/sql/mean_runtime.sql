SELECT user_id, avg(runtime_minutes) AS mean_runtime FROM watched_movies GROUP BY user_id
