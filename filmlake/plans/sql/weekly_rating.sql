SELECT user_id, CAST(date_trunc('week', rating_date) AS DATE) AS week, avg(rating_value) AS mean_rating
FROM stg_ratings WHERE rating_date IS NOT NULL GROUP BY ALL
