SELECT user_id, CAST(date_trunc('week', watch_date) AS DATE) AS week, count(*) AS n
FROM stg_watched WHERE watch_date IS NOT NULL GROUP BY ALL
