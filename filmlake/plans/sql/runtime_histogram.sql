SELECT user_id, CAST(floor(runtime_minutes / 10) * 10 AS INTEGER) AS bin_start, count(*) AS n
FROM watched_movies WHERE runtime_minutes IS NOT NULL GROUP BY ALL
