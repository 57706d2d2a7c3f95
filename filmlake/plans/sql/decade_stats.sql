SELECT user_id, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade,
       CAST(CAST(floor(release_year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade_label,
       count(*) AS n, avg(user_avg_rating) AS mean_rating
FROM watched_movies WHERE release_year IS NOT NULL GROUP BY ALL
