SELECT user_id, release_year, count(*) AS n FROM watched_movies WHERE release_year IS NOT NULL GROUP BY ALL
