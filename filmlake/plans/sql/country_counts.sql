SELECT w.user_id, g.country_name, count(*) AS n
FROM stg_watched w JOIN mart_movie_countries g ON w.movie_title IS NOT DISTINCT FROM g.movie_title
                                              AND w.release_year IS NOT DISTINCT FROM g.release_year
WHERE g.country_name IS NOT NULL GROUP BY ALL
