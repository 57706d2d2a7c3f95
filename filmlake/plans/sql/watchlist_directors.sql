SELECT w.user_id, w.movie_title, w.release_year, g.name
FROM stg_watchlist w JOIN mart_movie_crew g ON w.movie_title IS NOT DISTINCT FROM g.movie_title
                                           AND w.release_year IS NOT DISTINCT FROM g.release_year
