SELECT w.user_id, w.watch_date, w.movie_title, w.release_year, g.genre_name
FROM stg_watched w JOIN mart_movie_genres g ON w.movie_title IS NOT DISTINCT FROM g.movie_title
                                           AND w.release_year IS NOT DISTINCT FROM g.release_year
