SELECT m.* FROM mart_watchlist m
WHERE EXISTS (SELECT 1 FROM mart_movie_genres g WHERE g.movie_title IS NOT DISTINCT FROM m.movie_title
              AND g.release_year IS NOT DISTINCT FROM m.release_year AND g.genre_name IN ('Drama', 'Comedy'))
