SELECT m.* FROM mart_watchlist m JOIN runtime_bounds b ON b.user_id = m.user_id
WHERE m.vote_average >= 6.0 AND (150 >= b.slider_max OR m.runtime_minutes <= 150)
  AND EXISTS (SELECT 1 FROM mart_movie_genres g WHERE g.movie_title IS NOT DISTINCT FROM m.movie_title
              AND g.release_year IS NOT DISTINCT FROM m.release_year AND g.genre_name = 'Drama')
