, d AS (SELECT name FROM mart_movie_crew WHERE name IS NOT NULL GROUP BY name
        ORDER BY count(*) DESC, name COLLATE "C" ASC LIMIT 1)
SELECT m.* FROM mart_watchlist m
WHERE EXISTS (SELECT 1 FROM mart_movie_crew g, d WHERE g.movie_title IS NOT DISTINCT FROM m.movie_title
              AND g.release_year IS NOT DISTINCT FROM m.release_year AND g.name = d.name)
