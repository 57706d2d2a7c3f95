, f AS (
    SELECT user_id, 'year' AS facet, CAST(year(watch_date) AS VARCHAR) AS value FROM stg_watched
    UNION ALL
    SELECT w.user_id, 'genre', g.genre_name FROM stg_watchlist w JOIN mart_movie_genres g
        ON w.movie_title IS NOT DISTINCT FROM g.movie_title AND w.release_year IS NOT DISTINCT FROM g.release_year
    UNION ALL
    SELECT user_id, 'decade', CAST(CAST(floor(release_year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' FROM mart_watchlist
    UNION ALL
    SELECT w.user_id, 'director', g.name FROM stg_watchlist w JOIN mart_movie_crew g
        ON w.movie_title IS NOT DISTINCT FROM g.movie_title AND w.release_year IS NOT DISTINCT FROM g.release_year)
SELECT DISTINCT user_id, facet, value FROM f WHERE value IS NOT NULL
