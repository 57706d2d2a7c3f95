, films AS (SELECT movie_title, release_year FROM stg_watched UNION SELECT movie_title, release_year FROM stg_ratings
            UNION SELECT movie_title, release_year FROM stg_watchlist),
people AS (SELECT 'directors' AS panel, 25 AS k, movie_title, release_year, name FROM mart_movie_crew
           UNION ALL SELECT 'cast', 50, movie_title, release_year, name FROM mart_movie_cast),
credited AS (
    SELECT panel, k, name, count(*) AS n, avg(r.rating_value) AS value
    FROM films f JOIN people p ON p.movie_title IS NOT DISTINCT FROM f.movie_title AND p.release_year IS NOT DISTINCT FROM f.release_year
    LEFT JOIN stg_ratings r ON r.movie_title IS NOT DISTINCT FROM f.movie_title AND r.release_year IS NOT DISTINCT FROM f.release_year
    WHERE name IS NOT NULL GROUP BY ALL),
diffs AS (SELECT DISTINCT movie_title, release_year, rating_value - (SELECT avg(rating_value) FROM stg_ratings) AS value FROM stg_ratings),
entries AS (SELECT 'above_mean' AS panel, movie_title, release_year, value, -value AS place FROM diffs WHERE value > 0
            UNION ALL SELECT 'below_mean', movie_title, release_year, value, value FROM diffs WHERE value < 0
            UNION ALL SELECT DISTINCT 'gems', movie_title, release_year, vote_average, -vote_average FROM mart_watchlist WHERE vote_average >= 7.5),
ranked AS (
    SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY n DESC, name COLLATE "C") AS rank, k, name,
           NULL AS movie_title, NULL AS release_year, n, value FROM credited
    UNION ALL
    SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY place, movie_title NULLS FIRST, release_year NULLS FIRST), 20, NULL,
           movie_title, release_year, NULL, value FROM entries)
SELECT panel, CAST(rank AS INTEGER) AS rank, name, movie_title, release_year, n, value FROM ranked WHERE rank <= k
