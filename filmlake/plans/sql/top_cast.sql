, films AS (SELECT DISTINCT user_id, movie_title, release_year FROM (
        SELECT user_id, movie_title, release_year FROM stg_watched
        UNION ALL SELECT user_id, movie_title, release_year FROM stg_ratings
        UNION ALL SELECT user_id, movie_title, release_year FROM stg_watchlist) t),
paired AS (
    SELECT f.user_id, c.name, r.rating_value
    FROM films f JOIN mart_movie_cast c ON c.movie_title IS NOT DISTINCT FROM f.movie_title
                                       AND c.release_year IS NOT DISTINCT FROM f.release_year
    LEFT JOIN stg_ratings r ON r.user_id = f.user_id AND r.movie_title IS NOT DISTINCT FROM f.movie_title
                           AND r.release_year IS NOT DISTINCT FROM f.release_year
    WHERE c.name IS NOT NULL),
agg AS (SELECT user_id, name, count(*) AS n, avg(rating_value) AS mean_rating FROM paired GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, name COLLATE "C" ASC) AS rank FROM agg)
SELECT user_id, CAST(rank AS INTEGER) AS rank, name, n, mean_rating FROM r WHERE rank <= 50
