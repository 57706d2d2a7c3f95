, watched_films AS (
    SELECT DISTINCT user_id, movie_title, release_year FROM stg_watched
),
rated AS (
    SELECT w.user_id, c.name, count(*) AS n, avg(r.rating_value) AS mean_rating
    FROM watched_films w
    JOIN mart_movie_crew c ON c.movie_title = w.movie_title AND c.release_year IS NOT DISTINCT FROM w.release_year
    LEFT JOIN stg_ratings r ON r.user_id = w.user_id AND r.movie_title = w.movie_title
                           AND r.release_year IS NOT DISTINCT FROM w.release_year
    WHERE c.name IS NOT NULL
    GROUP BY ALL HAVING avg(r.rating_value) IS NOT NULL
),
directors AS (
    SELECT * FROM (
        SELECT user_id, name, row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, n DESC, name) AS rank
        FROM rated) t
    WHERE rank <= 25
),
films AS (
    SELECT d.user_id, c.movie_title, c.release_year, min(d.rank) AS director_rank
    FROM directors d JOIN mart_movie_crew c ON c.name = d.name
    GROUP BY ALL
)
SELECT f.user_id, f.movie_title, f.release_year, d.name AS director, f.director_rank, s.vote_average,
       EXISTS (SELECT 1 FROM stg_watchlist l WHERE l.user_id = f.user_id AND l.movie_title = f.movie_title
                                               AND l.release_year IS NOT DISTINCT FROM f.release_year) AS on_watchlist
FROM films f
JOIN directors d ON d.user_id = f.user_id AND d.rank = f.director_rank
JOIN stg_catalog s ON s.movie_title = f.movie_title AND s.release_year IS NOT DISTINCT FROM f.release_year
WHERE NOT EXISTS (SELECT 1 FROM watched_films w WHERE w.user_id = f.user_id AND w.movie_title = f.movie_title
                                                  AND w.release_year IS NOT DISTINCT FROM f.release_year)
