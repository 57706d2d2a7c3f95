, liked AS (
    SELECT DISTINCT user_id, movie_title, release_year FROM stg_likes WHERE movie_title IS NOT NULL
),
sizes AS (
    SELECT movie_title, release_year, count(*) AS n_likes FROM liked GROUP BY ALL
),
pairs AS (
    SELECT a.movie_title, a.release_year, b.movie_title AS similar_title, b.release_year AS similar_year,
           count(*) AS n_common
    FROM liked a JOIN liked b ON a.user_id = b.user_id
    WHERE (a.movie_title, coalesce(a.release_year, -99999)) <> (b.movie_title, coalesce(b.release_year, -99999))
    GROUP BY ALL HAVING count(*) >= 2
),
compared AS (
    SELECT p.*, p.n_common / (x.n_likes + y.n_likes - p.n_common) AS similarity
    FROM pairs p
    JOIN sizes x ON x.movie_title = p.movie_title AND x.release_year IS NOT DISTINCT FROM p.release_year
    JOIN sizes y ON y.movie_title = p.similar_title AND y.release_year IS NOT DISTINCT FROM p.similar_year
)
SELECT * FROM (
    SELECT movie_title, release_year,
           row_number() OVER (PARTITION BY movie_title, release_year
                              ORDER BY similarity DESC, n_common DESC, similar_title, similar_year NULLS FIRST) AS rank,
           similar_title, similar_year, n_common, similarity
    FROM compared) t
WHERE rank <= 10
