, c AS (SELECT w.user_id, g.genre_name, count(*) AS n
        FROM stg_watched w JOIN mart_movie_genres g ON w.movie_title IS NOT DISTINCT FROM g.movie_title
                                                   AND w.release_year IS NOT DISTINCT FROM g.release_year
        WHERE g.genre_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre_name COLLATE "C" ASC) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, genre_name, n FROM r WHERE rank <= 10
