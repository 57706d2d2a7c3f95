, c AS (SELECT user_id, original_language, count(*) AS n FROM watched_movies
        WHERE original_language IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, original_language COLLATE "C" ASC) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, original_language, n FROM r WHERE rank <= 10
