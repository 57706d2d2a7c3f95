, e AS (SELECT user_id, unnest(origin_countries) AS country_code FROM watched_movies),
c AS (SELECT user_id, country_code, count(*) AS n FROM e WHERE country_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, country_code COLLATE "C" ASC) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, country_code, n FROM r WHERE rank <= 10
