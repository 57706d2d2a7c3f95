, c AS (SELECT user_id, movie_title, release_year,
               md5('roulette|' || CAST(user_id AS VARCHAR) || '|' || coalesce(movie_title, '') || '|'
                   || coalesce(CAST(release_year AS VARCHAR), '')) AS h
        FROM mart_watchlist WHERE vote_average >= 0.0)
SELECT user_id, arg_min(movie_title, h) AS movie_title, arg_min(release_year, h) AS release_year
FROM c GROUP BY user_id
