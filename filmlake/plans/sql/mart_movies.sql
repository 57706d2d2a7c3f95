, agg AS (SELECT movie_title, release_year, avg(rating_value) AS a, max(rating_value) AS m
          FROM stg_ratings GROUP BY movie_title, release_year)
SELECT c.movie_title, c.release_year, c.source_id, c.title, c.runtime_minutes, c.release_date, c.vote_average,
       c.vote_count, c.popularity, c.original_language, c.origin_countries, c.overview, c.poster_path,
       c.backdrop_path, agg.a AS user_avg_rating, agg.m AS user_max_rating
FROM stg_catalog c LEFT JOIN agg ON c.movie_title = agg.movie_title AND c.release_year = agg.release_year
