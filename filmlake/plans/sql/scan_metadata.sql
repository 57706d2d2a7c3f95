SELECT film_name AS movie_title, film_year AS release_year, source_id, fetched_at,
       coalesce(json_type(TRY_CAST(json_data AS JSON)) = 'OBJECT', false) AS json_valid
FROM film_docs
