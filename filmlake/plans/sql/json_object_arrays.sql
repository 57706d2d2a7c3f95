, d AS (SELECT film_name, film_year, source_id, json_data::JSON AS j FROM film_docs)
SELECT film_name AS movie_title, film_year AS release_year, source_id,
       CAST(json_array_length(j, '$.genres') AS INTEGER) AS n_genres,
       CAST(json_array_length(j, '$.production_countries') AS INTEGER) AS n_countries,
       CAST(json_array_length(j, '$.spoken_languages') AS INTEGER) AS n_languages,
       CAST(json_array_length(j, '$.credits.cast') AS INTEGER) AS n_cast,
       CAST(json_array_length(j, '$.credits.crew') AS INTEGER) AS n_crew
FROM d
