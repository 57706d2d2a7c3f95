, d AS (SELECT film_name, film_year, source_id, CAST((json_data::JSON)->'$.origin_country' AS VARCHAR[]) AS o FROM film_docs)
SELECT film_name AS movie_title, film_year AS release_year, source_id, o AS origin_countries,
       CAST(len(o) AS INTEGER) AS n_origin
FROM d
