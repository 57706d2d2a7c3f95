SELECT movie_title, release_year, l->>'name' AS language_name
FROM (SELECT movie_title, release_year, unnest(languages_json) AS l FROM stg_catalog) t
