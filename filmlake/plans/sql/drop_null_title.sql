SELECT * FROM stg_watched WHERE movie_title IS NOT NULL
