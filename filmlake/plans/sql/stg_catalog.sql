SELECT movie_title, release_year, source_id, title, runtime_minutes, release_date, vote_average, vote_count,
       popularity, original_language, origin_countries, overview, poster_path, backdrop_path, genres
FROM stg_catalog
