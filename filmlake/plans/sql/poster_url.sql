SELECT movie_title, release_year,
       CASE WHEN poster_path IS NULL OR poster_path = '' THEN ''
            WHEN starts_with(poster_path, '/') THEN 'https://img.example/w342' || poster_path
            ELSE 'https://img.example/w342/' || poster_path END AS url
FROM stg_catalog
