SELECT * FROM mart_movie_origin
