SELECT * FROM mart_movie_cast
