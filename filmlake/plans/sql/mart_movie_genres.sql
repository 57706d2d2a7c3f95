SELECT * FROM mart_movie_genres
