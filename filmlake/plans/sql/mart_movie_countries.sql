SELECT * FROM mart_movie_countries
