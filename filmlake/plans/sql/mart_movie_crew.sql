SELECT * FROM mart_movie_crew
