SELECT user_id, watch_date, movie_title, release_year, runtime_minutes, vote_average, popularity,
       original_language, user_avg_rating
FROM watched_movies
