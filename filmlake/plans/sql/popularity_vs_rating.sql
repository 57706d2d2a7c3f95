SELECT user_id, movie_title, release_year, popularity, user_avg_rating
FROM watched_movies WHERE popularity IS NOT NULL AND user_avg_rating IS NOT NULL
