SELECT user_id, movie_title, release_year, vote_average, user_avg_rating * 2 AS user_rating_scaled
FROM watched_movies WHERE vote_average IS NOT NULL AND user_avg_rating IS NOT NULL
