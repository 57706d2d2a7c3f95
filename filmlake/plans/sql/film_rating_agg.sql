SELECT * FROM film_rating_agg
