SELECT * FROM mart_watchlist WHERE vote_average >= 0.0
