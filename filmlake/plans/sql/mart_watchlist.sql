SELECT * FROM mart_watchlist
