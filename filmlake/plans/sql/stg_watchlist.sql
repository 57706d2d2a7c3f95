SELECT * FROM stg_watchlist
