SELECT * FROM mart_watchlist WHERE floor(release_year / 10) * 10 IN (1990, 2000)
