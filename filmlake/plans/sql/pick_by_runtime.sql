SELECT m.* FROM mart_watchlist m JOIN runtime_bounds b ON b.user_id = m.user_id
WHERE 120 >= b.slider_max OR m.runtime_minutes <= 120
