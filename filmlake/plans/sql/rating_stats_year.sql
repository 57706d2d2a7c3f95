SELECT * FROM rating_stats_by_user WHERE year(rating_date) = 2024
