SELECT * FROM rating_stats_by_user
