SELECT * FROM stg_watched WHERE year(watch_date) = 2024
