SELECT * FROM stg_watched
