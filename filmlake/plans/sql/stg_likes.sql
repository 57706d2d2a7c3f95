SELECT * FROM stg_likes
