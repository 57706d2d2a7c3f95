SELECT * FROM stg_diary
