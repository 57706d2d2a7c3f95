, files AS (SELECT unnest(['watched.csv', 'ratings.csv', 'diary.csv', 'watchlist.csv', 'likes/films.csv']) AS file),
counts AS (
    SELECT user_id, 'watched.csv' AS file, count(*) AS n FROM cur_watch GROUP BY user_id
    UNION ALL SELECT user_id, 'ratings.csv', count(*) FROM cur_rating GROUP BY user_id
    UNION ALL SELECT user_id, 'diary.csv', count(*) FROM cur_diary GROUP BY user_id
    UNION ALL SELECT user_id, 'watchlist.csv', count(*) FROM cur_watchlist GROUP BY user_id
    UNION ALL SELECT user_id, 'likes/films.csv', count(*) FROM cur_like GROUP BY user_id
)
SELECT l.user_id, f.file, l.export_id AS latest_export_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM latest l CROSS JOIN files f LEFT JOIN counts c ON c.user_id = l.user_id AND c.file = f.file
