, rows_of AS (
    SELECT DISTINCT 'watched.csv' AS file, export_id, user_id, film_uri FROM watch_log
    UNION ALL SELECT DISTINCT 'ratings.csv', export_id, user_id, film_uri FROM rating_log
    UNION ALL SELECT DISTINCT 'diary.csv', export_id, user_id, film_uri FROM diary_log
    UNION ALL SELECT DISTINCT 'watchlist.csv', export_id, user_id, film_uri FROM watchlist_log
    UNION ALL SELECT DISTINCT 'likes/films.csv', export_id, user_id, film_uri FROM like_log
),
films AS (SELECT r.* FROM rows_of r JOIN exports e USING (export_id, user_id) WHERE list_contains(e.files, r.file)),
pairs AS (
    SELECT export_id, user_id, lag(export_id) OVER (PARTITION BY user_id ORDER BY uploaded_at, export_id) AS previous_export_id
    FROM exports
),
grid AS (
    SELECT * FROM pairs CROSS JOIN (VALUES ('watched.csv'), ('ratings.csv'), ('diary.csv'), ('watchlist.csv'), ('likes/films.csv')) t(file)
)
SELECT export_id, file, user_id, previous_export_id,
       (SELECT count(*) FROM films f WHERE f.export_id = g.export_id AND f.file = g.file AND NOT EXISTS (
           SELECT 1 FROM films p WHERE p.export_id = g.previous_export_id AND p.file = g.file AND p.film_uri = f.film_uri)) AS n_added,
       (SELECT count(*) FROM films p WHERE p.export_id = g.previous_export_id AND p.file = g.file AND NOT EXISTS (
           SELECT 1 FROM films f WHERE f.export_id = g.export_id AND f.file = g.file AND p.film_uri = f.film_uri)) AS n_removed,
       (SELECT count(*) FROM films f JOIN films p ON p.film_uri = f.film_uri AND p.file = f.file
        WHERE f.export_id = g.export_id AND f.file = g.file AND p.export_id = g.previous_export_id) AS n_kept
FROM grid g
