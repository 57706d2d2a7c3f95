, f AS (
    SELECT 'watched.csv' AS file, entry_date, film_year, film_name, CAST(NULL AS VARCHAR) AS rating,
           CAST(NULL AS VARCHAR) AS rewatch FROM cur_watch
    UNION ALL SELECT 'ratings.csv', entry_date, film_year, film_name, rating, NULL FROM cur_rating
    UNION ALL SELECT 'diary.csv', entry_date, film_year, film_name, rating, rewatch FROM cur_diary
    UNION ALL SELECT 'watchlist.csv', entry_date, film_year, film_name, NULL, NULL FROM cur_watchlist
    UNION ALL SELECT 'likes/films.csv', entry_date, film_year, film_name, NULL, NULL FROM cur_like
),
p AS (
    SELECT file, entry_date, film_year, film_name, rating, rewatch,
           CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(entry_date), '%Y-%m-%d')::DATE END AS d,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS y,
           CASE WHEN regexp_full_match(trim(rating), '[+-]?[0-9]+([.][0-9]+)?')
                THEN CAST(trim(rating) AS DOUBLE) END AS v
    FROM f
),
flags AS (
    SELECT file,
           entry_date IS NOT NULL AND d IS NULL AS bad_date,
           film_year IS NOT NULL AND film_year <> '' AND y IS NULL AS bad_year,
           film_name IS NULL AS null_title,
           coalesce(rating IS NOT NULL AND rating <> '' AND (v IS NULL OR v < 0.5 OR v > 5), false) AS bad_rating,
           coalesce(rewatch IS NOT NULL AND rewatch NOT IN ('Yes', ''), false) AS bad_rewatch
    FROM p
),
rules AS (
    SELECT * FROM (VALUES
        ('watched.csv', 'bad_date'), ('watched.csv', 'bad_year'), ('watched.csv', 'null_title'),
        ('ratings.csv', 'bad_date'), ('ratings.csv', 'bad_year'), ('ratings.csv', 'null_title'),
        ('ratings.csv', 'bad_rating'),
        ('diary.csv', 'bad_date'), ('diary.csv', 'bad_year'), ('diary.csv', 'null_title'),
        ('diary.csv', 'bad_rating'), ('diary.csv', 'bad_rewatch'),
        ('watchlist.csv', 'bad_date'), ('watchlist.csv', 'bad_year'), ('watchlist.csv', 'null_title'),
        ('likes/films.csv', 'bad_date'), ('likes/films.csv', 'bad_year'), ('likes/films.csv', 'null_title')
    ) r(file, rule)
),
counts AS (
    SELECT file, count(*) AS n_rows,
           count(*) FILTER (WHERE bad_date) AS bad_date, count(*) FILTER (WHERE bad_year) AS bad_year,
           count(*) FILTER (WHERE null_title) AS null_title, count(*) FILTER (WHERE bad_rating) AS bad_rating,
           count(*) FILTER (WHERE bad_rewatch) AS bad_rewatch
    FROM flags GROUP BY file
)
SELECT r.file, r.rule, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(CASE r.rule WHEN 'bad_date' THEN c.bad_date WHEN 'bad_year' THEN c.bad_year
                                 WHEN 'null_title' THEN c.null_title WHEN 'bad_rating' THEN c.bad_rating
                                 ELSE c.bad_rewatch END, 0) AS BIGINT) AS n_bad
FROM rules r LEFT JOIN counts c ON c.file = r.file
