, listed AS (
    SELECT user_id, film_name AS movie_title,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS release_year,
           CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(entry_date), '%Y-%m-%d')::DATE END AS entry_day
    FROM watchlist_log WHERE film_name IS NOT NULL
),
added AS (
    SELECT user_id, movie_title, release_year, min(entry_day) AS added
    FROM listed GROUP BY ALL HAVING min(entry_day) IS NOT NULL
),
outcome AS (
    SELECT a.user_id, a.added,
           (SELECT min(w.watch_date) FROM stg_watched w
            WHERE w.user_id = a.user_id AND w.movie_title = a.movie_title
              AND w.release_year IS NOT DISTINCT FROM a.release_year AND w.watch_date >= a.added) AS seen
    FROM added a
)
SELECT user_id, date_trunc('month', added)::DATE AS month, count(*) AS n_added, count(seen) AS n_watched,
       avg(seen - added) AS mean_days
FROM outcome GROUP BY ALL
