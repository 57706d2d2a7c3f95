, every_log AS (
    SELECT film_uri, film_name, film_year FROM watch_log
    UNION ALL SELECT film_uri, film_name, film_year FROM rating_log
    UNION ALL SELECT film_uri, film_name, film_year FROM diary_log
    UNION ALL SELECT film_uri, film_name, film_year FROM watchlist_log
    UNION ALL SELECT film_uri, film_name, film_year FROM like_log
),
named AS (
    SELECT film_uri, film_name, nullif(trim(film_name, ' '), '') AS title,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS year
    FROM every_log
),
chosen AS (
    SELECT film_uri, title, year FROM (
        SELECT film_uri, title, year,
               row_number() OVER (PARTITION BY film_uri
                                  ORDER BY title IS NULL, year IS NULL, count(*) DESC, title, year) AS rn
        FROM named GROUP BY film_uri, title, year) t
    WHERE rn = 1
)
SELECT n.film_uri, c.title AS movie_title, c.year AS release_year, count(*) AS n_rows,
       count(*) FILTER (WHERE n.film_name IS DISTINCT FROM c.title OR n.year IS DISTINCT FROM c.year) AS n_repaired
FROM named n JOIN chosen c USING (film_uri)
GROUP BY ALL
