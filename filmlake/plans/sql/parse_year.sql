, raw AS (SELECT film_year AS raw FROM watch_log UNION SELECT film_year FROM rating_log
          UNION SELECT film_year FROM watchlist_log)
SELECT raw, CASE WHEN regexp_full_match(trim(raw), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(raw), '^[+-]?[0-9]+') AS INTEGER) END AS release_year
FROM raw
