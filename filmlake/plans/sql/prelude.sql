WITH
latest AS (
    SELECT user_id, export_id, files FROM (
        SELECT user_id, export_id, files,
               row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, export_id DESC) AS rn
        FROM exports) t
    WHERE rn = 1
),
users AS (SELECT DISTINCT user_id FROM exports),
cur_watch AS (
    SELECT w.* FROM watch_log w JOIN latest l ON w.export_id = l.export_id AND w.user_id = l.user_id
    WHERE list_contains(l.files, 'watched.csv')
),
cur_rating AS (
    SELECT w.* FROM rating_log w JOIN latest l ON w.export_id = l.export_id AND w.user_id = l.user_id
    WHERE list_contains(l.files, 'ratings.csv')
),
cur_diary AS (
    SELECT w.* FROM diary_log w JOIN latest l ON w.export_id = l.export_id AND w.user_id = l.user_id
    WHERE list_contains(l.files, 'diary.csv')
),
cur_watchlist AS (
    SELECT w.* FROM watchlist_log w JOIN latest l ON w.export_id = l.export_id AND w.user_id = l.user_id
    WHERE list_contains(l.files, 'watchlist.csv')
),
cur_like AS (
    SELECT w.* FROM like_log w JOIN latest l ON w.export_id = l.export_id AND w.user_id = l.user_id
    WHERE list_contains(l.files, 'likes/films.csv')
),
stg_watched AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(entry_date), '%Y-%m-%d')::DATE END AS watch_date,
           film_name AS movie_title,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS release_year,
           film_uri AS item_uri
    FROM cur_watch
),
stg_ratings AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(entry_date), '%Y-%m-%d')::DATE END AS rating_date,
           film_name AS movie_title,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS release_year,
           CASE WHEN regexp_full_match(trim(rating), '[+-]?[0-9]+([.][0-9]+)?')
                THEN CAST(trim(rating) AS DOUBLE) END AS rating_value,
           film_uri AS item_uri
    FROM cur_rating
),
stg_diary AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(entry_date), '%Y-%m-%d')::DATE END AS diary_date,
           film_name AS movie_title,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS release_year,
           CASE WHEN regexp_full_match(trim(rating), '[+-]?[0-9]+([.][0-9]+)?')
                THEN CAST(trim(rating) AS DOUBLE) END AS rating_value,
           CASE WHEN rewatch IS NULL THEN NULL ELSE rewatch = 'Yes' END AS is_rewatch
    FROM cur_diary
),
stg_likes AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(entry_date), '%Y-%m-%d')::DATE END AS like_date,
           film_name AS movie_title,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS release_year,
           film_uri AS item_uri
    FROM cur_like
),
stg_watchlist AS (
    SELECT user_id, film_name AS movie_title,
           CASE WHEN regexp_full_match(trim(film_year), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(film_year), '^[+-]?[0-9]+') AS INTEGER) END AS release_year
    FROM cur_watchlist
),
kept_docs AS (
    SELECT film_name AS movie_title, film_year AS release_year, source_id, json_data::JSON AS j FROM (
        SELECT *, row_number() OVER (PARTITION BY film_name, film_year
                                     ORDER BY fetched_at DESC, source_id DESC, json_data DESC) AS rn
        FROM film_docs) t
    WHERE rn = 1
),
num_docs AS (
    SELECT *,
           CASE WHEN json_type(j, '$.runtime') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.runtime' AS DOUBLE) END AS runtime_d,
           CASE WHEN json_type(j, '$.vote_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.vote_count' AS DOUBLE) END AS vote_count_d,
           CASE WHEN json_type(j, '$.vote_average') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.vote_average' AS DOUBLE) END AS vote_average_d,
           CASE WHEN json_type(j, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.popularity' AS DOUBLE) END AS popularity_d
    FROM kept_docs
),
stg_catalog AS (
    SELECT movie_title, release_year, source_id,
           j->>'$.title' AS title,
           CAST(round(runtime_d) AS INTEGER) AS runtime_minutes,
           CASE WHEN regexp_full_match(trim(j->>'$.release_date'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(j->>'$.release_date'), '%Y-%m-%d')::DATE END AS release_date,
           vote_average_d AS vote_average,
           CAST(round(vote_count_d) AS INTEGER) AS vote_count,
           popularity_d AS popularity,
           j->>'$.original_language' AS original_language,
           CAST(j->'$.origin_country' AS VARCHAR[]) AS origin_countries,
           j->>'$.overview' AS overview,
           j->>'$.poster_path' AS poster_path,
           j->>'$.backdrop_path' AS backdrop_path,
           list_transform(CAST(j->'$.genres' AS JSON[]), lambda g: g->>'name') AS genres,
           CAST(j->'$.production_countries' AS JSON[]) AS countries_json,
           CAST(j->'$.spoken_languages' AS JSON[]) AS languages_json,
           CAST(j->'$.credits.cast' AS JSON[]) AS cast_json,
           CAST(j->'$.credits.crew' AS JSON[]) AS crew_json
    FROM num_docs
),
mart_movie_genres AS (
    SELECT movie_title, release_year, unnest(genres) AS genre_name FROM stg_catalog
),
mart_movie_countries AS (
    SELECT movie_title, release_year, c->>'name' AS country_name, c->>'iso_3166_1' AS country_code
    FROM (SELECT movie_title, release_year, unnest(countries_json) AS c FROM stg_catalog) t
),
mart_movie_origin AS (
    SELECT movie_title, release_year, unnest(origin_countries) AS country_code FROM stg_catalog
),
mart_movie_crew AS (
    SELECT movie_title, release_year, m->>'name' AS name, m->>'job' AS job, m->>'department' AS department
    FROM (SELECT movie_title, release_year, unnest(crew_json) AS m FROM stg_catalog) t
    WHERE m->>'job' = 'Director'
),
mart_movie_cast AS (
    SELECT movie_title, release_year, m->>'name' AS name, m->>'character' AS "character",
           CAST(CAST(m->>'order' AS DOUBLE) AS INTEGER) AS cast_order
    FROM (SELECT movie_title, release_year, unnest(cast_json) AS m FROM stg_catalog) t
    WHERE json_type(m, '$.order') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND CAST(m->>'order' AS DOUBLE) < 10
),
film_rating_agg AS (
    SELECT user_id, movie_title, release_year, avg(rating_value) AS user_avg_rating,
           max(rating_value) AS user_max_rating
    FROM stg_ratings GROUP BY user_id, movie_title, release_year
),
watched_movies AS (
    SELECT w.user_id, w.watch_date, w.movie_title, w.release_year, c.runtime_minutes, c.vote_average,
           c.popularity, c.original_language, c.origin_countries, r.user_avg_rating
    FROM stg_watched w
    JOIN stg_catalog c ON w.movie_title IS NOT DISTINCT FROM c.movie_title
                      AND w.release_year IS NOT DISTINCT FROM c.release_year
    LEFT JOIN film_rating_agg r ON r.user_id = w.user_id
                               AND r.movie_title IS NOT DISTINCT FROM w.movie_title
                               AND r.release_year IS NOT DISTINCT FROM w.release_year
),
mart_watchlist AS (
    SELECT w.user_id, w.movie_title, w.release_year, c.vote_average, c.vote_count, c.overview,
           c.runtime_minutes, c.popularity, c.poster_path, c.backdrop_path
    FROM stg_watchlist w
    LEFT JOIN stg_catalog c ON w.movie_title = c.movie_title AND w.release_year = c.release_year
),
user_rating_mean AS (
    SELECT user_id, avg(rating_value) AS avg_rating FROM stg_ratings GROUP BY user_id
),
rating_stats_by_user AS (
    SELECT r.user_id, r.movie_title, r.release_year, r.rating_date, r.rating_value, m.avg_rating,
           r.rating_value - m.avg_rating AS rating_diff,
           CASE WHEN r.rating_value > m.avg_rating THEN 'Higher than average'
                WHEN r.rating_value < m.avg_rating THEN 'Lower than average'
                ELSE 'Average' END AS comparison
    FROM stg_ratings r JOIN user_rating_mean m ON r.user_id = m.user_id
),
runtime_bounds AS (
    SELECT user_id, coalesce(min(runtime_minutes), 60) AS min_runtime,
           coalesce(max(runtime_minutes), 240) AS max_runtime,
           greatest(240, coalesce(max(runtime_minutes), 240)) AS slider_max
    FROM mart_watchlist GROUP BY user_id
),
unique_films AS (
    SELECT DISTINCT movie_title, release_year FROM (
        SELECT movie_title, release_year FROM stg_watched
        UNION ALL SELECT movie_title, release_year FROM stg_ratings
        UNION ALL SELECT movie_title, release_year FROM stg_watchlist) t
    WHERE movie_title IS NOT NULL
)
