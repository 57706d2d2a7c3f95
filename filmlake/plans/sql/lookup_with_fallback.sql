, docs AS (
    SELECT source_id, j->>'$.title' AS doc_title,
           year(CASE WHEN regexp_full_match(trim(j->>'$.release_date'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN try_strptime(trim(j->>'$.release_date'), '%Y-%m-%d')::DATE END) AS doc_year,
           CASE WHEN json_type(j, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.popularity' AS DOUBLE) END AS popularity
    FROM (SELECT source_id, json_data::JSON AS j,
                 row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, json_data DESC) AS rn
          FROM film_docs) t
    WHERE rn = 1),
exact_best AS (
    SELECT movie_title, release_year, source_id, 'exact' AS match_kind FROM (
        SELECT u.movie_title, u.release_year, d.source_id,
               row_number() OVER (PARTITION BY u.movie_title, u.release_year
                                  ORDER BY d.popularity DESC NULLS LAST, d.source_id) AS rn
        FROM unique_films u JOIN docs d ON d.doc_title = u.movie_title AND d.doc_year = u.release_year) t
    WHERE rn = 1),
rest AS (
    SELECT u.* FROM unique_films u
    WHERE NOT EXISTS (SELECT 1 FROM exact_best e WHERE e.movie_title = u.movie_title
                      AND e.release_year IS NOT DISTINCT FROM u.release_year)),
title_best AS (
    SELECT movie_title, release_year, source_id, 'title_only' AS match_kind FROM (
        SELECT r.movie_title, r.release_year, d.source_id,
               row_number() OVER (PARTITION BY r.movie_title, r.release_year
                                  ORDER BY d.popularity DESC NULLS LAST, d.source_id) AS rn
        FROM rest r JOIN docs d ON d.doc_title = r.movie_title) t
    WHERE rn = 1),
found AS (SELECT * FROM exact_best UNION ALL SELECT * FROM title_best)
SELECT u.movie_title, u.release_year, f.source_id, coalesce(f.match_kind, 'none') AS match_kind
FROM unique_films u LEFT JOIN found f ON f.movie_title = u.movie_title
                                     AND f.release_year IS NOT DISTINCT FROM u.release_year
