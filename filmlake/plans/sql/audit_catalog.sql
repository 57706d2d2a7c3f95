, titled AS (
    SELECT movie_title, release_year, source_id, j->>'$.title' AS doc_title, lower(trim(movie_title)) AS wanted,
           lower(trim(j->>'$.title')) AS t1, lower(trim(j->>'$.original_title')) AS t2,
           count(*) OVER (PARTITION BY source_id) AS n_keys
    FROM kept_docs
),
checked AS (
    SELECT t.*, t1 IS DISTINCT FROM wanted AND t2 IS DISTINCT FROM wanted AS title_differs,
           CAST(year(c.release_date) - t.release_year AS INTEGER) AS year_gap
    FROM titled t JOIN stg_catalog c ON t.movie_title = c.movie_title AND t.release_year IS NOT DISTINCT FROM c.release_year
)
SELECT movie_title, release_year, source_id, doc_title, title_differs, year_gap, n_keys FROM checked
WHERE title_differs OR year_gap <> 0 OR n_keys > 1
