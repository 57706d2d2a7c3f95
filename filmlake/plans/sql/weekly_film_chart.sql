, weekly AS (
    SELECT date_trunc('week', watch_date)::DATE AS week, movie_title, release_year, count(DISTINCT user_id) AS n_users
    FROM stg_watched WHERE movie_title IS NOT NULL AND watch_date IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_users DESC, movie_title, release_year NULLS FIRST) AS rank
    FROM weekly
)
SELECT r.week, r.rank, r.movie_title, r.release_year, r.n_users, coalesce(b.n_users, 0) AS n_users_before
FROM ranked r
LEFT JOIN weekly b ON b.week = r.week - 7 AND b.movie_title = r.movie_title
                  AND b.release_year IS NOT DISTINCT FROM r.release_year
WHERE r.rank <= 10
