, r AS (SELECT user_id, movie_title, release_year, vote_average,
               row_number() OVER (PARTITION BY user_id ORDER BY vote_average DESC, movie_title ASC NULLS FIRST,
                                  release_year ASC NULLS FIRST) AS rank
        FROM mart_watchlist m WHERE vote_average >= 7.5 AND NOT EXISTS (
            SELECT 1 FROM stg_watched w WHERE w.user_id = m.user_id AND w.movie_title = m.movie_title AND w.release_year = m.release_year))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_title, release_year, vote_average FROM r WHERE rank <= 20
