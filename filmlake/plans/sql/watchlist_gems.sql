, r AS (SELECT user_id, movie_title, release_year, vote_average,
               row_number() OVER (PARTITION BY user_id ORDER BY vote_average DESC, movie_title ASC NULLS FIRST,
                                  release_year ASC NULLS FIRST) AS rank
        FROM mart_watchlist WHERE vote_average >= 7.5)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_title, release_year, vote_average FROM r WHERE rank <= 20
