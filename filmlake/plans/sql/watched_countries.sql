SELECT w.user_id, w.watch_date, w.movie_title, w.release_year, g.country_name, g.country_code
FROM stg_watched w JOIN mart_movie_countries g ON w.movie_title IS NOT DISTINCT FROM g.movie_title
                                              AND w.release_year IS NOT DISTINCT FROM g.release_year
