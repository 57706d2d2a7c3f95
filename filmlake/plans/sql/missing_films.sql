SELECT u.* FROM unique_films u
WHERE NOT EXISTS (SELECT 1 FROM film_docs d WHERE d.film_name = u.movie_title
                  AND d.film_year IS NOT DISTINCT FROM u.release_year)
