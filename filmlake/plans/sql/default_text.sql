SELECT movie_title, release_year,
       CASE WHEN overview IS NULL OR overview = '' THEN 'Aucun synopsis disponible.' ELSE overview END AS overview_text
FROM stg_catalog
