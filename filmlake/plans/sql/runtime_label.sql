SELECT movie_title, release_year,
       CASE WHEN runtime_minutes IS NULL OR runtime_minutes = 0 THEN 'Durée inconnue'
            ELSE CAST(runtime_minutes // 60 AS VARCHAR) || 'h ' || CAST(runtime_minutes % 60 AS VARCHAR) || 'm' END AS label
FROM stg_catalog
