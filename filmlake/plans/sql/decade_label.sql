, y AS (SELECT DISTINCT release_year FROM stg_catalog WHERE release_year IS NOT NULL)
SELECT release_year, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade,
       CAST(CAST(floor(release_year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS label,
       CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade_back
FROM y
