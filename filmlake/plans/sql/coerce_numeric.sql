, raw AS (SELECT DISTINCT rating AS raw FROM rating_log)
SELECT raw, CASE WHEN regexp_full_match(trim(raw), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(raw) AS DOUBLE) END AS value
FROM raw
