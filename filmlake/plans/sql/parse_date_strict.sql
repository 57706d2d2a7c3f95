, raw AS (SELECT DISTINCT entry_date AS raw FROM watch_log)
SELECT raw,
       CASE WHEN regexp_full_match(trim(raw), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(trim(raw), '%Y-%m-%d')::DATE END AS parsed_date,
       raw IS NOT NULL AND (CASE WHEN regexp_full_match(trim(raw), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(trim(raw), '%Y-%m-%d')::DATE END) IS NULL AS is_bad
FROM raw
