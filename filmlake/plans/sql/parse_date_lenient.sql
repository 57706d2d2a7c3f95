, raw AS (SELECT DISTINCT (json_data::JSON)->>'$.release_date' AS raw FROM film_docs)
SELECT raw, CASE WHEN regexp_full_match(trim(raw), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(trim(raw), '%Y-%m-%d')::DATE END AS parsed_date
FROM raw
