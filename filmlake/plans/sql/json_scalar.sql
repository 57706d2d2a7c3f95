, d AS (SELECT source_id, json_data::JSON AS j FROM film_docs)
SELECT source_id, CAST(j->>'$.id' AS BIGINT) AS doc_id, j->>'$.title' AS doc_title,
       j->>'$.original_language' AS original_language,
       list_filter(CAST(j->'$.credits.crew' AS JSON[]), lambda m: m->>'job' = 'Director')[1]->>'name' AS director
FROM d
