, f AS (SELECT export_id, user_id, regexp_extract(export_path, '([^/]*)$', 1) AS folder FROM exports)
SELECT export_id, user_id,
       CASE WHEN starts_with(folder, 'filmlog-') THEN string_split(folder, '-')[2] ELSE 'Utilisateur' END AS profile_name
FROM f
