, days AS (SELECT * FROM (VALUES (0, 'Lun'), (1, 'Mar'), (2, 'Mer'), (3, 'Jeu'), (4, 'Ven'), (5, 'Sam'), (6, 'Dim')) d(weekday, label)),
dated AS (SELECT user_id, isodow(watch_date) - 1 AS weekday FROM stg_watched WHERE watch_date IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM dated),
c AS (SELECT user_id, weekday, count(*) AS n FROM dated GROUP BY ALL)
SELECT u.user_id, CAST(days.weekday AS INTEGER) AS weekday, days.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM u CROSS JOIN days LEFT JOIN c ON c.user_id = u.user_id AND c.weekday = days.weekday
