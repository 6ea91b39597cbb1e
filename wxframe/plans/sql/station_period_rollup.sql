-- Means of temp per station at month, year and all-years level.
SELECT 'month' AS level, id, year, month, count(temp) AS n, avg(temp) AS avg
FROM readings WHERE id IS NOT NULL GROUP BY id, year, month
UNION ALL
SELECT 'year', id, year, NULL::INTEGER, count(temp), avg(temp)
FROM readings WHERE id IS NOT NULL GROUP BY id, year
UNION ALL
SELECT 'all', id, NULL::INTEGER, NULL::INTEGER, count(temp), avg(temp)
FROM readings WHERE id IS NOT NULL GROUP BY id
