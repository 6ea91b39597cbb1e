-- One row per statistic, grain, period and station of the four statistic jobs.
SELECT 'temp' AS measure, 'avg' AS statistic, 'year' AS grain, year, NULL::INTEGER AS month,
       id AS inventoryId, avg(temp) AS value
FROM readings GROUP BY year, id
UNION ALL
SELECT 'temp', 'avg', 'month', year, month, id, avg(temp) FROM readings GROUP BY year, month, id
UNION ALL
SELECT 'temp', 'stdev', 'year', year, NULL::INTEGER, id, stddev_samp(temp) FROM readings GROUP BY year, id
UNION ALL
SELECT 'temp', 'stdev', 'month', year, month, id, stddev_samp(temp) FROM readings GROUP BY year, month, id
