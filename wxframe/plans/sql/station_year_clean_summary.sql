-- Statistics of valid temperatures (not NULL, NaN or 9999.9) per year and station.
WITH v AS (
  SELECT year, id,
         CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t
  FROM readings WHERE id IS NOT NULL AND year IS NOT NULL)
SELECT year, id AS inventoryId, count(t) AS n_valid, avg(t) AS temp_mean,
       stddev_samp(t) AS temp_stdev, min(t) AS temp_min, max(t) AS temp_max
FROM v GROUP BY year, id
