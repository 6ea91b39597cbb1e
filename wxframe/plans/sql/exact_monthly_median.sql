-- Exact median of valid temperatures per station and month.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
v AS (SELECT id, year, month, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT id, year, month, count(t) AS n_valid, median(t) AS median_temp
FROM v WHERE t IS NOT NULL GROUP BY id, year, month
