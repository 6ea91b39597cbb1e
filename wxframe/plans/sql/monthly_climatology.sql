-- Mean of monthly means per station and calendar month.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
mm AS (
  SELECT id, year, month, avg(t) AS mm FROM (
    SELECT id, year, month, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur WHERE year IS NOT NULL AND month IS NOT NULL)
  WHERE t IS NOT NULL GROUP BY id, year, month)
SELECT id, month, CAST(count(*) AS INTEGER) AS n_years, avg(mm) AS normal_temp
FROM mm GROUP BY id, month
