-- Reports far from the station's median temperature of the calendar month.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
valid AS (SELECT id, observed_at, month, temp FROM cur WHERE month IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9),
middle AS (SELECT id, month, median(temp) AS median_temp, count(*) AS n FROM valid GROUP BY id, month),
spread AS (SELECT id, month, median(abs(temp - median_temp)) AS mad FROM valid JOIN middle USING (id, month) GROUP BY id, month)
SELECT id, observed_at, month, temp, median_temp, mad
FROM valid JOIN middle USING (id, month) JOIN spread USING (id, month)
WHERE n >= 10 AND mad > 0 AND abs(temp - median_temp) > 5 * mad + 0.01
