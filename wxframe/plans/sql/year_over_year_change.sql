-- Yearly mean against the previous calendar year's mean.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
v AS (SELECT id, year, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur),
ym AS (SELECT id, year, avg(t) AS ym FROM v WHERE t IS NOT NULL GROUP BY id, year)
SELECT a.id, a.year, a.ym AS yearly_mean, b.ym AS prev_mean, a.ym - b.ym AS change
FROM ym a LEFT JOIN ym b ON b.id = a.id AND b.year = a.year - 1
