-- Ten warmest stations per year by yearly mean, ties included.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
v AS (SELECT id, year, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur),
ym AS (SELECT id, year, avg(t) AS ym FROM v WHERE t IS NOT NULL GROUP BY id, year)
SELECT year, id, yearly_mean, rank FROM (
  SELECT year, id, ym AS yearly_mean,
         CAST(rank() OVER (PARTITION BY year ORDER BY ym DESC) AS INTEGER) AS rank
  FROM ym)
WHERE rank <= 10
