-- Stations ranked by yearly mean within country and year.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
sc AS (
  SELECT s.station_id, c.code AS country FROM stations s
  JOIN countries c ON c.code = upper(trim(s.country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))),
v AS (SELECT id, year, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur),
ym AS (SELECT id, year, avg(t) AS ym FROM v WHERE t IS NOT NULL GROUP BY id, year)
SELECT sc.country, ym.year, ym.id AS station_id, ym.ym AS yearly_mean,
       CAST(rank() OVER (PARTITION BY sc.country, ym.year ORDER BY ym.ym DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY sc.country, ym.year) AS INTEGER) AS n_ranked
FROM ym JOIN sc ON sc.station_id = ym.id
