-- Mean valid temperature per country and year over current reports.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
sc AS (
  SELECT s.station_id, c.code AS country FROM stations s
  JOIN countries c ON c.code = upper(trim(s.country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))),
v AS (SELECT id, year, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur WHERE year IS NOT NULL)
SELECT sc.country, v.year, count(DISTINCT v.id) AS n_stations, count(v.t) AS n_obs, avg(v.t) AS mean_temp
FROM v JOIN sc ON sc.station_id = v.id
WHERE v.t IS NOT NULL
GROUP BY sc.country, v.year
