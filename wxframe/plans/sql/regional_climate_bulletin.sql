-- Monthly bulletin per region: anomaly, its rank among the years, stations with records.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
mm AS (
  SELECT id, year, month, avg(temp) AS mm FROM cur
  WHERE year IS NOT NULL AND month IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 GROUP BY ALL),
an AS (
  SELECT *, mm - avg(mm) OVER (PARTITION BY id, month) AS a,
         EXISTS (FROM mm o WHERE o.id = mm.id AND o.month = mm.month AND o.year <> mm.year) AS others,
         EXISTS (FROM mm o WHERE o.id = mm.id AND o.month = mm.month AND o.year <> mm.year AND o.mm >= mm.mm - 1e-6) AS as_warm,
         EXISTS (FROM mm o WHERE o.id = mm.id AND o.month = mm.month AND o.year <> mm.year AND o.mm <= mm.mm + 1e-6) AS as_cold
  FROM mm),
sr AS (
  SELECT DISTINCT s.station_id, c.region FROM stations s
  JOIN countries c ON c.code = upper(trim(s.country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))),
r AS (
  SELECT region, year, month, count(*) AS n_stations, avg(a) AS anomaly,
         count(*) FILTER (WHERE others AND NOT as_warm) AS n_record_warm, count(*) FILTER (WHERE others AND NOT as_cold) AS n_record_cold
  FROM an JOIN sr ON sr.station_id = an.id GROUP BY ALL)
SELECT region, year, month, n_stations, anomaly,
       (SELECT CAST(count(*) AS INTEGER) FROM r o WHERE o.region = r.region AND o.month = r.month) AS n_years,
       (SELECT CAST(1 + count(*) AS INTEGER) FROM r o WHERE o.region = r.region AND o.month = r.month AND o.anomaly > r.anomaly + 1e-6) AS warm_rank,
       n_record_warm, n_record_cold
FROM r
