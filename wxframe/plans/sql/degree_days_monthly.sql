-- Heating and cooling degree days from daily mean temperatures, base 65 F.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
dt AS (
  SELECT id, year, month, date, count(t) AS n, sum(t) AS s, min(t) AS tmin, max(t) AS tmax FROM (
    SELECT id, year, month, try(make_date(year, month, day)) AS date, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur)
  WHERE t IS NOT NULL AND date IS NOT NULL GROUP BY id, year, month, date)
SELECT id, year, month, CAST(count(*) AS INTEGER) AS n_days,
       sum(greatest(0.0, 65.0 - s / n)) AS hdd, sum(greatest(0.0, s / n - 65.0)) AS cdd
FROM dt GROUP BY id, year, month
