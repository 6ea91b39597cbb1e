-- Trailing 30-day mean of valid temperatures per station and reporting day.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
dt AS (
  SELECT id, year, month, date, count(t) AS n, sum(t) AS s, min(t) AS tmin, max(t) AS tmax FROM (
    SELECT id, year, month, try(make_date(year, month, day)) AS date, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur)
  WHERE t IS NOT NULL AND date IS NOT NULL GROUP BY id, year, month, date)
SELECT a.id, a.date, sum(b.n) AS n_obs_30d, sum(b.s) / sum(b.n) AS temp_30d
FROM dt a JOIN dt b ON b.id = a.id AND b.date BETWEEN a.date - 29 AND a.date
GROUP BY a.id, a.date
