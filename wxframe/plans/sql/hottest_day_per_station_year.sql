-- Highest valid temperature per station and year and the earliest day with it.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
dt AS (
  SELECT id, year, month, date, count(t) AS n, sum(t) AS s, min(t) AS tmin, max(t) AS tmax FROM (
    SELECT id, year, month, try(make_date(year, month, day)) AS date, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur)
  WHERE t IS NOT NULL AND date IS NOT NULL GROUP BY id, year, month, date),
x AS (SELECT *, max(tmax) OVER (PARTITION BY id, year) AS ymax FROM dt)
SELECT id, year, max(tmax) AS temp_max,
       min(date) FILTER (WHERE tmax = ymax) AS hottest_date,
       CAST(count(*) FILTER (WHERE tmax = ymax) AS INTEGER) AS n_days_at_max
FROM x GROUP BY id, year
