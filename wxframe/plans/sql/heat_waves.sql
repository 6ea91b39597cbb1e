-- Three or more days in a row above the 90th percentile for the time of year.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
d AS (
  SELECT id, try(make_date(year, month, day)) AS date, max(CASE WHEN NOT isnan(temp) AND temp <> 9999.9 THEN temp END) AS high
  FROM cur GROUP BY ALL HAVING date IS NOT NULL AND high IS NOT NULL),
c AS (SELECT *, dayofyear(make_date(2001, month(date), CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END)) AS n FROM d),
usual AS (
  SELECT a.id, a.n, quantile_disc(b.high, 0.9) AS usual
  FROM (SELECT DISTINCT id, n FROM c) a JOIN c b ON a.id = b.id AND least(abs(a.n - b.n), 365 - abs(a.n - b.n)) <= 7 GROUP BY a.id, a.n),
hot AS (SELECT c.id, date, high, date - CAST(row_number() OVER (PARTITION BY c.id ORDER BY date) AS INTEGER) AS run FROM c JOIN usual u ON c.id = u.id AND c.n = u.n WHERE high > usual)
SELECT id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days, max(high) AS peak_temp FROM hot GROUP BY id, run HAVING count(*) >= 3
