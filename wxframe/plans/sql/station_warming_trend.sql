-- Least-squares slope of yearly means over the years.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
v AS (SELECT id, year, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur),
ym AS (SELECT id, year, avg(t) AS ym FROM v WHERE t IS NOT NULL GROUP BY id, year)
SELECT id, CAST(count(*) AS INTEGER) AS n_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(ym, year) AS slope_per_year
FROM ym WHERE year IS NOT NULL GROUP BY id HAVING count(*) >= 2
