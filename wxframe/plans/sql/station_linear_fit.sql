-- Least-squares line of temperature on dew point per station and year.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
p AS (
  SELECT id, year, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t, CASE WHEN dewp IS NOT NULL AND NOT isnan(dewp) AND dewp <> 9999.9 THEN dewp END AS d FROM cur WHERE year IS NOT NULL)
SELECT id, year, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(d) > 0 THEN regr_slope(t, d) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(d) > 0 THEN regr_intercept(t, d) END AS intercept
FROM p WHERE t IS NOT NULL AND d IS NOT NULL
GROUP BY id, year
