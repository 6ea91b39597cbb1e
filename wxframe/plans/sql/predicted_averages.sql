-- Yearly means per dew point, and what a line through earlier years predicts.
WITH rows AS (
  SELECT year, id, dewp, avg(temp) AS avg FROM readings
  WHERE id IS NOT NULL AND year IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9
    AND dewp IS NOT NULL AND NOT isnan(dewp) AND dewp <> 9999.9
  GROUP BY year, id, dewp),
years AS (SELECT DISTINCT id, year FROM rows),
line AS (
  SELECT y.id, y.year, count(r.dewp) AS n, regr_slope(r.avg, r.dewp) AS slope, regr_intercept(r.avg, r.dewp) AS base,
         min(r.dewp) < max(r.dewp) AS fits
  FROM years y LEFT JOIN rows r ON r.id = y.id AND r.year < y.year GROUP BY y.id, y.year)
SELECT r.year, r.id AS inventoryId, r.dewp, r.avg, n AS n_train, CASE WHEN fits THEN base + slope * r.dewp END AS predicted_avg
FROM rows r JOIN line USING (id, year)
