-- Area-weighted worldwide anomaly per year over cells of 5 by 5 degrees.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
mm AS (
  SELECT id, year, month, avg(temp) AS m FROM cur
  WHERE temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 AND year IS NOT NULL AND month IS NOT NULL GROUP BY id, year, month),
anomaly AS (SELECT id, year, month, m - avg(m) OVER (PARTITION BY id, month) AS a FROM mm),
cell AS (
  SELECT station_id AS id, CASE WHEN lat = 90 THEN 85 ELSE floor(lat / 5) * 5 END AS south,
         CASE WHEN lon = 180 THEN -180 ELSE floor(lon / 5) * 5 END AS west
  FROM stations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
per_cell AS (SELECT year, month, south, west, avg(a) AS a FROM anomaly JOIN cell USING (id) GROUP BY ALL),
per_month AS (SELECT year, month, sum(a * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS a FROM per_cell GROUP BY ALL),
n AS (SELECT year, count(DISTINCT id) AS n_stations FROM anomaly JOIN cell USING (id) GROUP BY year)
SELECT year, any_value(n_stations) AS n_stations, count(*)::INT AS n_months, avg(a) AS anomaly
FROM per_month JOIN n USING (year) GROUP BY year
