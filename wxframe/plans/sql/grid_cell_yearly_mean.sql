-- Mean valid temperature per one-degree cell and year.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
us AS (
  SELECT station_id, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon
  FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
v AS (SELECT id, year, CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t FROM cur)
SELECT cell_lat, cell_lon, year, count(DISTINCT id) AS n_stations, count(*) AS n_obs, avg(t) AS mean_temp
FROM v JOIN us ON us.station_id = v.id
WHERE t IS NOT NULL
GROUP BY cell_lat, cell_lon, year
