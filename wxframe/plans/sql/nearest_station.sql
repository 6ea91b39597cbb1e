-- Nearest other usable station by haversine distance, smallest id on ties.
WITH us AS (SELECT station_id, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
p AS (
  SELECT a.station_id, b.station_id AS neighbor_id, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM us a JOIN us b ON a.station_id <> b.station_id)
SELECT station_id, neighbor_id, distance_km FROM p
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbor_id) = 1
