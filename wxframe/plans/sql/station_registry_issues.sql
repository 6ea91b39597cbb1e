-- Data-quality problems of the station registry.
SELECT station_id, 'no_coordinates' AS issue FROM stations WHERE lat IS NULL OR lon IS NULL
UNION ALL SELECT station_id, 'zero_coordinates' FROM stations WHERE lat = 0 AND lon = 0
UNION ALL SELECT station_id, 'bad_coordinates' FROM stations
  WHERE NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180)
UNION ALL SELECT station_id, 'no_elevation' FROM stations WHERE elev_m IS NULL OR elev_m = -999.9
UNION ALL SELECT station_id, 'period_reversed' FROM stations WHERE end_date IS NOT NULL AND end_date < begin_date
UNION ALL SELECT station_id, 'unknown_country' FROM stations s
  WHERE country IS NULL OR country = '' OR NOT EXISTS (SELECT 1 FROM countries c WHERE c.code = s.country)
UNION ALL SELECT station_id, 'name_padding' FROM stations WHERE regexp_matches(name, '^\s|\s$')
UNION ALL SELECT station_id, 'id_mismatch' FROM stations WHERE station_id <> usaf || wban
