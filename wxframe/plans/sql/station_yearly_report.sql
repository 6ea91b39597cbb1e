-- Valid-temperature statistics of registered stations with registry details.
WITH v AS (
  SELECT year, id,
         CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END AS t
  FROM readings WHERE id IS NOT NULL AND year IS NOT NULL),
s AS (
  SELECT year, id, count(t) AS n_valid, avg(t) AS temp_mean, min(t) AS temp_min, max(t) AS temp_max
  FROM v GROUP BY year, id)
SELECT s.year, st.station_id,
       trim(st.name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name,
       c.name AS country_name, st.lat, st.lon,
       CASE WHEN st.elev_m = -999.9 THEN NULL ELSE st.elev_m END AS elev_m,
       s.n_valid, s.temp_mean, s.temp_min, s.temp_max
FROM s
JOIN stations st ON st.station_id = s.id
LEFT JOIN countries c
  ON c.code = upper(trim(st.country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
