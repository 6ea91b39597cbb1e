-- First reason a request cannot be served, or ok.
WITH r AS (
  SELECT *, trim(station_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS station, lower(trim(column_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS col,
         lower(trim(aux_column, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS aux,
         list_filter(coalesce(years, []), lambda y: y IS NOT NULL) AS ys
  FROM requests),
val AS (
  SELECT r.*, CASE
    WHEN station IS NULL OR station = '' THEN 'no_station'
    WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station) THEN 'unknown_station'
    WHEN col IS NULL OR col NOT IN ('temp','dewp','slp','visib','wdsp','gust','prcp','sndp') THEN 'bad_column'
    WHEN statistic IS NULL OR statistic NOT IN ('avg','stdev','least_squares') THEN 'bad_statistic'
    WHEN grain IS NULL OR grain NOT IN ('year','month') THEN 'bad_grain'
    WHEN statistic = 'least_squares' AND (aux IS NULL OR aux NOT IN ('temp','dewp','slp','visib','wdsp','gust','prcp','sndp') OR aux = col) THEN 'bad_aux'
    WHEN len(ys) = 0 THEN 'no_years'
    WHEN len(list_filter(ys, lambda y: y BETWEEN 1995 AND 2024)) = 0 THEN 'years_out_of_range'
    ELSE 'ok' END AS status
  FROM r)
SELECT request_id, status FROM val
